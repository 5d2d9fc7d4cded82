"""How well the clusters of a k-means run are separated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators.clustering import squared_distance


def silhouettes(assigned: DataFrame, means: DataFrame, set_col: str = "point_set") -> DataFrame:
    """``point_set, cluster, size, silhouette``: the mean silhouette of each cluster's points by squared distance.

    ``assigned`` has a row per point with its ``features`` and ``cluster``; ``means`` has the
    ``centroid`` of every cluster with points, which must be their mean. The mean squared distance
    from a point to all points of a cluster is its squared distance to their mean plus their
    variance, so every pair of points counts without being formed. A point alone in its cluster has
    0; a set with one cluster has NULL.
    """
    own = assigned.join(F.broadcast(means.select(set_col, "cluster", "centroid")), [set_col, "cluster"])
    spread = own.groupBy(set_col, "cluster").agg(F.count(F.lit(1)).alias("size"), F.avg(squared_distance(F.col("features"), F.col("centroid"))).alias("variance"))
    clusters = means.select(set_col, "cluster", "centroid").join(spread, [set_col, "cluster"])
    # As many rows as there are centroids, which every task of the clustering gets too.
    listed = clusters.groupBy(set_col).agg(F.collect_list(F.struct("cluster", "size", "variance", "centroid")).alias("_clusters"))
    distances = F.transform("_clusters", lambda c: F.struct(
        c["cluster"].alias("cluster"), c["size"].alias("size"), (squared_distance(F.col("features"), c["centroid"]) + c["variance"]).alias("mean")))
    each = assigned.join(F.broadcast(listed), set_col).select(set_col, "cluster", distances.alias("_d"))
    mine = F.element_at(F.filter("_d", lambda d: d["cluster"] == F.col("cluster")), 1)
    each = each.select(set_col, "cluster", mine["size"].alias("size"),
                       # The point itself is not among the others of its cluster.
                       F.when(mine["size"] > 1, mine["mean"] * mine["size"] / (mine["size"] - 1)).alias("a"),
                       F.array_min(F.transform(F.filter("_d", lambda d: d["cluster"] != F.col("cluster")), lambda d: d["mean"])).alias("b"))
    largest = F.greatest("a", "b")
    value = F.when(F.col("b").isNull(), None).when(F.col("a").isNull() | (largest == 0), 0.0).otherwise((F.col("b") - F.col("a")) / largest)
    return each.groupBy(set_col, "cluster").agg(F.first("size").alias("size"), F.avg(value).alias("silhouette"))
