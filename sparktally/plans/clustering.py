"""Clustering jobs over the ``points`` / ``seed_centroids`` tables and the embedding vectors.

Each point set is clustered on its own (blobs2d with k = 3, wide8 with k = 5, line1d with
k = 2 in the shipped data); k is the number of seed centroids of the set, and a point is
valid when its features are complete and have the dimension of those centroids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import clustering as km
from sparktally.operators.model_choice import lowest_variations
from sparktally.operators.silhouette import silhouettes
from sparktally.session import read_table

ITERATIONS = 20
SEED = 42


def _inputs(spark: SparkSession, base_dir: str):
    points = read_table(spark, base_dir, "points").select("point_id", "point_set", "features")
    seeds = read_table(spark, base_dir, "seed_centroids").select(
        "point_set", F.col("cluster").cast("int").alias("cluster"), F.col("centroid").cast("array<double>").alias("centroid"))
    dims = km.point_dimension(seeds)
    return points, seeds, dims


def _valid(spark: SparkSession, base_dir: str):
    points, seeds, dims = _inputs(spark, base_dir)
    return km.valid_points(points, dims), seeds


def invalid_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points that cannot be clustered, with the first reason each fails."""
    points, _, dims = _inputs(spark, base_dir)
    return km.invalid_points(points, dims)


def nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid point with its nearest seed centroid and the Euclidean distance to it."""
    valid, seeds = _valid(spark, base_dir)
    return km.assign(valid, seeds).select("point_id", "point_set", "cluster", F.sqrt("dist2").alias("dist"))


def cluster_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and variation per seed centroid and the set's total variation."""
    valid, seeds = _valid(spark, base_dir)
    return km.cluster_stats(km.assign(valid, seeds), seeds).select(
        "point_set", "cluster", "size", "variation", "total_variation")


def update_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One update step: each seed centroid moved to the mean of the points nearest to it."""
    valid, seeds = _valid(spark, base_dir)
    return km.updated_centroids(valid, seeds).select("point_set", "cluster", "size", "centroid")


def _run(spark: SparkSession, base_dir: str, iterations: int = ITERATIONS):
    valid, seeds = _valid(spark, base_dir)
    return valid, km.kmeans(valid, seeds, iterations)


def _centroid_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "point_set string, cluster int, centroid array<double>")


def kmeans_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid point's cluster in the last of 20 iterations from the seed centroids."""
    valid, result = _run(spark, base_dir)
    return km.assign(valid, _centroid_frame(spark, result.used)).select("point_id", "point_set", "cluster")


def kmeans_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and mean silhouette of every cluster that has points in the last of 20 iterations."""
    valid, result = _run(spark, base_dir)
    # After the last move each cluster's centroid is the mean of its points.
    means = _centroid_frame(spark, [(s, c, x) for s, c, x in result.final if result.last_sizes[s, c][0]])
    return silhouettes(km.assign(valid, _centroid_frame(spark, result.used)), means)


def kmeans_variation_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total variation and its change per point set and iteration."""
    _, result = _run(spark, base_dir)
    return km.variation_trace(km.history_frame(spark, result)).select(
        "point_set", "iteration", "total_variation", "delta_variation")


def kmeans_final_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final centroids with the size and variation of the last iteration's assignment."""
    _, result = _run(spark, base_dir)
    rows = [(s, c, int(result.last_sizes[(s, c)][0]), float(result.last_sizes[(s, c)][1]), cen)
            for s, c, cen in result.final]
    return spark.createDataFrame(rows, "point_set string, cluster int, size bigint, variation double, "
                                       "centroid array<double>")


def _sampled(spark: SparkSession, base_dir: str, seed: int = SEED):
    valid, seeds = _valid(spark, base_dir)
    k = seeds.groupBy("point_set").agg(F.count(F.lit(1)).alias("k"))
    drawn = km.sample_points(valid, k, seed)
    return valid, drawn.select("point_set", "cluster", "point_id", F.col("features").alias("centroid"))


def sample_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """k distinct valid points per set (k = its number of seed centroids), drawn reproducibly by seed 42."""
    return _sampled(spark, base_dir)[1]


def kmeans_sampled_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means from k sampled points (seed 42) for 20 iterations: final centroids with the set's trace.

    One row per (point_set, cluster): the point it started from, the last iteration's size
    and variation, the final centroid, and the set's total variation per iteration.
    """
    valid, drawn = _sampled(spark, base_dir)
    drawn_rows = drawn.collect()
    init = _centroid_frame(spark, [(r.point_set, r.cluster, list(r.centroid)) for r in drawn_rows])
    result = km.kmeans(valid, init, ITERATIONS)
    starts = {(r.point_set, r.cluster): r.point_id for r in drawn_rows}
    trace: dict = {}
    for s, _, total, _ in km.trace_rows(result):
        trace.setdefault(s, []).append(total)
    rows = [(s, c, starts[(s, c)], int(result.last_sizes[(s, c)][0]), float(result.last_sizes[(s, c)][1]), cen,
             trace[s]) for s, c, cen in result.final]
    return spark.createDataFrame(rows, "point_set string, cluster int, init_point_id bigint, size bigint, "
                                       "variation double, centroid array<double>, trace array<double>")


def kmeans_blobs_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clustering benchmark: the 2-D Gaussian blob set, k = 3 sampled points (seed 42), 20 iterations.

    Returns the variation trace (iteration, total_variation, delta_variation).
    """
    points, _, _ = _inputs(spark, base_dir)
    blobs = points.where(F.col("point_set") == "blobs2d")
    dims = spark.createDataFrame([("blobs2d", 2)], "point_set string, dim int")
    valid = km.valid_points(blobs, dims)
    drawn = km.sample_points(valid, spark.createDataFrame([("blobs2d", 3)], "point_set string, k long"), SEED)
    init = _centroid_frame(spark, [(r.point_set, r.cluster, list(r.features)) for r in drawn.collect()])
    result = km.kmeans(valid, init, ITERATIONS)
    return spark.createDataFrame([(i, t, d) for _, i, t, d in km.trace_rows(result)],
                                 "iteration int, total_variation double, delta_variation double")


def kmeans_choose_k(spark: SparkSession, base_dir: str, most: int = 8, starts: int = 5) -> DataFrame:
    """Lowest total variation of k-means for k = 1 to 8 over five starts, to choose the number of clusters of each set."""
    return lowest_variations(_valid(spark, base_dir)[0], most, starts, ITERATIONS)


EMBEDDING_DIM = 64


def _embedding_run(spark: SparkSession, base_dir: str, k: int = 3, iterations: int = 5, seed: int = SEED):
    emb = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("point_id"), F.lit("embeddings").alias("point_set"), F.col("embedding").alias("features"))
    dims = spark.createDataFrame([("embeddings", EMBEDDING_DIM)], "point_set string, dim int")
    valid = km.valid_points(emb, dims)
    drawn = km.sample_points(valid, spark.createDataFrame([("embeddings", k)], "point_set string, k long"), seed)
    drawn_rows = drawn.select("cluster", "point_id", "features").collect()
    init = _centroid_frame(spark, [("embeddings", r.cluster, list(r.features)) for r in drawn_rows])
    return km.kmeans(valid, init, iterations), {r.cluster: r.point_id for r in drawn_rows}


def embeddings_kmeans_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """k = 3, five iterations from hash-chosen vectors: total variation and change per iteration."""
    result, _ = _embedding_run(spark, base_dir)
    return spark.createDataFrame([(i, t, d) for _, i, t, d in km.trace_rows(result)],
                                 "iteration int, total_variation double, delta_variation double")


def embeddings_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final size (iteration 4 assignment) and centroid of each of the three clusters."""
    result, starts = _embedding_run(spark, base_dir)
    rows = [(c, starts[c], int(result.last_sizes[(s, c)][0]), cen) for s, c, cen in result.final]
    return spark.createDataFrame(rows, "cluster int, init_vec_id bigint, size bigint, centroid array<double>")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return; the test suite compares the jobs with them.
_VALID = """
dims AS (SELECT point_set, max(len(centroid)) AS dim FROM seed_centroids GROUP BY 1),
v AS (SELECT p.point_id, p.point_set, p.features FROM points p JOIN dims d USING (point_set)
      WHERE p.features IS NOT NULL AND len(p.features) = d.dim
        AND len(list_filter(p.features, lambda x: x IS NULL OR isnan(x))) = 0),
d AS (SELECT v.point_id, v.point_set, v.features, c.cluster,
             list_sum(list_transform(range(1, len(v.features) + 1),
                                     lambda i: (v.features[i] - c.centroid[i]) * (v.features[i] - c.centroid[i]))) AS d2
      FROM v JOIN seed_centroids c USING (point_set)),
a AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY d2, cluster) = 1)
"""

INVALID_POINTS_SQL = """
WITH dims AS (SELECT point_set, max(len(centroid)) AS dim FROM seed_centroids GROUP BY 1)
SELECT point_id, point_set, reason FROM (
  SELECT p.point_id, p.point_set,
         CASE WHEN d.dim IS NULL THEN 'unknown_set'
              WHEN p.features IS NULL THEN 'null_features'
              WHEN len(list_filter(p.features, lambda x: x IS NULL)) > 0 THEN 'null_element'
              WHEN len(list_filter(p.features, lambda x: isnan(x))) > 0 THEN 'nan_element'
              WHEN len(p.features) <> d.dim THEN 'wrong_dimension' END AS reason
  FROM points p LEFT JOIN dims d USING (point_set)) WHERE reason IS NOT NULL
"""

NEAREST_CENTROID_SQL = f"""
WITH {_VALID} SELECT point_id, point_set, cluster, sqrt(d2) AS dist FROM a
"""

CLUSTER_STATS_SQL = f"""
WITH {_VALID},
s AS (SELECT c.point_set, c.cluster, count(a.point_id)::BIGINT AS size, coalesce(sum(a.d2), 0.0) AS variation
      FROM seed_centroids c LEFT JOIN a ON a.point_set = c.point_set AND a.cluster = c.cluster GROUP BY 1, 2)
SELECT point_set, cluster, size, variation, sum(variation) OVER (PARTITION BY point_set) AS total_variation FROM s
"""

UPDATE_CENTROIDS_SQL = f"""
WITH {_VALID},
e AS (SELECT a.point_set, a.cluster, i, a.features[i] AS x FROM a, range(1, len(a.features) + 1) r(i)),
m AS (SELECT point_set, cluster, i, avg(x) AS x FROM e GROUP BY ALL),
ml AS (SELECT point_set, cluster, list(x ORDER BY i) AS centroid FROM m GROUP BY ALL),
n AS (SELECT point_set, cluster, count(*)::BIGINT AS size FROM a GROUP BY ALL)
SELECT c.point_set, c.cluster, coalesce(n.size, 0)::BIGINT AS size, coalesce(ml.centroid, c.centroid) AS centroid
FROM seed_centroids c LEFT JOIN n USING (point_set, cluster) LEFT JOIN ml USING (point_set, cluster)
"""

SAMPLE_CENTROIDS_SQL = """
WITH dims AS (SELECT point_set, max(len(centroid)) AS dim, count(*) AS k FROM seed_centroids GROUP BY 1),
v AS (SELECT p.point_id, p.point_set, p.features, d.k FROM points p JOIN dims d USING (point_set)
      WHERE p.features IS NOT NULL AND len(p.features) = d.dim
        AND len(list_filter(p.features, lambda x: x IS NULL OR isnan(x))) = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY point_set ORDER BY md5('42:' || CAST(point_id AS VARCHAR)), point_id) - 1
             AS rank FROM v)
SELECT point_set, CAST(rank AS INTEGER) AS cluster, point_id, features AS centroid FROM r WHERE rank < k
"""
