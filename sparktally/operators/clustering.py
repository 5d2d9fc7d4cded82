"""k-means (Lloyd's algorithm) on tables of points, one run per point set.

Points are ``point_id, point_set, features ARRAY<DOUBLE>``; centroids are
``point_set, cluster, centroid``. Every task gets all centroids, so every point finds its
nearest one where it lies and the points are never shuffled. In an iteration each task adds
up its own points per cluster with NumPy; the sums of all tasks are added per cluster and
dimension, and only these totals, which are as large as the centroids, reach the driver. The
points are persisted across iterations and every iteration plans afresh from them, so the plan
does not grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distances that a task holds at once.
DISTANCES = 1 << 20
HASH_SCALE = float(2 ** 52)


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences of two equal-length arrays, summed left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, d: acc + d)


def point_dimension(centroids: DataFrame, set_col: str = "point_set") -> DataFrame:
    """``point_set, dim``: the expected dimension of each set, from its centroids."""
    return centroids.groupBy(set_col).agg(F.max(F.size("centroid")).alias("dim"))


def invalid_reason(features: Column, dim: Column) -> Column:
    """NULL for a valid point, else the first reason it cannot be clustered."""
    return (F.when(dim.isNull(), F.lit("unknown_set"))
            .when(features.isNull(), F.lit("null_features"))
            .when(F.exists(features, lambda x: x.isNull()), F.lit("null_element"))
            .when(F.exists(features, lambda x: F.isnan(x)), F.lit("nan_element"))
            .when(F.size(features) != dim, F.lit("wrong_dimension")))


def check_points(points: DataFrame, dims: DataFrame, set_col: str = "point_set") -> DataFrame:
    """Points with ``dim`` and ``reason`` (NULL when valid).

    ``dims`` holds one row per point set (``point_set, dim``), so it is broadcast.
    """
    checked = points.join(F.broadcast(dims), set_col, "left")
    return checked.withColumn("reason", invalid_reason(F.col("features"), F.col("dim")))


def valid_points(points: DataFrame, dims: DataFrame, set_col: str = "point_set") -> DataFrame:
    """Points whose features are complete and of their set's dimension, cast to double."""
    checked = check_points(points.withColumn("features", F.col("features").cast("array<double>")), dims, set_col)
    return checked.where(F.col("reason").isNull()).drop("reason", "dim")


def invalid_points(points: DataFrame, dims: DataFrame, id_col: str = "point_id",
                   set_col: str = "point_set") -> DataFrame:
    """``id, point_set, reason`` for every point that cannot be clustered."""
    checked = check_points(points, dims, set_col)
    return checked.where(F.col("reason").isNotNull()).select(id_col, set_col, "reason")


def assign(points: DataFrame, centroids: DataFrame, set_col: str = "point_set") -> DataFrame:
    """Adds ``cluster`` (nearest centroid, ties to the lower number) and ``dist2``.

    A broadcast join to one row of centroids per set and an ``array_min`` over
    (squared distance, cluster) structs: no shuffle of the points.
    """
    arrays = centroids.groupBy(set_col).agg(
        F.collect_list(F.struct(F.col("cluster").cast("int").alias("cluster"),
                                F.col("centroid").cast("array<double>").alias("centroid"))).alias("_cs"))
    cand = F.transform("_cs", lambda c: F.struct(squared_distance(F.col("features"), c["centroid"]).alias("d2"),
                                                 c["cluster"].alias("cluster")))
    return points.join(F.broadcast(arrays), set_col).withColumn("_best", F.array_min(cand)).select(
        *points.columns, F.col("_best.cluster").alias("cluster"), F.col("_best.d2").alias("dist2"))


def nearest_totals(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Per centroid one row: number of points nearest to it, sum of their squared distances, sum of the points.

    Distances are summed from the first dimension to the last, as in ``squared_distance``.
    """
    k = len(centroids)
    totals, step = np.zeros((k, 2 + centroids.shape[1])), max(1, DISTANCES // k)
    for at in range(0, len(points), step):
        columns = points[at:at + step].T
        dist2 = np.zeros((columns.shape[1], k))
        for x, c in zip(columns, centroids.T, strict=True):
            dist2 += (x[:, None] - c) ** 2
        nearest = np.where(np.isnan(dist2), np.inf, dist2).argmin(axis=1)
        values = [np.ones(len(nearest)), dist2[np.arange(len(nearest)), nearest], *columns]
        totals += np.column_stack([np.bincount(nearest, weights=v, minlength=k) for v in values])
    return totals


def cluster_totals(points: DataFrame, centroids: list[tuple], set_col: str = "point_set") -> dict[tuple, list[float]]:
    """Size, variation (sum of squared distances) and per-dimension sums of every cluster that has points.

    ``centroids`` lists (set, cluster, centroid), clusters in ascending order; ``points`` must be valid.
    """
    by_set: dict = {}
    for s, c, centroid in sorted(centroids, key=lambda r: (str(r[0]), r[1])):
        by_set.setdefault(s, []).append((c, centroid))
    shared = points.sparkSession.sparkContext.broadcast(
        {s: ([c for c, _ in rows], np.array([x for _, x in rows], dtype=float)) for s, rows in by_set.items()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {s: np.zeros((len(x), 2 + x.shape[1])) for s, (_, x) in shared.value.items()}
        for batch in batches:
            for s in pc.unique(batch.column(0)).to_pylist():
                if s in totals:
                    flat = batch.column(1).filter(pc.equal(batch.column(0), s)).flatten()
                    own = shared.value[s][1]
                    totals[s] += nearest_totals(flat.to_numpy(zero_copy_only=False).reshape(-1, own.shape[1]), own)
        rows = [(s, c, t) for s, found in totals.items() for c, t in zip(shared.value[s][0], found.tolist(), strict=True) if t[0]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
             pa.array([r[2] for r in rows], pa.list_(pa.float64()))], names=["point_set", "cluster", "totals"])

    own = points.select(F.col(set_col).cast("string"), F.col("features").cast("array<double>")).mapInArrow(
        add_up, "point_set string, cluster int, totals array<double>")
    summed = own.select("point_set", "cluster", F.posexplode("totals").alias("at", "x")).groupBy(
        "point_set", "cluster", "at").agg(F.sum("x").alias("x"))
    found: dict = {}
    for r in sorted(summed.collect()):
        found.setdefault((r["point_set"], r["cluster"]), []).append(r["x"])
    return found


def _listed(centroids: DataFrame, set_col: str) -> list[tuple]:
    return [(r[0], int(r[1]), [float(x) for x in r[2]]) for r in centroids.select(set_col, "cluster", "centroid").collect()]


def _moved(centroid: list[float], totals: list[float] | None) -> list[float]:
    """The mean of a cluster's points; an empty cluster keeps its centroid."""
    return [x / totals[0] for x in totals[2:]] if totals else centroid


def cluster_stats(assigned: DataFrame, centroids: DataFrame, set_col: str = "point_set") -> DataFrame:
    """Size and variation per centroid (also empty ones) and the set's total variation."""
    sums = assigned.groupBy(set_col, "cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("dist2").alias("variation"))
    per = (centroids.select(set_col, F.col("cluster").cast("int").alias("cluster"))
           .join(sums, [set_col, "cluster"], "left")
           .select(set_col, "cluster", F.coalesce("size", F.lit(0).cast("bigint")).alias("size"),
                   F.coalesce("variation", F.lit(0.0)).alias("variation")))
    totals = per.groupBy(set_col).agg(F.sum("variation").alias("total_variation"))
    return per.join(totals, set_col)


def updated_centroids(points: DataFrame, centroids: DataFrame, set_col: str = "point_set") -> DataFrame:
    """Each centroid moved to the mean of the points nearest to it, with their number; an empty cluster keeps its place."""
    current = _listed(centroids, set_col)
    totals = cluster_totals(points, current, set_col)
    rows = [(s, c, int(totals[s, c][0]) if (s, c) in totals else 0, _moved(x, totals.get((s, c)))) for s, c, x in current]
    return points.sparkSession.createDataFrame(rows, f"{set_col} string, cluster int, size long, centroid array<double>")


def hash_unit(seed: int, key: Column) -> Column:
    """A uniform number in [0, 1) from the first 13 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(HASH_SCALE)


def sample_points(points: DataFrame, k_per_set: DataFrame, seed: int = 42, id_col: str = "point_id",
                  set_col: str = "point_set") -> DataFrame:
    """Exactly k points per set without replacement: those whose md5('<seed>:<id>') sorts first.

    The choice depends only on the seed and the ids, not on partitioning. To avoid ranking
    a whole set in one task, only points whose hash lies below a threshold are ranked;
    the threshold is raised until every set has at least k candidates, so the result is
    exactly the k smallest. Fails when a set has fewer than k points.
    """
    spark = points.sparkSession
    keyed = points.withColumn("_h", hash_unit(seed, F.col(id_col)))
    # One row per point set on each side: the set sizes and the k wanted from each.
    ks = {r[0]: int(r[1]) for r in k_per_set.select(set_col, "k").collect()}
    sizes = {r[0]: int(r[1]) for r in keyed.groupBy(set_col).agg(F.count(F.lit(1))).collect()}
    short = sorted(s for s, k in ks.items() if sizes.get(s, 0) < k)
    if short:
        raise ValueError(f"point sets with fewer valid points than k: {short}")
    limit = {s: min(1.0, 8.0 * k / sizes[s]) for s, k in ks.items()}
    while True:
        limits = spark.createDataFrame([(s, ks[s], limit[s]) for s in ks], f"{set_col} string, k long, _t double")
        cand = keyed.join(F.broadcast(limits), set_col).where((F.col("_h") < F.col("_t")) | (F.col("_t") >= 1.0))
        found = {r[0]: int(r[1]) for r in cand.groupBy(set_col).agg(F.count(F.lit(1))).collect()}
        low = [s for s, k in ks.items() if found.get(s, 0) < k]
        if not low:
            break
        for s in low:
            limit[s] = min(1.0, limit[s] * 8.0)
    order = Window.partitionBy(set_col).orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))),
                                                F.col(id_col))
    ranked = cand.withColumn("cluster", (F.row_number().over(order) - 1).cast("int"))
    return ranked.where(F.col("cluster") < F.col("k")).drop("_h", "_t", "k")


@dataclass
class KMeansResult:
    """Outcome of a run: per-iteration history and the centroids before and after the last move."""

    history: list[dict] = field(default_factory=list)
    used: list[tuple] = field(default_factory=list)
    final: list[tuple] = field(default_factory=list)
    last_sizes: dict = field(default_factory=dict)


def kmeans(points: DataFrame, centroids: DataFrame, iterations: int, set_col: str = "point_set") -> KMeansResult:
    """Runs Lloyd's algorithm for a fixed number of iterations on every point set at once.

    Iteration j assigns every point to its nearest centroid, records each cluster's size
    and variation, then moves each centroid to the mean of its points (an empty cluster
    keeps its centroid). There is no convergence test. ``points`` must be valid.
    """
    if iterations < 1:
        raise ValueError("iterations must be >= 1")
    current = _listed(centroids, set_col)
    data = points.select(set_col, "features").persist(StorageLevel.MEMORY_AND_DISK)
    result = KMeansResult()
    try:
        for j in range(iterations):
            found = cluster_totals(data, current, set_col)
            totals: dict = {}
            result.last_sizes = {}
            for s, c, _ in current:
                size, variation = found.get((s, c), (0, 0.0))[:2]
                totals[s] = totals.get(s, 0.0) + variation
                result.last_sizes[s, c] = int(size), variation
            result.history.append({"iteration": j, "totals": totals})
            result.used, current = current, [(s, c, _moved(x, found.get((s, c)))) for s, c, x in current]
        result.final = current
    finally:
        data.unpersist()
    return result


def nearest_centroid(points: DataFrame, centroids: DataFrame, set_col: str = "point_set") -> DataFrame:
    """Each point with its nearest centroid of the same set and the Euclidean distance."""
    return assign(points, centroids, set_col).withColumn("dist", F.sqrt("dist2"))


def sample_centroids(points: DataFrame, k_per_set: DataFrame, seed: int = 42, id_col: str = "point_id",
                     set_col: str = "point_set") -> DataFrame:
    """Initial centroids: k distinct points per set (``sample_points``), numbered in draw order."""
    drawn = sample_points(points, k_per_set, seed, id_col, set_col)
    return drawn.select(set_col, "cluster", id_col, F.col("features").alias("centroid"))


def variation_trace(history: DataFrame, set_col: str = "point_set") -> DataFrame:
    """Adds delta_variation = total_variation minus the previous iteration's (0 before the first).

    ``history`` has one row per set and iteration, so each window holds one set's iterations.
    """
    w = Window.partitionBy(set_col).orderBy("iteration")
    return history.withColumn("delta_variation",
                              F.col("total_variation") - F.lag("total_variation", 1, 0.0).over(w))


def history_frame(spark, result: KMeansResult, set_col: str = "point_set") -> DataFrame:
    """The per-set, per-iteration total variations of a run as a small table."""
    rows = [(s, h["iteration"], float(t)) for h in result.history for s, t in sorted(h["totals"].items())]
    return spark.createDataFrame(rows, f"{set_col} string, iteration int, total_variation double")


def trace_rows(result: KMeansResult) -> list[tuple]:
    """(point_set, iteration, total_variation, delta_variation); the first delta is the first total."""
    rows = []
    prev: dict = {}
    for h in result.history:
        for s, total in sorted(h["totals"].items()):
            rows.append((s, h["iteration"], float(total), float(total - prev.get(s, 0.0))))
            prev[s] = total
    return rows
