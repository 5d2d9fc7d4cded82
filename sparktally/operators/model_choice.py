"""k-means for many numbers of clusters and many starts at once, to choose the number of clusters.

All runs share their scans: in an iteration each task reads its points once and adds them up for
every run, and only totals as large as all centroids together reach the driver. So the number of
passes over the points is the number of iterations, however many runs there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.clustering import nearest_totals

# Centroids of each run: (point set, number of clusters, start) to one row per centroid.
Runs = dict[tuple[str, int, int], np.ndarray]


def first_points(points: DataFrame, most: int, starts: int, id_col: str = "point_id", set_col: str = "point_set") -> DataFrame:
    """For every set and start s, the ``most`` points whose md5('<s>:<id>') sorts first, with their ``place`` from 1.

    Spark ranks within each task first and passes on at most ``most`` points of a set and start.
    """
    drawn = points.select(F.col(set_col).alias("point_set"), id_col, F.col("features").cast("array<double>").alias("features"),
                          F.explode(F.sequence(F.lit(1), F.lit(starts))).alias("start"))
    order = Window.partitionBy("point_set", "start").orderBy(F.md5(F.concat_ws(":", "start", id_col)), id_col)
    return drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def starting_centroids(points: DataFrame, most: int, starts: int, id_col: str = "point_id", set_col: str = "point_set") -> Runs:
    """Centroids of every run with up to ``most`` clusters, as far as a set has enough points."""
    drawn: dict[tuple[str, int], list] = {}
    for r in sorted(first_points(points, most, starts, id_col, set_col).select("point_set", "start", "place", "features").collect()):
        drawn.setdefault((r["point_set"], r["start"]), []).append(r["features"])
    return {(s, k, start): np.array(found[:k], dtype=float) for (s, start), found in drawn.items() for k in range(1, len(found) + 1)}


def run_totals(points: DataFrame, runs: Runs) -> dict[tuple[str, int, int], np.ndarray]:
    """For every run, each centroid's number of nearest points, their squared distances' sum, and their sum.

    ``points (point_set, features)`` must be valid; one pass serves all runs.
    """
    shared = points.sparkSession.sparkContext.broadcast(runs)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for s in pc.unique(batch.column(0)).to_pylist():
                flat = batch.column(1).filter(pc.equal(batch.column(0), s)).flatten().to_numpy(zero_copy_only=False)
                for run, centroids in shared.value.items():
                    if run[0] == s:
                        totals[run] = totals.get(run, 0) + nearest_totals(flat.reshape(-1, centroids.shape[1]), centroids)
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in totals], pa.string()), pa.array([r[1] for r in totals], pa.int32()), pa.array([r[2] for r in totals], pa.int32()),
             pa.array([t.ravel() for t in totals.values()], pa.list_(pa.float64()))], names=["point_set", "k", "start", "totals"])

    own = points.mapInArrow(add_up, "point_set string, k int, start int, totals array<double>")
    summed = own.select("point_set", "k", "start", F.posexplode("totals").alias("at", "x")).groupBy("point_set", "k", "start", "at").agg(F.sum("x").alias("x"))
    found = {run: np.zeros((len(c), 2 + c.shape[1])) for run, c in runs.items()}
    for s, k, start, at, x in summed.collect():
        found[s, k, start].flat[at] = x
    return found


def lowest_variations(points: DataFrame, most: int = 8, starts: int = 5, iterations: int = 20, id_col: str = "point_id",
                      set_col: str = "point_set") -> DataFrame:
    """``point_set, k, variation``: the lowest total variation that k-means reaches for k clusters, over several starts.

    Every run takes ``iterations`` steps from sampled points; its variation is that of the last
    assignment. ``k`` goes up to ``most``, or to the number of a set's points. ``points`` must be
    valid; points with equal coordinates count separately, and a set without points gives no row.
    """
    if iterations < 1:
        raise ValueError("iterations must be >= 1")
    runs = starting_centroids(points, most, starts, id_col, set_col)
    data = points.select(F.col(set_col).cast("string").alias("point_set"), F.col("features").cast("array<double>").alias("features")).persist(
        StorageLevel.MEMORY_AND_DISK)
    best: dict[tuple[str, int], float] = {}
    try:
        for _ in range(iterations if runs else 0):
            totals = run_totals(data, runs)
            # A centroid without points stays where it is.
            runs = {run: np.where(totals[run][:, :1] > 0, totals[run][:, 2:] / np.maximum(totals[run][:, :1], 1), c) for run, c in runs.items()}
    finally:
        data.unpersist()
    for s, k, start in runs:
        best[s, k] = min(best.get((s, k), np.inf), float(totals[s, k, start][:, 1].sum()))
    return points.sparkSession.createDataFrame([(s, k, v) for (s, k), v in sorted(best.items())], "point_set string, k int, variation double")
