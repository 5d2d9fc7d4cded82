"""Reproducible synthetic inputs generated in parallel: measurement records and Gaussian blobs.

Random numbers come from hashes, not from a random stream: the uniform for (seed, field,
row id) is the first 13 hex digits of md5('<seed>:<field>:<id>') divided by 2^52. A row's
values therefore depend only on the seed and its id, not on how the rows are partitioned,
and the same rows come out on any cluster size (``rand(seed)`` changes with partitioning).
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_SCALE = float(2 ** 52)


def hash_uniform(seed: int, field: str, key: Column) -> Column:
    """A uniform number in [0, 1) for (seed, field, key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{field}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(HASH_SCALE)


def _uniform_value(seed: int, field: str, key: int) -> float:
    """The same uniform as ``hash_uniform``, computed for one key."""
    return int(hashlib.md5(f"{seed}:{field}:{key}".encode()).hexdigest()[:13], 16) / HASH_SCALE


def generate_records(spark: SparkSession, n: int = 1000, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` measurement records ``record_id, record_key, group_id, value``.

    record_key is uniform on the integers 0..n and group_id on 0..max(10, n div 100), both
    inclusive and drawn with replacement; value is uniform in [0, 1).
    """
    groups = max(10, n // 100)
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    rid = F.col("id")
    return ids.select(
        rid.alias("record_id"),
        F.floor(hash_uniform(seed, "key", rid) * F.lit(n + 1)).cast("bigint").alias("record_key"),
        F.floor(hash_uniform(seed, "group", rid) * F.lit(groups + 1)).cast("bigint").alias("group_id"),
        hash_uniform(seed, "value", rid).alias("value"))


def blob_centres(centers: int = 3, dim: int = 2, seed: int = 2122, box: tuple[float, float] = (-10.0, 10.0)):
    """The ``centers`` x ``dim`` centre coordinates, uniform in the box (a few numbers)."""
    lo, hi = box
    return [[lo + (hi - lo) * _uniform_value(seed, f"centre{c}:{d}", 0) for d in range(dim)] for c in range(centers)]


def generate_blobs(spark: SparkSession, n: int, centers: int = 3, dim: int = 2, std: float = 1.7, seed: int = 2122,
                   box: tuple[float, float] = (-10.0, 10.0), partitions: int | None = None) -> DataFrame:
    """``n`` points ``point_id, centre, features`` from isotropic Gaussian clusters.

    Points are in cluster order, not shuffled: point i belongs to centre floor(i * centers / n).
    Each coordinate is its centre's coordinate plus ``std`` times a standard normal
    obtained by the Box-Muller transform of two hash uniforms.
    """
    if n < 1 or centers < 1 or dim < 1:
        raise ValueError("need n, centers and dim >= 1")
    table = blob_centres(centers, dim, seed, box)
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    centre = F.floor(F.col("id") * F.lit(centers) / F.lit(n)).cast("int")
    pid = F.col("point_id")
    coords = []
    for d in range(dim):
        # 1 - u lies in (0, 1], so the logarithm is finite.
        u1 = F.lit(1.0) - hash_uniform(seed, f"r{d}", pid)
        u2 = hash_uniform(seed, f"a{d}", pid)
        normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        base = F.element_at(F.array(*[F.lit(table[c][d]) for c in range(centers)]), F.col("centre") + 1)
        coords.append(base + F.lit(std) * normal)
    return ids.select(F.col("id").alias("point_id"), centre.alias("centre")).select(
        "point_id", "centre", F.array(*coords).alias("features"))
