"""Exact and approximate medians that never gather a large group into one task.

Spark's own ``median``/``percentile`` keep every distinct value of a group in one aggregation
buffer, so a group holding a third of a 100 TB table would land in a single task. Here the
exact median takes fixed steps that suit every size:

1. Count the rows of each distinct (group, value); repeated values collapse before the shuffle.
2. Range-partition these counts by group and value, so a large group spans many tasks.
3. Sum the counts of each group in each range and turn the sums into offsets.
4. Pick the values whose running count covers the ranks (n + 1) div 2 and n div 2 + 1.

With many groups, most of them fit in one partition. Their values can move once, to be numbered
in order by the task of their group, and only the large groups take steps 1 to 3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.scalar import is_counted
from sparktally.operators.window import split_for_sorting
from sparktally.session import checkpoint_root


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), many_groups: bool = False) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values.

    NULL and NaN values are left out; infinite values count. Returns ``*by, n, median``;
    without groups it returns one row, with n = 0 and a NULL median for empty input. Grouped,
    groups with no counted value and the NULL group give no row.

    ``many_groups`` changes the plan, not the result: two more scans find the large groups, and the
    values of all others are exchanged once instead of three times.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(by) if by else ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    rows = base.where(is_counted(F.col(value))).dropna(subset=keys).select(*keys, F.col(value).cast("double").alias("_v"))
    few, many = split_for_sorting(rows, keys) if many_groups else (None, rows)
    counts = many.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Checkpointed so that the range each row falls in is the same for both uses.
    ranged = (counts.repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()).checkpoint())

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "_range").agg(F.sum("_c").alias("_t")).select(
        *keys, "_range", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"), F.sum("_t").over(group).alias("n"))
    within = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_upto", F.sum("_c").over(within)).join(offsets, [*keys, "_range"]).withColumn(
        "_upto", F.col("_upto") + F.col("_before")).select(*keys, "_v", "_c", "_upto", "n")
    if few is not None:
        # Adding 0.0 makes -0.0 a plain zero, as grouping by value does for the others.
        placed = placed.unionByName(few.withColumn("_v", F.col("_v") + 0.0).select(
            *keys, "_v", F.lit(1).alias("_c"), F.row_number().over(group.orderBy("_v")).alias("_upto"), F.count(F.lit(1)).over(group).alias("n")))

    def at(rank):
        return F.max(F.when((F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto")), F.col("_v")))

    out = placed.groupBy(*keys, "n").agg(at(F.expr("(n + 1) div 2")).alias("_v1"), at(F.expr("n div 2 + 1")).alias("_v2"))
    # Halved before they are added, since the sum (or difference) of two doubles can be infinite.
    median = F.when(F.col("_v1") == F.col("_v2"), F.col("_v1")).otherwise(F.col("_v1") * 0.5 + F.col("_v2") * 0.5)
    out = out.select(*keys, "n", median.alias("median"))
    if by:
        return out
    # Global: exactly one row, also for empty input.
    return (spark.range(1).select(F.lit(0).alias("_all"))
            .join(out, "_all", "left")
            .select(F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "median"))


def approx_median(df: DataFrame, value: str, by: Sequence[str] = (), rank_error: float = 0.01) -> DataFrame:
    """Approximate median per group, a value whose rank is within ``rank_error * n`` of the middle.

    A mergeable quantile sketch per group and task; nothing is gathered beyond the sketch.
    """
    accuracy = int(10 / rank_error)
    v = F.col(value)
    return (df.where(is_counted(v)).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(v, 0.5, accuracy).alias("median")))


def approx_quantiles(df: DataFrame, value: str, levels: Sequence[float], rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles: one row per level with a value within ``rank_error * n`` ranks."""
    accuracy = int(10 / rank_error)
    v = F.col(value)
    q = df.where(is_counted(v)).agg(F.percentile_approx(v, list(levels), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("level"), F.col("_q").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("level"), F.col("value"))
