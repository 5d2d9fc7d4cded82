"""Summary statistics, digit counts and duplicate-key reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.scalar import decimal_digit, is_counted
from sparktally.operators.histogram import sorted_pairs
from sparktally.operators.median import exact_median
from sparktally.operators.window import running_sums_by_key, split_for_sorting


def moment_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, population stddev, min and max of the counted values (NULL and NaN left out).

    Spark's central-moment aggregates merge partial states exactly (Chan et al.), so the
    standard deviation is accurate also when values share a large offset.
    """
    v = F.col(value)
    counted = df.where(is_counted(v))
    grouped = counted.groupBy(*by) if by else counted
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stddev"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def summary_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Statistics with the exact median: ``*by, n, mean, stddev, min_value, max_value, median``."""
    stats = moment_stats(df, value, by)
    med = exact_median(df, value, by).drop("n")
    if by:
        return stats.join(med, list(by), "left").select(*by, "n", "mean", "stddev", "min_value", "max_value", "median")
    # Both sides are exactly one row.
    return stats.withColumn("_one", F.lit(1)).join(med.withColumn("_one", F.lit(1)), "_one").drop("_one")


def digit_histogram(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows ``*by, digit, n``: counted values per second decimal digit (non-empty digits only)."""
    v = F.col(value)
    return (df.where(is_counted(v)).select(*by, decimal_digit(v).alias("digit"))
            .groupBy(*by, "digit").agg(F.count(F.lit(1)).alias("n")))


def digit_pairs(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``*by, digits``: the non-empty (digit, n) pairs of each group in digit order."""
    counts = digit_histogram(df, value, by)
    grouped = counts.groupBy(*by) if by else counts
    return grouped.agg(sorted_pairs("digit").alias("digits"))


def moment_digit_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """``moment_stats`` plus ``digits`` (non-empty (digit, n) pairs in digit order) in one scan.

    The ten digit counts are ``count_if`` aggregates beside the moments, so the values are
    read and exchanged once (partial aggregation per task) for both.
    """
    v = F.col(value)
    digit = decimal_digit(v)
    counted = df.where(is_counted(v))
    counts = F.array(*[F.struct(F.lit(d).alias("digit"), F.count_if(digit == d).alias("n")) for d in range(10)])
    agg = counted.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("stddev"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), counts.alias("_d"))
    return agg.select(*by, "n", "mean", "stddev", "min_value", "max_value",
                      F.filter("_d", lambda p: p["n"] > 0).alias("digits"))


def group_summary(df: DataFrame, group_col: str, value: str, group=None) -> DataFrame:
    """Statistics, exact median and digit counts per group, for one group or all of them.

    With ``group`` given, only rows whose group equals it (compared as integers) are used
    and the filter reaches the Parquet scan. Groups without a counted value give no row.
    Moments and digit counts come from one aggregation; the exact median adds its own passes.
    """
    rows = df.where(F.col(group_col).isNotNull())
    if group is not None:
        rows = rows.where(F.col(group_col) == F.lit(group).cast("bigint"))
    stats = moment_digit_stats(rows, value, [group_col])
    med = exact_median(rows, value, [group_col]).drop("n")
    return stats.join(med, group_col).select(group_col, "n", "mean", "stddev", "min_value",
                                             "max_value", "median", "digits")


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Splits a table into the latest row of each key and the rest, written to ``current`` and ``superseded`` under ``path``.

    The latest row has the greatest ``order`` columns, NULLs counting as earliest; of equal rows
    one is kept. Every task first picks its own latest rows, and the rest is the table less these
    rows, dealt by whole rows, so a key may hold any share of the table. Each row of ``df`` ends
    up in one of the two tables. Returns both, read back.
    """
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_latest")).select("_latest.*")
    latest.write.parquet(f"{path}/current")
    current = df.sparkSession.read.schema(df.schema).parquet(f"{path}/current")
    df.exceptAll(current).write.parquet(f"{path}/superseded")
    return current, df.sparkSession.read.schema(df.schema).parquet(f"{path}/superseded")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """``*keys, n`` for every key occurring on more than one row; nothing is removed.

    A partial count per task comes before the exchange, so a hot key costs one row per task.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def repeated_ids(df: DataFrame, key: str, constant: str, count_col: str = "n") -> DataFrame:
    """``key, constant, n`` for ids delivered more than once; ``constant`` is equal on all copies."""
    return (df.groupBy(key).agg(F.first(constant).alias(constant), F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def uniform_distance(df: DataFrame, value: str, key: str) -> DataFrame:
    """``key, n, distance, score``: Kolmogorov-Smirnov distance of each key's values from the uniform distribution on [0, 1].

    NULL and NaN values and rows without a key are left out. ``score`` is the distance times the
    square root of n, which makes keys of different size comparable. A key that fits in one
    partition is sorted there; where values mostly repeat, and of larger keys, equal values are
    counted first and the counts spread over tasks.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value)).select(key, value)
    few, many = split_for_sorting(rows, [key])
    counts = many.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    # Equal values of an uncounted key climb their step row by row; no gap on the way is wider than at its ends.
    steps = running_sums_by_key(few.withColumn("_c", F.lit(1)), key, [value], {"_upto": "_c"}, spread=False).unionByName(
        running_sums_by_key(counts, key, [value], {"_upto": "_c"}))
    expected = F.least(F.greatest(F.col(value), F.lit(0.0)), F.lit(1.0))
    gap = F.greatest(F.abs(F.col("_upto") / F.col("_upto_total") - expected), F.abs((F.col("_upto") - F.col("_c")) / F.col("_upto_total") - expected))
    return steps.groupBy(key).agg(F.first("_upto_total").alias("n"), F.max(gap).alias("distance")).withColumn("score", F.col("distance") * F.sqrt("n"))
