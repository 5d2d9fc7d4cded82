"""Equal-width histograms with mergeable moments.

The plan is map-side partial aggregation by bin (at most ``bins`` rows per task leave the
scan), one small exchange by bin, and a final merge of at most ``bins`` rows per group.
The merge carries the centred sum of squares (m2) of every bin and pools them around the
overall mean, so the standard deviation stays accurate when values share a large offset;
the naive E[x^2] - mean^2 form cancels to zero or turns negative there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.scalar import bin_index, is_counted

HIST_FIELDS = "bin", "n"


def bin_moments(df: DataFrame, value: str, bins: int = 10, lo: float = 0.0, hi: float = 1.0,
                by: Sequence[str] = ()) -> DataFrame:
    """Count, sum, sum of squares, centred sum of squares, min and max per (group, bin).

    NULL and NaN values are left out; out-of-range values are clamped into the first or
    last bin but their moments use the value as it is.
    """
    v = F.col(value)
    counted = df.where(is_counted(v)).select(*by, v.alias("_v"), bin_index(v, bins, lo, hi).alias("bin"))
    x = F.col("_v")
    return counted.groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("total"),
        F.sum(x * x).alias("sum_sq"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("m2"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
    )


def sorted_pairs(key: str, count: str = "n") -> Column:
    """Aggregate: the (key, n) pairs of a group, sorted by key."""
    return F.sort_array(F.collect_list(F.struct(F.col(key).alias(key), F.col(count).alias("n"))))


def merge_moments(moments: DataFrame, by: Sequence[str] = (), hist: bool = True) -> DataFrame:
    """Rolls per-bin moment rows up to n, mean, population stddev, min, max (and the histogram).

    m2 of the union is sum(m2_i + n_i * (mean_i - mean)^2) / n; the overall mean comes from a
    window over the moment rows of the group, which are at most ``bins`` rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    with_mean = moments.withColumn("_mean", F.sum("total").over(w) / F.sum("n").over(w))
    part_mean = F.col("total") / F.col("n")
    spread = F.col("m2") + F.col("n") * (part_mean - F.col("_mean")) * (part_mean - F.col("_mean"))
    n = F.coalesce(F.sum("n"), F.lit(0).cast("bigint"))
    aggs = [
        n.alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        # greatest() skips NULL, so guard the empty case explicitly.
        F.when(F.sum("n") > 0, F.sqrt(F.greatest(F.sum(spread) / F.sum("n"), F.lit(0.0)))).alias("stddev"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    if hist:
        aggs.append(sorted_pairs("bin").alias("hist"))
    grouped = with_mean.groupBy(*by) if by else with_mean
    return grouped.agg(*aggs)


def summary_histogram(df: DataFrame, value: str, bins: int = 10, lo: float = 0.0, hi: float = 1.0,
                      by: Sequence[str] = ()) -> DataFrame:
    """One row (per group) of n, mean, stddev, min_value, max_value and the sparse histogram.

    ``hist`` holds the non-empty bins as (bin, n) pairs in bin order. Without groups, empty
    input gives n = 0, NULL statistics and an empty histogram; grouped, it gives no rows.
    """
    return merge_moments(bin_moments(df, value, bins, lo, hi, by), by)


def dense_counts(hist, bins: int) -> Column:
    """Bare counts for bins 0..bins-1 from sparse (bin, n) pairs, zero where a bin is empty."""
    lookup = F.map_from_entries(hist if isinstance(hist, Column) else F.col(hist))
    return F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                       lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0).cast("bigint")))


def bare_counts(hist) -> Column:
    """The counts of sparse (bin, n) pairs without their labels, in bin order."""
    return F.transform(hist if isinstance(hist, Column) else F.col(hist), lambda p: p["n"])


def dense_histogram(df: DataFrame, value: str, bins: int = 10, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """One row: ``counts``, exactly ``bins`` counts in bin order with zeros for empty bins."""
    merged = merge_moments(bin_moments(df, value, bins, lo, hi))
    return merged.select(dense_counts("hist", bins).alias("counts"))


def ordered_histogram(moments: DataFrame, labels: bool = True, dense_bins: int | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """The non-empty bins of per-bin rows (``bin, n``) collected in bin order, per group.

    ``hist`` holds (bin, n) pairs; with ``labels=False`` bare counts; with ``dense_bins``
    exactly that many counts, zero for empty bins. At most one row per bin is collected.
    """
    grouped = moments.groupBy(*by) if by else moments
    pairs = grouped.agg(sorted_pairs("bin").alias("hist"))
    if dense_bins is not None:
        return pairs.select(*by, dense_counts("hist", dense_bins).alias("hist"))
    if not labels:
        return pairs.select(*by, bare_counts("hist").alias("hist"))
    return pairs
