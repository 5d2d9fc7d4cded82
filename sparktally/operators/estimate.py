"""Hit-rate estimation: the share of trials meeting a predicate, scaled (4x for pi).

Trials that were delivered more than once are counted once; per-batch counts, running
estimates and the first batch whose running estimate is within a tolerance of a target
are all built from one pass of partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.operators.window import running_sums


def distinct_deliveries(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id, for inputs where a re-delivered id repeats an identical row.

    The exchange is on the id, so it spreads evenly even when one batch or worker holds a
    large share of the rows; later per-batch aggregations are partial before their own,
    much smaller, exchange.
    """
    return df.dropDuplicates([id_col])


def hit_rate(df: DataFrame, predicate: Column, counted: Column | None = None, scale: float = 1.0,
             by: Sequence[str] = ()) -> DataFrame:
    """``*by, trials, hits, estimate`` with estimate = scale * hits / trials (NULL when 0).

    ``counted`` says which rows are trials (default: all); rows that are not still make
    their group appear, with zero trials.
    """
    is_trial = counted if counted is not None else F.lit(True)
    trial = F.coalesce(is_trial, F.lit(False))
    grouped = df.groupBy(*by) if by else df
    agg = grouped.agg(F.count_if(trial).alias("trials"), F.count_if(trial & F.coalesce(predicate, F.lit(False))).alias("hits"))
    return agg.withColumn("estimate", estimate(F.col("hits"), F.col("trials"), scale))


def estimate(hits: Column, trials: Column, scale: float) -> Column:
    """scale * hits / trials in double arithmetic, NULL when there is no trial."""
    return F.when(trials > 0, F.lit(scale) * hits.cast("double") / trials.cast("double"))


def running_estimate(per_batch: DataFrame, order: Sequence[str], scale: float = 1.0,
                     trials: str = "trials", hits: str = "hits") -> DataFrame:
    """Adds cum_trials, cum_hits and the running estimate after each batch, in ``order``."""
    run = running_sums(per_batch, order, {"cum_trials": trials, "cum_hits": hits})
    return run.withColumn("estimate", estimate(F.col("cum_hits"), F.col("cum_trials"), scale))


def first_within_tolerance(running: DataFrame, order: Sequence[str], target: Column, tolerance: float) -> DataFrame:
    """The first row, in ``order``, whose |target - estimate| <= tolerance; no row if none.

    Adds ``error = target - estimate``. The limit is the feature (the first crossing), and
    Spark runs it as a per-task top-1 followed by a merge of one row per task.
    """
    with_error = running.withColumn("error", target - F.col("estimate"))
    return with_error.where(F.abs(F.col("error")) <= F.lit(tolerance)).orderBy(*order).limit(1)
