"""Monte Carlo estimates of pi from recorded trials, worker reports and line items.

A trial is a point (x, y); it is a hit when x*x + y*y <= 1 (on the circle counts), and
four times the hit rate estimates pi. Re-delivered trials and reports count once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.scalar import hit
from sparktally.operators.estimate import (
    distinct_deliveries,
    estimate,
    first_within_tolerance,
    hit_rate,
    running_estimate,
)
from sparktally.operators.stats import repeated_ids
from sparktally.operators.window import previous_values
from sparktally.session import read_table

PI_SCALE = 4.0
ACCURACY = 1000


def _trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials with each trial_id once (copies of a re-delivered batch are identical)."""
    raw = read_table(spark, base_dir, "trials").select("trial_id", "batch_id", "worker_id", "x", "y")
    return distinct_deliveries(raw, "trial_id")


def _counted():
    return F.col("x").isNotNull() & F.col("y").isNotNull()


def trials_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trials whose point lies inside or on the unit circle."""
    t = _trials(spark, base_dir)
    return t.where(_counted() & hit("x", "y")).select("trial_id", "batch_id", "x", "y")


def trials_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial count, hits and 4 * hits / trials over all distinct trials."""
    return hit_rate(_trials(spark, base_dir), hit("x", "y"), _counted(), PI_SCALE)


def trials_hit_rate_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch trial count, hits and estimate (a batch of only NULL points has 0 trials)."""
    return hit_rate(_trials(spark, base_dir), hit("x", "y"), _counted(), PI_SCALE, by=["batch_id"])


def trials_hit_rate_by_worker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-worker trial count, hits and estimate."""
    return hit_rate(_trials(spark, base_dir), hit("x", "y"), _counted(), PI_SCALE, by=["worker_id"])


def trials_running_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals and estimate after each batch, batches taken in batch_id order."""
    per_batch = trials_hit_rate_by_batch(spark, base_dir).drop("estimate")
    return running_estimate(per_batch, ["batch_id"], PI_SCALE).select(
        "batch_id", "trials", "hits", "cum_trials", "cum_hits", "estimate")


def trials_first_within_tolerance(spark: SparkSession, base_dir: str, accuracy: int = ACCURACY) -> DataFrame:
    """First batch after which the running estimate is within 1/accuracy of pi."""
    running = trials_running_estimate(spark, base_dir)
    return first_within_tolerance(running, ["batch_id"], F.lit(math.pi), 1.0 / accuracy).select(
        "batch_id", "cum_trials", "cum_hits", "estimate", "error")


def trials_duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials delivered more than once, with their batch and number of copies."""
    raw = read_table(spark, base_dir, "trials").select("trial_id", "batch_id")
    return repeated_ids(raw, "trial_id", "batch_id")


def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "batch_reports").select("report_id", "worker_id", "batch_size", "hits",
                                                              "reported_at")
    return distinct_deliveries(raw, "report_id")


def reports_duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker reports delivered more than once, with their worker and number of copies."""
    raw = read_table(spark, base_dir, "batch_reports").select("report_id", "worker_id")
    return repeated_ids(raw, "report_id", "worker_id")


def reports_hit_rate_by_worker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-worker total trials, hits and estimate from distinct reports."""
    agg = _reports(spark, base_dir).groupBy("worker_id").agg(
        F.sum("batch_size").alias("trials"), F.sum("hits").alias("hits"))
    return agg.withColumn("estimate", estimate(F.col("hits"), F.col("trials"), PI_SCALE))


def reports_running_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals, estimate and error (pi - estimate) after each report in arrival order."""
    run = running_estimate(_reports(spark, base_dir), ["reported_at", "report_id"], PI_SCALE,
                           trials="batch_size", hits="hits")
    return run.select("report_id", "cum_trials", "cum_hits", "estimate",
                      (F.lit(math.pi) - F.col("estimate")).alias("error"))


def pi_until_tolerance(spark: SparkSession, base_dir: str, accuracy: int = ACCURACY) -> DataFrame:
    """Totals at the first report, in arrival order, whose running estimate is within 1/accuracy of pi."""
    run = running_estimate(_reports(spark, base_dir), ["reported_at", "report_id"], PI_SCALE,
                           trials="batch_size", hits="hits")
    first = first_within_tolerance(run, ["reported_at", "report_id"], F.lit(math.pi), 1.0 / accuracy)
    return first.select("report_id", F.col("cum_trials").alias("trials"), F.col("cum_hits").alias("hits"),
                        "estimate", "error")


def sampling_effort_by_accuracy(spark: SparkSession, base_dir: str, accuracies: Sequence[int] = (10, 100, 1000)) -> DataFrame:
    """Trials that an estimate of pi needs for each accuracy when pi itself is unknown.

    The first report, in arrival order, after which half the 95% confidence interval is at most
    1/accuracy, with the totals up to it; NULLs when no report gets there. One running sum
    serves all accuracies.
    """
    order = ["reported_at", "report_id"]
    run = running_estimate(_reports(spark, base_dir), order, PI_SCALE, trials="batch_size", hits="hits")
    rate = F.col("cum_hits") / F.col("cum_trials")
    margin = F.lit(1.96 * PI_SCALE) * F.sqrt(rate * (1 - rate) / F.col("cum_trials"))
    known = run.where("0 < cum_hits and cum_hits < cum_trials").withColumn("margin", margin)
    row = F.struct("report_id", F.col("cum_trials").alias("trials"), F.col("cum_hits").alias("hits"), "estimate", "margin")
    first = known.agg(*[F.min_by(row, F.when(F.col("margin") <= 1.0 / a, F.struct(*order))).alias(str(a)) for a in accuracies])
    each = F.array(*[F.struct(F.lit(a).alias("accuracy"), F.col(f"`{a}`").alias("first")) for a in accuracies])
    return first.select(F.inline(each)).select("accuracy", "first.*")


def points_running_estimate(points: DataFrame, batch: str = "batch", x: str = "x", y: str = "y") -> DataFrame:
    """Trial points (every row a trial) to per-batch trials, hits, running totals and estimate.

    One row per batch in ``batch`` order: batch, trials, hits, cum_trials, cum_hits and
    estimate = 4 * cum_hits / cum_trials.
    """
    per_batch = hit_rate(points, hit(x, y), None, PI_SCALE, by=[batch]).drop("estimate")
    return running_estimate(per_batch, [batch], PI_SCALE).select(
        batch, "trials", "hits", "cum_trials", "cum_hits", "estimate")


def first_within_final_estimate(running: DataFrame, batch: str = "batch", accuracy: int = ACCURACY) -> DataFrame:
    """First batch whose running estimate is within 1/accuracy of the estimate over all batches.

    ``running`` is the output of :func:`points_running_estimate`; the overall estimate is
    the running estimate of its last batch.
    """
    # One scalar, read from the per-batch table (one row per batch), becomes a literal.
    target = running.agg(F.max_by("estimate", batch)).first()[0]
    if target is None:
        return running.where(F.lit(False)).select(
            batch, "cum_trials", "cum_hits", "estimate", F.lit(None).cast("double").alias("error"))
    return first_within_tolerance(running, [batch], F.lit(target), 1.0 / accuracy).select(
        batch, "cum_trials", "cum_hits", "estimate", "error")


def trials_out_of_order_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches whose earliest sent_at is before the latest sent_at of the batch before them.

    Batches are taken in batch_id order; a re-delivered batch repeats identical rows, so
    it changes neither bound. Per batch one partial aggregation, then a distributed lag.
    """
    t = read_table(spark, base_dir, "trials").select("batch_id", "sent_at")
    per_batch = t.groupBy("batch_id").agg(F.min("sent_at").alias("min_sent_at"), F.max("sent_at").alias("max_sent_at"))
    lagged = previous_values(per_batch, ["batch_id"], {"previous_batch_id": "batch_id",
                                                       "previous_max_sent_at": "max_sent_at"})
    return lagged.where(F.col("min_sent_at") < F.col("previous_max_sent_at")).select(
        "batch_id", "min_sent_at", "max_sent_at", "previous_batch_id", "previous_max_sent_at")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return; the test suite compares the jobs with them.
_TRIALS = """
t AS (SELECT DISTINCT trial_id, batch_id, worker_id, x, y FROM trials),
c AS (SELECT *, x IS NOT NULL AND y IS NOT NULL AS counted,
             x IS NOT NULL AND y IS NOT NULL AND x * x + y * y <= 1 AS is_hit FROM t)
"""

TRIALS_WITHIN_RADIUS_SQL = f"""
WITH {_TRIALS} SELECT trial_id, batch_id, x, y FROM c WHERE is_hit
"""

TRIALS_HIT_RATE_SQL = f"""
WITH {_TRIALS}
SELECT count_if(counted)::BIGINT AS trials, count_if(is_hit)::BIGINT AS hits,
       CASE WHEN count_if(counted) > 0 THEN 4.0 * count_if(is_hit) / count_if(counted) END AS estimate FROM c
"""

TRIALS_HIT_RATE_BY_BATCH_SQL = f"""
WITH {_TRIALS}
SELECT batch_id, count_if(counted)::BIGINT AS trials, count_if(is_hit)::BIGINT AS hits,
       CASE WHEN count_if(counted) > 0 THEN 4.0 * count_if(is_hit) / count_if(counted) END AS estimate
FROM c GROUP BY batch_id
"""

TRIALS_HIT_RATE_BY_WORKER_SQL = TRIALS_HIT_RATE_BY_BATCH_SQL.replace("batch_id", "worker_id")

TRIALS_RUNNING_ESTIMATE_SQL = f"""
WITH {_TRIALS},
b AS (SELECT batch_id, count_if(counted)::BIGINT AS trials, count_if(is_hit)::BIGINT AS hits FROM c GROUP BY 1),
r AS (SELECT *, sum(trials) OVER (ORDER BY batch_id)::BIGINT AS cum_trials,
             sum(hits) OVER (ORDER BY batch_id)::BIGINT AS cum_hits FROM b)
SELECT *, CASE WHEN cum_trials > 0 THEN 4.0 * cum_hits / cum_trials END AS estimate FROM r
"""

TRIALS_FIRST_WITHIN_TOLERANCE_SQL = f"""
WITH r AS ({TRIALS_RUNNING_ESTIMATE_SQL})
SELECT batch_id, cum_trials, cum_hits, estimate, pi() - estimate AS error FROM r
WHERE abs(pi() - estimate) <= 1.0 / 1000 ORDER BY batch_id LIMIT 1
"""

TRIALS_DUPLICATE_DELIVERIES_SQL = """
SELECT trial_id, any_value(batch_id) AS batch_id, count(*)::BIGINT AS n FROM trials GROUP BY 1 HAVING count(*) > 1
"""

REPORTS_DUPLICATE_DELIVERIES_SQL = """
SELECT report_id, any_value(worker_id) AS worker_id, count(*)::BIGINT AS n FROM batch_reports
GROUP BY 1 HAVING count(*) > 1
"""

REPORTS_HIT_RATE_BY_WORKER_SQL = """
WITH r AS (SELECT DISTINCT * FROM batch_reports)
SELECT worker_id, sum(batch_size)::BIGINT AS trials, sum(hits)::BIGINT AS hits,
       4.0 * sum(hits) / sum(batch_size) AS estimate FROM r GROUP BY 1
"""

REPORTS_RUNNING_ESTIMATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM batch_reports),
c AS (SELECT report_id, sum(batch_size) OVER w::BIGINT AS cum_trials, sum(hits) OVER w::BIGINT AS cum_hits,
             reported_at FROM r WINDOW w AS (ORDER BY reported_at, report_id))
SELECT report_id, cum_trials, cum_hits, 4.0 * cum_hits / cum_trials AS estimate,
       pi() - 4.0 * cum_hits / cum_trials AS error FROM c
"""

PI_UNTIL_TOLERANCE_SQL = """
WITH r AS (SELECT DISTINCT * FROM batch_reports),
c AS (SELECT report_id, reported_at, sum(batch_size) OVER w::BIGINT AS trials, sum(hits) OVER w::BIGINT AS hits
      FROM r WINDOW w AS (ORDER BY reported_at, report_id))
SELECT report_id, trials, hits, 4.0 * hits / trials AS estimate, pi() - 4.0 * hits / trials AS error FROM c
WHERE abs(pi() - 4.0 * hits / trials) <= 1.0 / 1000 ORDER BY reported_at, report_id LIMIT 1
"""

SAMPLING_EFFORT_BY_ACCURACY_SQL = """
WITH r AS (SELECT DISTINCT * FROM batch_reports),
c AS (SELECT report_id, reported_at, sum(batch_size) OVER w::BIGINT AS trials, sum(hits) OVER w::BIGINT AS hits
      FROM r WINDOW w AS (ORDER BY reported_at, report_id)),
m AS (SELECT *, 4.0 * hits / trials AS estimate, 1.96 * 4 * sqrt(hits / trials * (1 - hits / trials) / trials) AS margin
      FROM c WHERE 0 < hits AND hits < trials),
a AS (SELECT unnest([10, 100, 1000])::INTEGER AS accuracy)
SELECT accuracy, report_id, trials, hits, estimate, margin FROM a LEFT JOIN m ON margin <= 1.0 / accuracy
QUALIFY row_number() OVER (PARTITION BY accuracy ORDER BY reported_at, report_id) = 1
"""

TRIALS_OUT_OF_ORDER_BATCHES_SQL = """
WITH b AS (SELECT batch_id, min(sent_at) AS min_sent_at, max(sent_at) AS max_sent_at FROM trials GROUP BY 1),
l AS (SELECT *, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id,
             lag(max_sent_at) OVER (ORDER BY batch_id) AS previous_max_sent_at FROM b)
SELECT batch_id, min_sent_at, max_sent_at, previous_batch_id, previous_max_sent_at FROM l
WHERE min_sent_at < previous_max_sent_at
"""
