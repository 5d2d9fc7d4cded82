"""Hit-rate estimates, running totals and tolerance stops."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same, duck_rows
from sparktally.functions.scalar import hit
from sparktally.operators.estimate import first_within_tolerance, running_estimate
from sparktally.operators.window import previous_values, running_sums
from sparktally.plans import estimates as E

CASES = ["trials_within_radius", "trials_hit_rate", "trials_hit_rate_by_batch", "trials_hit_rate_by_worker",
         "trials_running_estimate", "trials_first_within_tolerance", "trials_duplicate_deliveries",
         "reports_duplicate_deliveries", "reports_hit_rate_by_worker", "reports_running_estimate",
         "pi_until_tolerance", "trials_out_of_order_batches"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(E, name)(spark, base)
    assert_same(df.collect(), duck_rows(base, getattr(E, name.upper() + "_SQL")), columns=df.columns)


def test_radius_inclusive_and_strict(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.6, 0.8), (0.9, 0.9)], "x double, y double")
    assert df.where(hit("x", "y")).count() == 2
    assert df.where(hit("x", "y", inclusive=False)).count() == 0


def test_running_estimate_and_tolerance(spark):
    batches = spark.createDataFrame([(0, 1000, 770), (1, 1000, 801), (2, 1000, 700)], "batch long, trials long, hits long")
    run = running_estimate(batches, ["batch"], 4.0).orderBy("batch").collect()
    assert [round(r.estimate, 6) for r in run] == [3.08, 3.142, 3.028]
    first = first_within_tolerance(running_estimate(batches, ["batch"], 4.0), ["batch"], F.lit(math.pi), 1 / 1000).collect()
    assert [r.batch for r in first] == [1] and math.isclose(first[0].error, -0.000407, abs_tol=1e-6)
    none = first_within_tolerance(running_estimate(batches, ["batch"], 4.0), ["batch"], F.lit(math.pi), 1 / 10000)
    assert none.count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_sums_match_sequential(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.randrange(0, 100)) for i in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.s for r in running_sums(df, ["k"], {"s": "v"}, partitions).collect()}
    total = 0
    for k, v in sorted(rows):
        total += v
        assert got[k] == total


def test_points_running_estimate_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(0, 6), rng.random(), rng.random()) for _ in range(400)]
    # Points on the circle, at the origin and repeated rows count like any other trial.
    rows += [(2, 1.0, 0.0), (2, 0.6, 0.8), (5, 0.0, 0.0), (5, 0.0, 0.0), (0, 0.9, 0.9)]
    points = spark.createDataFrame(rows, "batch long, x double, y double")
    got = E.points_running_estimate(points).orderBy("batch").collect()
    cum_t = cum_h = 0
    for r, b in zip(got, sorted({b for b, _, _ in rows})):
        mine = [(x, y) for bb, x, y in rows if bb == b]
        hits = sum(1 for x, y in mine if x * x + y * y <= 1)
        cum_t, cum_h = cum_t + len(mine), cum_h + hits
        assert (r.batch, r.trials, r.hits, r.cum_trials, r.cum_hits) == (b, len(mine), hits, cum_t, cum_h)
        assert r.estimate == 4.0 * cum_h / cum_t
    first = E.first_within_final_estimate(E.points_running_estimate(points), accuracy=10).collect()
    target = 4.0 * cum_h / cum_t
    expect = next(r for r in got if abs(target - r.estimate) <= 0.1)
    assert [(r.batch, r.cum_trials) for r in first] == [(expect.batch, expect.cum_trials)]


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_previous_values_match_sequential(spark, partitions):
    rng = random.Random(partitions)
    keys = rng.sample(range(100_000), 300)
    rows = [(k, rng.choice([None, rng.randrange(0, 50)])) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: (r.pk, r.pv) for r in previous_values(df, ["k"], {"pk": "k", "pv": "v"}, partitions).collect()}
    prev = (None, None)
    for k, v in sorted(rows):
        assert got[k] == prev
        prev = (k, v)
