"""Statistics, histograms, medians and duplicate keys against DuckDB and hand-made inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck_rows
from sparktally.functions.scalar import bin_index, decimal_digit
from sparktally.operators.histogram import dense_histogram, merge_moments, bin_moments, summary_histogram
from sparktally.operators.median import approx_median, approx_quantiles, exact_median
from sparktally.operators.stats import duplicate_keys, group_summary, summary_stats
from sparktally.plans import readings as R
from sparktally.plans import shared as S

CASES = [
    (R, "readings_summary_stats"),
    (R, "readings_group_medians"),
    (R, "readings_digit_histogram"),
    (R, "readings_group_summary"),
    (R, "readings_all_group_summaries"),
    (R, "readings_bin_moments"),
    (R, "readings_summary_histogram"),
    (R, "readings_histogram_by_group"),
    (R, "readings_dense_histogram"),
    (R, "readings_bin_and_digit"),
    (R, "readings_duplicate_keys"),
    (R, "readings_duplicate_key_groups"),
    (R, "readings_reloaded_files"),
    (R, "readings_first_load_summary"),
    (R, "readings_late_files"),
    (R, "readings_group_drift"),
    (S, "events_value_histogram"),
    (S, "events_value_summary"),
    (S, "events_click_summary"),
    (S, "lineitem_price_median"),
    (S, "customer_balance_digits"),
    (S, "lineitem_duplicate_orderkeys"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    expected = duck_rows(sf001, getattr(module, name.upper() + "_SQL"))
    assert_same(df.collect(), expected, columns=df.columns)


@pytest.mark.parametrize("name", ["readings_summary_stats", "readings_all_group_summaries", "readings_summary_histogram",
                                  "readings_reloaded_files", "readings_first_load_summary", "readings_late_files",
                                  "readings_group_drift"])
def test_odd_tables(spark, name):
    from conftest import data_dir
    odd = data_dir("odd")
    df = getattr(R, name)(spark, odd)
    assert_same(df.collect(), duck_rows(odd, getattr(R, name.upper() + "_SQL")))


def test_bins_and_digits(spark):
    df = spark.createDataFrame([(v,) for v in [-0.1, 0.0, 1.0, 1.5, 0.3, 0.6, 0.7, None, float("nan")]], "v double")
    got = [tuple(r) for r in df.select(bin_index("v"), decimal_digit("v")).collect()]
    assert [g[0] for g in got] == [0, 0, 9, 9, 2, 5, 6, None, None]
    digits = spark.createDataFrame([(v,) for v in [0.48038, 0.29, 0.57, -0.123]], "v double")
    assert [r[0] for r in digits.select(decimal_digit("v")).collect()] == [8, 8, 6, 7]


def test_histogram_edge_cases(spark):
    df = spark.createDataFrame([(0.05,), (0.05,), (0.95,), (None,), (float("nan"),)], "v double")
    row = summary_histogram(df, "v").first()
    assert row.n == 3 and [tuple(p) for p in row.hist] == [(0, 2), (9, 1)]
    assert dense_histogram(df, "v").first().counts == [2, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    empty = summary_histogram(df.where("false"), "v").collect()
    assert len(empty) == 1 and empty[0].n == 0 and empty[0].mean is None and empty[0].hist == []


def test_moments_with_large_offset(spark):
    df = spark.createDataFrame([(1e9 + 1,), (1e9 + 2,), (1e9 + 3,)], "v double")
    row = merge_moments(bin_moments(df, "v", 10, 0.0, 1.0)).first()
    assert math.isclose(row.stddev ** 2, 2 / 3, rel_tol=1e-6)
    same = spark.createDataFrame([(0.1,), (0.1,), (0.1,)], "v double")
    assert merge_moments(bin_moments(same, "v")).first().stddev == 0.0


def test_four_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    row = summary_stats(df, "v").first()
    assert row.mean == 2.5 and row.median == 2.5 and math.isclose(row.stddev, 1.118034, rel_tol=1e-6)


@pytest.mark.parametrize("many_groups", [False, True])
def test_exact_median_selection_matches_numpy(spark, many_groups):
    rng = random.Random(7)
    rows = []
    # A hot group with a third of the rows, ties and a few extreme values, plus small groups.
    for i in range(3000):
        g = 1 if i % 3 == 0 else rng.randrange(2, 40)
        v = rng.choice([0.5, 0.25, rng.random(), rng.random() * 1e6, -rng.random()])
        rows.append((g, v))
    rows += [(1, 1.7e308), (1, -1.7e308), (99, None), (99, float("nan")), (98, 3.0)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, "v", ["g"], many_groups=many_groups).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        s = sorted(vals)
        n = len(s)
        lo, hi = s[(n + 1) // 2 - 1], s[n // 2]
        assert got[g][0] == n
        assert got[g][1] == (lo if lo == hi else lo + (hi - lo) * 0.5), g
    glob = exact_median(df, "v").first()
    allv = sorted(v for vals in groups.values() for v in vals)
    assert glob.n == len(allv) and glob.median == float(np.median(allv))


@pytest.mark.parametrize("many_groups", [False, True])
def test_exact_median_of_infinite_tied_and_widely_spread_values(spark, many_groups):
    inf = float("inf")
    groups = {1: [-inf, -inf, 1.0, inf, inf], 2: [2.0] * 500 + [3.0] * 499, 3: [10.0**k for k in range(-30, 31)], 4: [1.0, inf]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v double")
    assert {r.g: r.median for r in exact_median(df, "v", ["g"], many_groups=many_groups).collect()} == {1: 1.0, 2: 2.0, 3: 1.0, 4: inf}


@pytest.mark.parametrize("many_groups", [False, True])
def test_exact_median_of_odd_rows(spark, many_groups):
    # Distinct values of a large group keep the small ones from being counted first.
    rows = [(1, float(i)) for i in range(99)] + [(2, -0.0), (3, -0.0), (3, 0.0), (4, None), (4, 5.0), (4, 5.0), (5, math.nan), (None, 1.0)]
    medians = lambda rows: {r.g: (r.n, str(r.median)) for r in exact_median(
        spark.createDataFrame(rows, "g int, v double"), "v", ["g"], many_groups=many_groups).collect()}
    assert medians(rows) == {1: (99, "49.0"), 2: (1, "0.0"), 3: (2, "0.0"), 4: (2, "5.0")}
    assert medians([]) == {}


def test_approximate_medians_and_deciles_stay_within_their_rank_error(spark, sf001):
    readings = pq.read_table(f"{sf001}/readings.parquet", columns=["group_id", "value"]).to_pylist()
    values = [r for r in readings if r["value"] is not None and not math.isnan(r["value"])]

    def off(found, level, own):
        """How far the rank of ``found`` among ``own`` values is from ``level``, as a share of their number."""
        low, high = sum(v < found for v in own) / len(own), sum(v <= found for v in own) / len(own)
        return max(low - level, level - high, 0.0)

    medians = {r[0]: r["median"] for r in R.approx_group_medians(spark, sf001).collect()}
    for g in {r["group_id"] for r in values} - {None}:
        own = [r["value"] for r in values if r["group_id"] == g]
        assert off(medians[g], 0.5, own) <= 0.01 + 1 / len(own)
    deciles = [tuple(r) for r in R.approx_value_quantiles(spark, sf001).collect()]
    assert sorted(d[0] for d in deciles) == [i / 10 for i in range(1, 10)]
    assert all(off(value, level, [r["value"] for r in values]) <= 0.001 + 1 / len(values) for level, value in deciles)


def test_exact_median_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    row = exact_median(df, "v").collect()
    assert len(row) == 1 and row[0].n == 0 and row[0].median is None


def test_group_summary_no_match(spark):
    df = spark.createDataFrame([(2, 0.5)], "g long, v double")
    assert group_summary(df, "g", "v", group=1).count() == 0


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 2, 3, 3, 3]], "k long")
    assert sorted(tuple(r) for r in duplicate_keys(df, ["k"]).collect()) == [(1, 2), (3, 3)]


def test_approximate_quantiles_within_rank_error(spark, sf001):
    df = spark.read.parquet(f"{sf001}/readings.parquet")
    vals = sorted(r.value for r in df.select("value").collect() if r.value is not None and not math.isnan(r.value))
    n = len(vals)
    for row in approx_quantiles(df, "value", [0.1, 0.5, 0.9]).collect():
        lo = np.searchsorted(vals, row.value, "left") + 1
        hi = np.searchsorted(vals, row.value, "right")
        target = row.level * n
        assert lo - (0.001 * n + 1) <= target <= hi + (0.001 * n + 1)
    med = approx_median(df.where(F.col("group_id") == 1), "value", ["group_id"]).first()
    g1 = sorted(r.value for r in df.where("group_id = 1").select("value").collect()
                if r.value is not None and not math.isnan(r.value))
    lo = np.searchsorted(g1, med.median, "left") + 1
    hi = np.searchsorted(g1, med.median, "right")
    mid = (len(g1) + 1) / 2
    assert lo - 0.01 * len(g1) <= mid <= hi + 0.01 * len(g1)


def test_first_loads_keep_earliest_copy(spark):
    import datetime
    t0, t1 = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 5)
    rows = [(1, "f1", 1, t0, 7, 1, 0.5), (2, "f1", 2, t0, 7, 1, None), (3, "f1", 1, t1, 7, 1, 0.5),
            (4, "f2", 1, t1, 8, None, 0.25), (5, "f2", 1, t1, 8, None, 0.25)]
    df = spark.createDataFrame(rows, "reading_id long, source_file string, line_no long, loaded_at timestamp_ntz, "
                                     "record_key long, group_id long, value double")
    got = sorted((r.source_file, r.line_no, r.reading_id) for r in R.first_loads(df).collect())
    assert got == [("f1", 1, 1), ("f1", 2, 2), ("f2", 1, 4)]


def test_events_histogram_known_answer(spark, sf001):
    row = S.events_value_histogram(spark, sf001).first()
    assert (row.n, round(row.mean, 6), round(row.stddev, 6), row.min_value, row.max_value) == (
        10000, 49.630657, 49.099895, 0.01, 490.02)
    assert [p.n for p in row.hist] == [4517, 1818, 1211, 842, 531, 354, 253, 148, 115, 211]
