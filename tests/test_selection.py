"""Choosing k, latest rows per key, acceptance of record files and sampling effort, on small made-up rows."""

from __future__ import annotations

import datetime
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from conftest import data_dir
from oracle import assert_same, duck_rows
from sparktally.operators import model_choice
from sparktally.operators.median import exact_median
from sparktally.operators.stats import keep_latest
from sparktally.plans import estimates as E
from sparktally.plans import readings as R
from sparktally.plans import records
from test_clustering import _numpy_kmeans


def test_lowest_variations_equal_numpy_and_share_their_scans(spark, monkeypatch):
    rng = np.random.default_rng(3)
    sets = {"a": rng.normal(size=(60, 2)) + rng.integers(0, 3, (60, 1)) * 5, "b": rng.normal(size=(40, 1)), "few": np.array([[1.0], [1.0], [4.0]])}
    rows = [(i, s, x.tolist(), "extra") for s, xs in sets.items() for i, x in enumerate(xs)]
    points = spark.createDataFrame(rows, "point_id long, point_set string, features array<double>, start string").repartition(5)
    passes = []
    one_pass = model_choice.run_totals
    monkeypatch.setattr(model_choice, "run_totals", lambda *a: passes.append(1) or one_pass(*a))
    found = {(r.point_set, r.k): r.variation for r in model_choice.lowest_variations(points, most=5, starts=3, iterations=4).collect()}
    assert len(passes) == 4
    expected = {}
    for s, xs in sets.items():
        for k in range(1, min(5, len(xs)) + 1):
            starts = [sorted(range(len(xs)), key=lambda i: hashlib.md5(f"{start}:{i}".encode()).hexdigest())[:k] for start in (1, 2, 3)]
            expected[s, k] = min(_numpy_kmeans(xs, xs[start], 4)[0][-1] for start in starts)
    assert found.keys() == expected.keys() and all(math.isclose(found[x], v, rel_tol=1e-9, abs_tol=1e-12) for x, v in expected.items())


def test_no_points_give_no_choice(spark):
    assert model_choice.lowest_variations(spark.createDataFrame([], "point_id long, point_set string, features array<double>")).count() == 0


def test_latest_rows_and_the_rest_make_up_the_table(spark, tmp_path):
    rng = random.Random(2)
    day = lambda: rng.choice([None, *[datetime.datetime(2026, 1, d) for d in (1, 2, 3)]])
    # Half of the rows have one key; some rows repeat in full.
    rows = [(rng.choice([7, 7, 7, None, 1, 2]), i // 2 if i % 10 < 2 else i, day(), rng.choice([None, float("nan"), 0.5])) for i in range(300)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k long, id long, at timestamp_ntz, v double").repartition(6)
    current, rest = keep_latest(df, ["k"], ["at", "id"], str(tmp_path / "split"))
    key = lambda r: str(tuple(r))
    assert Counter(map(key, current.collect())) + Counter(map(key, rest.collect())) == Counter(map(key, rows))
    order = lambda r: (r[2] is not None, r[2] or datetime.datetime.min, r[1])
    best = {k: max(order(r) for r in rows if r[0] == k) for k in {r[0] for r in rows}}
    assert {r.k: order(r) for r in current.collect()} == best and current.count() == len(best)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(R.latest_reading_per_key, R.LATEST_READING_PER_KEY_SQL), (E.sampling_effort_by_accuracy, E.SAMPLING_EFFORT_BY_ACCURACY_SQL)])
def test_jobs_match_sql(spark, job, sql, scale):
    df = job(spark, data_dir(scale))
    assert_same(df.collect(), duck_rows(data_dir(scale), sql), columns=df.columns)


def test_sampling_effort_of_few_reports(spark, tmp_path):
    t = lambda m: datetime.datetime(2026, 1, 1, 0, m)
    # The first report has only hits, so its margin says nothing; the third arrives first among equals and twice.
    rows = [(1, 0, 1000, 1000, t(0)), (3, 0, 4000, 3000, t(1)), (3, 0, 4000, 3000, t(1)), (4, 1, 10**6, 785_000, t(1))]
    spark.createDataFrame(rows, "report_id long, worker_id int, batch_size long, hits long, reported_at timestamp_ntz").write.parquet(f"{tmp_path}/batch_reports.parquet")
    found = {r.accuracy: r for r in E.sampling_effort_by_accuracy(spark, str(tmp_path)).collect()}
    assert (found[10].report_id, found[10].trials, found[10].hits, found[10].estimate) == (3, 5000, 4000, 3.2)
    assert math.isclose(found[10].margin, 1.96 * 4 * math.sqrt(0.8 * 0.2 / 5000))
    assert found[100].report_id == 4 and tuple(found[1000]) == (1000, None, None, None, None, None)


def test_record_files_are_read_as_they_lie(spark, tmp_path):
    # Deliberately broken record lines, made up for the test.
    files = {"a%2Fb.txt": "1\t2\t0.5\n +3 -4  1e-3\r\n\n \t\n1 2\n1 2 3 4\nx 2 3\n9223372036854775808 2 3\n1 2 nan\n1 2 .5\n1,2,3\n", "2026-01-01": "1 2 0x1\n1 2 3", "empty": ""}
    for name, text in files.items():
        folder = tmp_path / f"file_name={name}"
        folder.mkdir()
        for part in ("part-1.txt", "part-2.txt") if name == "2026-01-01" else ("part-1.txt",):
            (folder / part).write_bytes(text.encode())
    found = {r.file_name: tuple(r)[1:] for r in records.record_files_quality(spark, str(tmp_path)).collect()}
    assert found == {"a/b.txt": (11, 3, 2, 3, 2, 1), "2026-01-01": (4, 2, 0, 0, 0, 2)}


@pytest.mark.parametrize(("one", "other", "middle"), [(-1e308, 1.7e308, 0.35e308), (1.7e308, 1.6e308, 1.65e308)])
def test_median_of_far_apart_values_is_finite(spark, one, other, middle):
    assert math.isclose(exact_median(spark.createDataFrame([(one,), (other,)], "v double"), "v").first()["median"], middle)
