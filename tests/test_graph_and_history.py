"""Versions over time, triple patterns, validation, silhouettes, uniformity and iCalendar files, on rows made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck_rows
from sparktally.operators.graph import XSD, valid_moment
from sparktally.operators.icalendar import event_component, folded_line, write_calendars
from sparktally.operators.silhouette import silhouettes
from sparktally.operators.stats import uniform_distance
from sparktally.operators.window import running_sums_by_key, split_for_sorting
from sparktally.plans import clustering, graph, readings


def test_running_sums_of_a_key_that_fills_several_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), i, rng.randrange(5)) for i in range(300)]
    found = running_sums_by_key(spark.createDataFrame(rows, "k string, i long, x long"), "k", ["i"], {"s": "x"}, partitions=7).collect()
    assert len(found) == len(rows)
    for k, i, _, s, total in found:
        own = [(j, x) for key, j, x in rows if key == k]
        assert (s, total) == (sum(x for j, x in own if j <= i), sum(x for _, x in own))


def test_large_keys_and_repeated_rows_are_counted_before_they_are_sorted(spark):
    rows = [(k, i) for k in ["hot"] * 20 + list("abcdefgh") for i in range(20)]
    rows = [(k, n if k == "hot" else i) for n, (k, i) in enumerate(rows)]
    split = lambda rows: [Counter(r.k for r in part.collect()) for part in split_for_sorting(spark.createDataFrame(rows, "k string, i long"), ["k"])]
    assert split(rows) == [dict.fromkeys("abcdefgh", 20), {"hot": 400}]
    assert split(rows * 5) == [{}, Counter(k for k, _ in rows * 5)]
    assert split([]) == [{}, {}]


@pytest.mark.parametrize(("kind", "good", "bad"), [
    ("date", ["2026-02-28", "2024-02-29", "2000-02-29", "0000-02-29", "-0004-02-29", "12026-01-31Z", "2026-04-30+14:00", "2026-04-30-13:59"],
     ["2026-02-29", "1900-02-29", "2026-04-31", "2026-4-30", "026-04-30", "02026-04-30", "2026-04-30T00:00:00", " 2026-04-30", "2026-04-30\n", "2026-04-30+14:01", "", None]),
    ("dateTime", ["2026-02-28T23:59:59.123Z", "2026-02-28T24:00:00", "2026-02-28T24:00:00.00"],
     ["2026-02-28", "2026-02-28T24:00:01", "2026-02-28T23:60:00", "2026-02-28T23:59:60", "2026-02-28T23:59", "2026-02-28 23:59:59", "2026-02-30T00:00:00"]),
])
def test_dates_by_xml_schema(spark, kind, good, bad):
    rows = spark.createDataFrame([(x, x in good) for x in good + bad], "x string, ok boolean")
    assert rows.where(valid_moment(F.col("x"), F.lit(XSD + kind)) != F.col("ok")).collect() == []


def test_silhouettes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    # Far from the origin, where differences of large squares would lose all digits.
    points = [("a", c, (1e6 + rng.normal(size=2) + 4 * c).tolist()) for c, n in ((0, 12), (1, 7), (2, 1)) for _ in range(n)]
    points += [("same", c, [float(c)]) for c in (0, 0, 1, 1)] + [("one", 3, [1.0]), ("one", 3, [2.0])]
    members = {}
    for s, c, x in points:
        members.setdefault((s, c), []).append(np.array(x))
    distance = lambda x, others: float(np.mean([((x - y) ** 2).sum() for y in others]))
    expected = []
    for (s, c), xs in members.items():
        others, values = [ys for (t, d), ys in members.items() if t == s and d != c], []
        for i, x in enumerate(xs):
            if not others:
                values = None
                break
            a, b = distance(x, xs[:i] + xs[i + 1:]) if len(xs) > 1 else None, min(distance(x, ys) for ys in others)
            values.append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
        expected.append((s, c, len(xs), values and float(np.mean(values))))
    means = spark.createDataFrame([(s, c, np.mean(xs, axis=0).tolist()) for (s, c), xs in members.items()], "point_set string, cluster int, centroid array<double>")
    found = silhouettes(spark.createDataFrame(points, "point_set string, cluster int, features array<double>").repartition(3), means)
    assert_same(found.collect(), (found.columns, expected), rel=1e-6)


def test_uniform_distance_equals_the_largest_gap(spark):
    rng = random.Random(4)
    rows = [(1, rng.choice([round(rng.random(), 1), rng.random()])) for _ in range(300)]
    rows += [(2, 0.5), (3, -1.0), (3, 2.0), (4, None), (5, math.nan), (None, 0.1), (6, 0.0), (6, -0.0), (7, math.inf)]
    # Groups of ordinary size, clipped at both ends.
    rows += [(g, rng.choice([0.0, 1.0, rng.random(), rng.random()])) for g in range(10, 40) for _ in range(12)]
    values = {}
    for g, v in rows:
        if g is not None and v is not None and not math.isnan(v):
            values.setdefault(g, []).append(v)
    gap = lambda vs, x: max(abs(sum(v <= x for v in vs) / len(vs) - min(max(x, 0), 1)), abs(sum(v < x for v in vs) / len(vs) - min(max(x, 0), 1)))
    expected = [(g, len(vs), d := max(gap(vs, x) for x in vs), d * math.sqrt(len(vs))) for g, vs in values.items()]
    found = uniform_distance(spark.createDataFrame(rows, "g long, v double"), "v", "g")
    assert_same(found.collect(), (found.columns, expected))


def test_lines_are_folded_at_whole_characters():
    for line in ("", "a" * 75, "a" * 76, "é" * 200, "a" + "😀" * 90, "x" * 74 + "é" + "y" * 80):
        pieces = folded_line(line).split("\r\n")
        assert pieces[0] + "".join(p[1:] for p in pieces[1:]) == line and all(p[0] == " " for p in pieces[1:])
        for piece, after in itertools.pairwise(pieces):
            assert len(piece.encode()) <= 75 < len((piece + after[1]).encode())


def test_calendar_files_are_complete_and_hold_all_events(spark, tmp_path):
    at = datetime.datetime(2026, 3, 1, 9, 5, 7, 999_999)
    rows = [(f"l{i};,", at, at, "a\\b;c,d\r\n\x7fe", None if i else "", "é" * 60) for i in range(40)]
    events = spark.createDataFrame(rows, "link string, f timestamp_ntz, s timestamp_ntz, t string, d string, c string")
    made = events.select("link", event_component("link", "f", "s", "t", "d", "c").alias("vevent"))
    texts = {r.link: r.vevent for r in made.collect()}
    assert texts["l3;,"].split("\r\n")[:6] == ["BEGIN:VEVENT", "UID:l3\\;\\,", "DTSTAMP:20260301T090507Z", "DTSTART:20260301T090507",
                                               "SUMMARY:a\\\\b\\;c\\,de", "CATEGORIES:" + "é" * 32]
    assert texts["l3;,"].endswith("URL:l3;,\r\nEND:VEVENT\r\n")
    write_calendars(made, str(tmp_path / "calendars"), per_file=9)
    files = [p.read_bytes().decode() for p in (tmp_path / "calendars").glob("calendar=*/part-*")]
    assert len(files) == 5 and all(f.startswith("BEGIN:VCALENDAR\r\n") and f.endswith("END:VCALENDAR\r\n") for f in files)
    assert all(f.count("VCALENDAR") == 2 for f in files)
    found = [x + "END:VEVENT\r\n" for f in files for x in f[f.index("BEGIN:VEVENT"):].split("END:VEVENT\r\n")[:-1]]
    assert sorted(found) == sorted(texts.values())


@pytest.mark.parametrize(("job", "sql"), [
    (graph.graph_pattern_query, graph.GRAPH_PATTERN_QUERY_SQL), (graph.graph_validation_report, graph.GRAPH_VALIDATION_REPORT_SQL),
    (readings.readings_uniformity_by_group, readings.READINGS_UNIFORMITY_BY_GROUP_SQL)])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    found = job(spark, sf001)
    assert_same(found.collect(), duck_rows(sf001, sql), found.columns)


def test_silhouettes_have_a_row_for_every_cluster_with_points(spark, sf0001):
    sizes = {(r.point_set, r.cluster): r["size"] for r in clustering.kmeans_final_centroids(spark, sf0001).collect() if r["size"]}
    found = clustering.kmeans_silhouette(spark, sf0001).collect()
    assert {(r.point_set, r.cluster): r["size"] for r in found} == sizes and all(-1 <= r.silhouette <= 1 for r in found)
