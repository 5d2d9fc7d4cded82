"""Generators, typed projection, filters, ordered histograms, traces and generic extraction."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_dir
from sparktally.operators import clustering as km
from sparktally.operators.elements import extract_records
from sparktally.operators.filters import filter_group, filter_within_radius, project_typed
from sparktally.operators.histogram import bin_moments, ordered_histogram, summary_histogram
from sparktally.session import read_table, work_dir
from sparktally.sources.generate import blob_centres, generate_blobs, generate_records
from sparktally.sources.records import read_records, read_text_lines
from sparktally.sources.sinks import write_records


def _rows(df, key):
    return [tuple(r) for r in df.orderBy(key).collect()]


def test_generated_records_do_not_depend_on_partitioning(spark):
    one = _rows(generate_records(spark, 3000, seed=7, partitions=1), "record_id")
    many = _rows(generate_records(spark, 3000, seed=7, partitions=13), "record_id")
    assert one == many
    assert _rows(generate_records(spark, 3000, seed=8), "record_id") != one


def test_generated_record_ranges(spark):
    n = 20_000
    df = generate_records(spark, n, seed=42)
    r = df.agg(F.min("record_key"), F.max("record_key"), F.min("group_id"), F.max("group_id"),
               F.min("value"), F.max("value"), F.avg("value"), F.count(F.lit(1))).first()
    assert r[7] == n
    assert 0 <= r[0] and r[1] <= n and r[1] > n * 0.99
    assert (r[2], r[3]) == (0, max(10, n // 100))
    assert 0.0 <= r[4] and r[5] < 1.0 and abs(r[6] - 0.5) < 0.01


def test_written_records_read_back(spark):
    df = generate_records(spark, 500, seed=3).withColumnRenamed("record_id", "reading_id")
    path = f"{work_dir(spark, 'records-roundtrip')}/lines"
    write_records(df, path)
    back = read_records(read_text_lines(spark, path)).select("record_key", "group_id", "value")
    want = df.select("record_key", "group_id", F.round("value", 6).alias("value"))
    assert sorted(map(tuple, back.collect())) == sorted(
        (k, g, float(f"{v:.6f}")) for k, g, v in map(tuple, want.collect()))


def test_blobs(spark):
    n, std = 30_000, 1.7
    df = generate_blobs(spark, n, centers=3, dim=2, std=std, seed=2122, partitions=6)
    assert _rows(df, "point_id")[:50] == _rows(generate_blobs(spark, n, partitions=1), "point_id")[:50]
    centres = blob_centres(3, 2, 2122)
    stats = df.groupBy("centre").agg(F.count(F.lit(1)).alias("n"),
                                     *[F.avg(F.col("features")[d]).alias(f"m{d}") for d in range(2)],
                                     *[F.stddev_pop(F.col("features")[d]).alias(f"s{d}") for d in range(2)]).collect()
    assert sorted(r.n for r in stats) == [10_000] * 3
    for r in stats:
        for d in range(2):
            assert abs(r[f"m{d}"] - centres[r.centre][d]) < 0.06
            assert abs(r[f"s{d}"] - std) < 0.05
    assert all(-10.0 < x < 10.0 for c in centres for x in c)
    first = df.where(F.col("point_id") < n // 3).agg(F.max("centre")).first()[0]
    assert first == 0


def test_project_typed(spark):
    df = spark.createDataFrame([("1", "0.5"), ("x", "0.25"), (None, "1e-3")], "a string, b string")
    assert project_typed(df, {"a": "bigint", "b": "double"}, "null").collect()[1].a is None
    assert [tuple(r) for r in project_typed(df, {"a": "bigint", "b": "double"}, "drop").orderBy("b").collect()] == [
        (None, 0.001), (1, 0.5)]
    with pytest.raises(PySparkException):
        project_typed(df, {"a": "bigint"}, "fail").collect()


def test_filters(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (2, 0.6, 0.8), (3, 0.9, 0.9), (None, 0.0, 0.0)],
                               "g long, x double, y double")
    assert filter_group(df, "g", 2).count() == 1
    assert filter_within_radius(df, "x", "y").count() == 3
    assert filter_within_radius(df, "x", "y", inclusive=False).count() == 1


def test_ordered_histogram(spark):
    vals = [0.05, 0.3, 0.31, 0.99, 1.0, float("nan"), None, -0.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    moments = bin_moments(df, "v")
    pairs = ordered_histogram(moments).first().hist
    # 0.3 / 0.1 is 2.999..., so 0.3 falls in bin 2 and 0.31 in bin 3; 1.0 and -0.5 are clamped.
    assert [(p.bin, p.n) for p in pairs] == [(0, 2), (2, 1), (3, 1), (9, 2)]
    assert [(p.bin, p.n) for p in summary_histogram(df, "v").first().hist] == [(p.bin, p.n) for p in pairs]
    assert ordered_histogram(moments, labels=False).first().hist == [2, 1, 1, 2]
    assert ordered_histogram(moments, dense_bins=10).first().hist == [2, 0, 1, 1, 0, 0, 0, 0, 0, 2]


def test_variation_trace(spark):
    hist = spark.createDataFrame([("a", 0, 10.0), ("a", 1, 7.5), ("a", 2, 7.5), ("b", 0, 3.0)],
                                 "point_set string, iteration int, total_variation double")
    got = {(r.point_set, r.iteration): r.delta_variation for r in km.variation_trace(hist).collect()}
    assert got == {("a", 0): 10.0, ("a", 1): -2.5, ("a", 2): 0.0, ("b", 0): 3.0}


def test_extract_records_fields(spark):
    # Markup made up for the test.
    doc = ('<nav><ul><li><a href="/a">A <b>one</b></a><a href="/a2">x</a></li><li>none</li>'
           '<li><a href="/b">B</a></ul></nav><li><a href="/c">outside</a></li>')
    pages = spark.createDataFrame([(1, doc)], "page_id long, html string")
    rows = extract_records(pages, "nav li", {"href": ("a", "attr:href"), "second": ("a", "attr:href:1"),
                                               "text": ("a", "text"), "first": ("a", "text:0")}).collect()
    assert [tuple(r) for r in rows] == [(1, 1, "/a", "/a2", "A one x", "A one"), (1, 2, None, None, None, None),
                                        (1, 3, "/b", None, "B", "B")]
    with pytest.raises(ValueError):
        extract_records(pages, "nav li", {"bad": ("a", "html")})


def test_generated_records_equal_the_same_rule_in_duckdb(spark):
    import duckdb

    n, seed = 2000, 11
    groups = max(10, n // 100)

    def u(field):
        return f"(('0x' || substr(md5('{seed}:{field}:' || i), 1, 13))::BIGINT / 4503599627370496.0)"

    sql = (f"SELECT i AS record_id, floor({u('key')} * {n + 1})::BIGINT AS record_key, "
           f"floor({u('group')} * {groups + 1})::BIGINT AS group_id, {u('value')} AS value FROM range({n}) t(i)")
    want = sorted(duckdb.sql(sql).fetchall())
    got = sorted(tuple(r) for r in generate_records(spark, n, seed=seed, partitions=3).collect())
    assert got == want
