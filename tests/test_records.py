"""Record-file parsing, quarantine, report and ingest jobs."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck_rows
from sparktally.operators.histogram import summary_histogram
from sparktally.plans import readings as R
from sparktally.plans import records as M
from sparktally.session import work_dir
from sparktally.sources import records as rec
from sparktally.sources import sinks

CASES = ["read_records", "read_delimited", "read_key_value", "malformed_record_lines", "cast_record_fields",
         "record_summary_report", "record_median_summary", "group_digit_report", "duplicate_record_keys",
         "write_record_lines"]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(M, name)(spark, sf001)
    assert_same(df.collect(), duck_rows(sf001, getattr(M, name.upper() + "_SQL")), columns=df.columns)


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def test_line_edge_cases(spark):
    texts = ["\t12  3\t 0.5\r", "1,2,0.5", "", "   ", "1 2", "1 2 3 4", "x 2 0.5", "1 2 nan", "1 2 inf",
             "1 2 1e-3", "+1 01 .5", "99999999999999999999 1 0.5", "1 2 0.12x", "1 2 1e999"]
    got = {r.line_no: r.reason for r in rec.malformed_lines(_lines(spark, texts)).collect()}
    assert got == {2: "field_count", 3: "blank", 4: "blank", 5: "field_count", 6: "field_count",
                   7: "bad_integer", 8: "bad_number", 9: "bad_number", 12: "bad_integer", 13: "bad_number",
                   14: "bad_number"}
    ok = {r.line_no: (r.record_key, r.group_id, r.value) for r in rec.read_records(_lines(spark, texts)).collect()}
    assert ok == {1: (12, 3, 0.5), 10: (1, 2, 0.001), 11: (1, 1, 0.5)}
    with pytest.raises(ValueError):
        rec.read_records(_lines(spark, texts), on_error="fail")


def test_key_value_and_delimited(spark):
    texts = ["a\tb\tc", "nokey", "\tlead", "7\tx\t0.25\textra", "7 x 0.25"]
    kv = [(r.key, r.rest) for r in rec.split_key_value(_lines(spark, texts)).orderBy("line_no").collect()]
    assert kv == [("a", "b\tc"), ("nokey", None), ("", "lead"), ("7", "x\t0.25\textra"), ("7 x 0.25", None)]
    d = rec.read_delimited(_lines(spark, texts), {0: ("record_key", "bigint"), 2: ("value", "double")})
    assert [(r.record_key, r.value) for r in d.collect()] == [(7, 0.25)]


def test_written_lines_read_back(spark, sf001):
    lines = M.write_record_lines(spark, sf001)
    folder = work_dir(spark, "roundtrip")
    sinks.write_lines(lines, "line", folder)
    back = rec.read_records(rec.read_text_lines(spark, folder))
    assert back.count() == lines.count()
    src = spark.read.parquet(f"{sf001}/readings.parquet").where("group_id is not null and value is not null and not isnan(value)")
    joined = src.join(back.select("record_key", "group_id", "value"), ["record_key", "group_id"], "left_semi")
    assert joined.count() == src.count()
    worst = (src.groupBy().agg(F.max(F.abs(F.col("value") - F.round("value", 6)))).first()[0])
    assert worst <= 5e-7
    one = spark.createDataFrame([(1, 2, 3, 0.9999996)], "reading_id long, record_key long, group_id long, value double")
    assert rec.format_record_lines(one).first().line == "2\t3\t1.000000"


def test_text_lines_numbering(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"1\t2\t0.5\n\n3\t4\t0.25\r\n")
    got = [(r.line_no, r.line) for r in rec.read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert got == [(1, "1\t2\t0.5"), (2, ""), (3, "3\t4\t0.25\r")]


def test_stats_report_parses_back(spark, sf001):
    rows = {r.label: r.value for r in M.write_stats_report(spark, sf001).collect()}
    summary = R.readings_summary_histogram(spark, sf001).first()
    assert int(rows["n"]) == summary.n
    assert float(rows["mean"]) == summary.mean and float(rows["stddev"]) == summary.stddev
    assert float(rows["min"]) == summary.min_value and float(rows["max"]) == summary.max_value
    assert json.loads(rows["hist"]) == [p.n for p in summary.hist]
    empty_input = spark.createDataFrame([], "value double")
    empty = {r.label: r.value for r in sinks.report_rows(summary_histogram(empty_input, "value")).collect()}
    assert empty == {"n": "0", "mean": "null", "stddev": "null", "min": "null", "max": "null", "hist": "[]"}


def test_report_written_as_text(spark, sf001):
    folder = work_dir(spark, "report")
    sinks.write_report(R.readings_summary_histogram(spark, sf001), folder)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part-"))
    labels = [line.split("\t")[0] for line in text.strip().split("\n")]
    assert sorted(labels) == sorted(sinks.REPORT_LABELS)


def test_ingest_is_idempotent(spark, sf001):
    first = sorted(tuple(r) for r in M.record_files_ingest(spark, sf001).collect())
    again = sorted(tuple(r) for r in M.record_files_ingest(spark, sf001).collect())
    assert first == again
    assert_same(first, duck_rows(sf001, M.RECORD_FILES_INGEST_SQL))
    root = M.ingest_store(spark, sf001)
    quarantined = M.ingest_quarantine(spark, root)
    assert quarantined.count() > 0 and quarantined.where("reason is null").count() == 0


def test_ingest_restart_after_partial_write(spark, tmp_path):
    lines = _lines(spark, ["1 2 0.5", "bad", "3 4 0.25"])
    root = str(tmp_path / "store")
    # A failed attempt leaves a part folder without its commit marker.
    os.makedirs(os.path.join(root, "part=00000000"))
    assert M.ingest_record_lines(lines, root, "00000000")
    assert not M.ingest_record_lines(lines, root, "00000000")
    assert M.ingest_record_lines(lines, root, "00000001")
    assert M.ingested_records(spark, root).count() == 2
    assert not math.isnan(M.ingested_records(spark, root).agg(F.sum("value")).first()[0])


def test_text_lines_numbered_across_splits(spark, tmp_path):
    lines = [f"{i}\t{i % 13}\t0.{i % 1000:06d}" for i in range(1, 30_001)]
    (tmp_path / "big.tsv").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.tsv").write_text("7\t1\t0.5\n\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = rec.read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 1
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("big.tsv", i + 1): line for i, line in enumerate(lines)}
    want.update({("small.tsv", 1): "7\t1\t0.5", ("small.tsv", 2): ""})
    assert got == want
