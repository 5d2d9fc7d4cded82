"""Jobs over raw record files (the ``record_lines`` table: file_name, line_no, line).

The record format is ``record_key group_id value`` separated by runs of ASCII white space.
Jobs that must keep malformed lines stage the parse once: typed rows and the quarantine
are written side by side under the session's shared work folder, and the statistics are
computed from the typed, columnar copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.histogram import summary_histogram
from sparktally.operators.stats import duplicate_keys, group_summary, summary_stats
from sparktally.sources import records as rec
from sparktally.sources import sinks, tables
from sparktally.session import read_table, store_dir, work_dir


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "record_lines").select("file_name", "line_no", "line")


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed record lines as typed rows; malformed lines are dropped."""
    return rec.read_records(_lines(spark, base_dir), on_error="drop")


def read_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tab-delimited lines: field 0 as record_key, field 2 as value, further fields ignored."""
    return rec.read_delimited(_lines(spark, base_dir), {0: ("record_key", "bigint"), 2: ("value", "double")}, "\t")


def read_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split at its first tab into key and rest, exactly as written."""
    return rec.split_key_value(_lines(spark, base_dir), "\t")


def malformed_record_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine report: every malformed line with the first reason it fails."""
    return rec.malformed_lines(_lines(spark, base_dir))


def cast_record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient casts of the first three fields of lines with at least three fields."""
    return rec.cast_fields(_lines(spark, base_dir))


def _staged(spark: SparkSession, base_dir: str, job: str):
    folder = work_dir(spark, job)
    typed, quarantine = sinks.stage_records(_lines(spark, base_dir), f"{folder}/staged")
    return folder, typed, quarantine


def record_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw record files to one row of n, mean, stddev, min, max and the 10-bin histogram.

    Writes the typed rows with the quarantine of malformed lines, and the report as one
    ``label<TAB>value`` line per statistic, under the job's work folder.
    """
    folder, typed, _ = _staged(spark, base_dir, "record_summary_report")
    summary = summary_histogram(typed, "value", 10, 0.0, 1.0)
    sinks.write_report(summary, f"{folder}/report")
    return summary


def record_median_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw record files to n, min, max, mean, population stddev and exact median of the values."""
    _, typed, _ = _staged(spark, base_dir, "record_median_summary")
    return summary_stats(typed, "value").select("n", "min_value", "max_value", "mean", "stddev", "median")


def group_digit_report(spark: SparkSession, base_dir: str, group: int = 1) -> DataFrame:
    """Raw record files to statistics and digit counts of one group (default 1); no row if empty."""
    _, typed, _ = _staged(spark, base_dir, "group_digit_report")
    summary = group_summary(typed.select("group_id", "value"), "group_id", "value", group)
    return summary.select("n", "min_value", "max_value", "mean", "stddev", "median", "digits")


def duplicate_record_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record keys (first tab-separated field) on more than one well-formed line, with counts.

    Lines whose first field is not an integer are written to a quarantine folder.
    """
    keyed = rec.first_field_key(_lines(spark, base_dir), "\t")
    folder = work_dir(spark, "duplicate_record_keys")
    staged = keyed.withColumn("status", F.when(F.col("record_key").isNull(), "malformed").otherwise("ok"))
    staged.write.partitionBy("status").parquet(f"{folder}/staged")
    back = spark.read.schema("file_name STRING, line_no BIGINT, line STRING, record_key BIGINT, status STRING").parquet(
        f"{folder}/staged")
    return duplicate_keys(back.where(F.col("status") == "ok").select("record_key"), ["record_key"])


def record_files_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance report of a folder of raw record text files: per file, lines that load and lines that fail, by reason.

    Each delivered file is a folder ``file_name=<name>`` of text files, as partitioned writes
    leave them. The files are read in splits, and each task counts its own lines first.
    """
    lines = spark.read.schema("line string, file_name string").option("lineSep", "\n").text(folder)
    return rec.lines_by_outcome(lines)


def write_record_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings as headerless record lines (key TAB group TAB value at six decimals).

    The lines are written as LF-terminated text files under the job's work folder; the
    returned rows pair each line with its reading_id.
    """
    readings = read_table(spark, base_dir, "readings").select("reading_id", "record_key", "group_id", "value")
    lines = rec.format_record_lines(readings, "reading_id")
    folder = work_dir(spark, "write_record_lines")
    sinks.write_lines(lines, "line", f"{folder}/lines")
    return lines


def write_stats_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings' summary and histogram as six label/value rows, also written as text."""
    readings = read_table(spark, base_dir, "readings").select("value")
    summary = summary_histogram(readings, "value", 10, 0.0, 1.0)
    return sinks.write_report(summary, f"{work_dir(spark, 'write_stats_report')}/report")


INGEST_SCHEMA = ("file_name STRING, line_no BIGINT, line STRING, record_key BIGINT, group_id BIGINT, "
                 "value DOUBLE, reason STRING, status STRING")


def ingest_store(spark: SparkSession, source: str) -> str:
    """The stable store folder of the ingest of one source."""
    return store_dir(spark, "record_files/" + hashlib.sha1(source.encode()).hexdigest()[:16])


def ingest_record_lines(lines: DataFrame, root: str, part: str) -> bool:
    """Adds the lines of files not yet loaded to the store at ``root`` as one committed part.

    Lines are deduplicated on (file_name, line_no) and lines already in the store (typed
    or quarantined) are skipped, so a file delivered twice, or split over several runs,
    is loaded once. Typed rows and quarantined lines go into the same part, which commits
    atomically. Returns False when the part was already committed.
    """
    spark = lines.sparkSession
    loaded = tables.read_parts(spark, root, INGEST_SCHEMA).select("file_name", "line_no")
    one_copy = lines.groupBy("file_name", "line_no").agg(F.max("line").alias("line"))
    fresh = one_copy.join(loaded, ["file_name", "line_no"], "left_anti")
    parsed = rec.parse_record_lines(fresh).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("malformed"))
    return tables.append_part(parsed.select(*[c.split()[0] for c in INGEST_SCHEMA.split(", ")]), root, part,
                              partition_by=["status"])


def ingested_records(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows of an ingest store."""
    return (tables.read_parts(spark, root, INGEST_SCHEMA).where(F.col("status") == "ok")
            .select(*rec.RECORD_COLUMNS))


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines of an ingest store."""
    return (tables.read_parts(spark, root, INGEST_SCHEMA).where(F.col("status") == "malformed")
            .select("file_name", "line_no", "line", "reason"))


def record_files_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads raw record files into a typed table once per file, quarantining malformed lines.

    The store lives under the session's shared folder, keyed by the source; files already
    in it are skipped, so a rerun or a restart after a failure adds no rows and loses none.
    """
    root = ingest_store(spark, base_dir)
    run = f"{len(tables.committed_parts(spark, root)):08d}"
    ingest_record_lines(_lines(spark, base_dir), root, run)
    return ingested_records(spark, root)


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return; the test suite compares the jobs with them.
_WS = "[ \\t\\n\\r\\f\\v]"
_TRIM = f"regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g')"
_INT = "(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END)"
_NUM = ("(CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "AND isfinite(TRY_CAST({f} AS DOUBLE)) THEN TRY_CAST({f} AS DOUBLE) END)")
_FIELDS = f"""
fields AS (
  SELECT file_name, line_no, line, {_TRIM} AS t,
         CASE WHEN {_TRIM} = '' THEN [] ELSE regexp_split_to_array({_TRIM}, '{_WS}+') END AS f
  FROM record_lines),
parsed AS (
  SELECT file_name, line_no, line, t, f, len(f) AS nf,
         {_INT.format(f='f[1]')} AS record_key, {_INT.format(f='f[2]')} AS group_id, {_NUM.format(f='f[3]')} AS value
  FROM fields),
checked AS (
  SELECT *, CASE WHEN t = '' THEN 'blank' WHEN nf <> 3 THEN 'field_count'
                 WHEN record_key IS NULL OR group_id IS NULL THEN 'bad_integer'
                 WHEN value IS NULL THEN 'bad_number' END AS reason
  FROM parsed)
"""
_DIGIT = ("CAST(floor(CASE WHEN (value * 100) % 10 < 0 THEN ((value * 100) % 10 + 10) % 10 "
          "ELSE (value * 100) % 10 END) AS INTEGER)")

READ_RECORDS_SQL = f"""
WITH {_FIELDS}
SELECT file_name, line_no, record_key, group_id, value FROM checked WHERE reason IS NULL
"""

MALFORMED_RECORD_LINES_SQL = f"""
WITH {_FIELDS}
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

CAST_RECORD_FIELDS_SQL = f"""
WITH {_FIELDS}
SELECT file_name, line_no, record_key, group_id, value FROM checked WHERE nf >= 3
"""

READ_DELIMITED_SQL = f"""
WITH s AS (SELECT file_name, line_no, string_split(line, chr(9)) AS p FROM record_lines),
t AS (SELECT file_name, line_no, len(p) AS np,
             regexp_replace(p[1], '^{_WS}+|{_WS}+$', '', 'g') AS f0,
             regexp_replace(p[3], '^{_WS}+|{_WS}+$', '', 'g') AS f2 FROM s)
SELECT file_name, line_no, {_INT.format(f='f0')} AS record_key, {_NUM.format(f='f2')} AS value
FROM t WHERE np >= 3 AND {_INT.format(f='f0')} IS NOT NULL AND {_NUM.format(f='f2')} IS NOT NULL
"""

READ_KEY_VALUE_SQL = """
SELECT file_name, line_no,
       CASE WHEN strpos(line, chr(9)) = 0 THEN line ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS rest
FROM record_lines
"""

RECORD_SUMMARY_REPORT_SQL = f"""
WITH {_FIELDS},
v AS (SELECT value, CASE WHEN value < 0 THEN 0 WHEN value >= 1 THEN 9 ELSE CAST(floor(value / 0.1) AS INTEGER) END AS bin
      FROM checked WHERE reason IS NULL),
b AS (SELECT bin, count(*)::BIGINT AS n FROM v GROUP BY 1),
s AS (SELECT count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
             min(value) AS min_value, max(value) AS max_value FROM v)
SELECT s.*, coalesce((SELECT list({{'bin': bin, 'n': n}} ORDER BY bin) FROM b), []) AS hist FROM s
"""

RECORD_MEDIAN_SUMMARY_SQL = f"""
WITH {_FIELDS}
SELECT count(*)::BIGINT AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       stddev_pop(value) AS stddev, median(value) AS median
FROM checked WHERE reason IS NULL
"""

GROUP_DIGIT_REPORT_SQL = f"""
WITH {_FIELDS},
v AS (SELECT value, {_DIGIT} AS digit FROM checked WHERE reason IS NULL AND group_id = 1),
d AS (SELECT digit, count(*)::BIGINT AS n FROM v GROUP BY 1),
s AS (SELECT count(*)::BIGINT AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
             stddev_pop(value) AS stddev, median(value) AS median FROM v)
SELECT s.*, (SELECT list({{'digit': digit, 'n': n}} ORDER BY digit) FROM d) AS digits FROM s WHERE s.n > 0
"""

DUPLICATE_RECORD_KEYS_SQL = f"""
WITH k AS (SELECT regexp_replace(string_split(line, chr(9))[1], '^{_WS}+|{_WS}+$', '', 'g') AS f FROM record_lines)
SELECT {_INT.format(f='f')} AS record_key, count(*)::BIGINT AS n FROM k
WHERE {_INT.format(f='f')} IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

WRITE_RECORD_LINES_SQL = """
SELECT reading_id, printf('%d\t%d\t%.6f', record_key, group_id, value) AS line FROM readings
WHERE group_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""

RECORD_FILES_INGEST_SQL = f"""
WITH one AS (SELECT file_name, line_no, max(line) AS line FROM record_lines GROUP BY 1, 2),
{_FIELDS.replace('FROM record_lines', 'FROM one')}
SELECT file_name, line_no, record_key, group_id, value FROM checked WHERE reason IS NULL
"""
