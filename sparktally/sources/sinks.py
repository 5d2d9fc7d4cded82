"""Sinks: text lines, label/value reports and staged record tables.

Writes go to folders under the session's shared checkpoint folder (see
``sparktally.session.work_dir``); a written table is also where a long lineage is cut, so
an executor lost after the write costs only the work after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.sources.records import format_record_lines, parse_record_lines

REPORT_LABELS = ["n", "mean", "stddev", "min", "max", "hist"]
STAGED_SCHEMA = ("file_name STRING, line_no BIGINT, line STRING, record_key BIGINT, group_id BIGINT, "
                 "value DOUBLE, reason STRING, status STRING")


def write_lines(df: DataFrame, column: str, path: str) -> str:
    """Writes one column as headerless, LF-terminated text files under ``path``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)
    return path


def write_records(df: DataFrame, path: str, id_col: str = "reading_id") -> str:
    """Writes complete records as headerless ``key TAB group TAB value`` lines, six decimals."""
    return write_lines(format_record_lines(df, id_col), "line", path)


def report_rows(summary: DataFrame) -> DataFrame:
    """Six ``label, value`` rows from one summary row (n, mean, stddev, min_value, max_value, hist).

    Scalars are written as Spark's shortest round-tripping decimal text (``null`` for NULL
    statistics), the histogram as a JSON array of its bin counts in bin order.
    """
    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    def pair(label: str, value):
        return F.struct(F.lit(label).alias("label"), value.alias("value"))

    pairs = F.array(
        pair("n", F.col("n").cast("string")),
        pair("mean", text("mean")),
        pair("stddev", text("stddev")),
        pair("min", text("min_value")),
        pair("max", text("max_value")),
        pair("hist", F.to_json(F.transform("hist", lambda p: p["n"]))),
    )
    return summary.select(F.inline(pairs))


def write_report(summary: DataFrame, path: str) -> DataFrame:
    """Writes the report as ``label<TAB>value`` lines and returns the report rows."""
    rows = report_rows(summary)
    rows.select(F.concat_ws("\t", "label", "value").alias("value")).coalesce(1).write.text(path)
    return rows


def stage_records(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parses record lines once and writes typed rows and quarantined lines side by side.

    One scan of the raw text produces a Parquet table partitioned by ``status`` ('ok' or
    'malformed'); the typed rows and the quarantine (file_name, line_no, line, reason) are
    then read back from it, so later steps read a pruned columnar table instead of
    re-parsing the text.
    """
    parsed = parse_record_lines(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("malformed")))
    parsed.write.partitionBy("status").parquet(path)
    spark = lines.sparkSession
    staged = spark.read.schema(STAGED_SCHEMA).parquet(path)
    typed = staged.where(F.col("status") == "ok").select("file_name", "line_no", "record_key", "group_id", "value")
    quarantine = staged.where(F.col("status") == "malformed").select("file_name", "line_no", "line", "reason")
    return typed, quarantine
