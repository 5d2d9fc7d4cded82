"""Record files: headerless lines of ``record_key group_id value``.

Lines arrive as a DataFrame ``file_name, line_no, line`` (one row per line; see
``read_text_lines`` for reading them from text files). Every parser here is a narrow
projection of Column expressions: no Python worker, no shuffle, and the schema of every
output is declared by the casts rather than inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions.scalar import (
    ASCII_WS,
    parse_bigint,
    parse_finite_double,
    split_ascii_ws,
    trim_ascii,
)

# Why a line is no record, the first that applies.
REASONS = ["blank", "field_count", "bad_integer", "bad_number"]
LINE_KEYS = ["file_name", "line_no"]
RECORD_COLUMNS = ["file_name", "line_no", "record_key", "group_id", "value"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``file_name, line_no, line``.

    Files are read as splittable text (lines end at LF only, so a CR before it stays in the
    line), so a large file is spread over many tasks. Line numbers come from a distributed
    prefix sum: the rows of each file split are counted (one small row per split), the
    counts of earlier splits of the same file give the split's offset, and a row's
    position within its split comes from the scan order, which is the same on every
    evaluation of the scan.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line")


def record_fields(line: Column) -> Column:
    """The trimmed line split on runs of ASCII white space."""
    return split_ascii_ws(line)


def record_reason(line: Column) -> Column:
    """NULL for a well-formed three-field record line, else the first reason it fails.

    'blank' (nothing but white space), 'field_count' (not exactly three fields),
    'bad_integer' (field one or two not an integer within BIGINT), 'bad_number' (field
    three not a finite decimal number).
    """
    fields = record_fields(line)
    return (F.when(trim_ascii(line) == "", F.lit("blank"))
            .when(F.size(fields) != 3, F.lit("field_count"))
            .when(parse_bigint(F.get(fields, 0)).isNull() | parse_bigint(F.get(fields, 1)).isNull(), F.lit("bad_integer"))
            .when(parse_finite_double(F.get(fields, 2)).isNull(), F.lit("bad_number")))


def parse_record_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line with its typed fields and ``reason`` (NULL when well formed)."""
    fields = record_fields(F.col(line))
    return lines.select(
        *[c for c in lines.columns],
        parse_bigint(F.get(fields, 0)).alias("record_key"),
        parse_bigint(F.get(fields, 1)).alias("group_id"),
        parse_finite_double(F.get(fields, 2)).alias("value"),
        record_reason(F.col(line)).alias("reason"),
    )


def read_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Well-formed lines as ``file_name, line_no, record_key, group_id, value``.

    ``on_error="drop"`` leaves malformed lines out; ``"fail"`` raises when there is one.
    """
    parsed = parse_record_lines(lines)
    if on_error == "fail":
        bad = parsed.where(F.col("reason").isNotNull()).select(*LINE_KEYS, "reason").first()
        if bad is not None:
            raise ValueError(f"malformed record line {bad.file_name}:{bad.line_no} ({bad.reason})")
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``file_name, line_no, line, reason`` for every malformed line."""
    parsed = lines.select(*LINE_KEYS, "line", record_reason(F.col("line")).alias("reason"))
    return parsed.where(F.col("reason").isNotNull())


def lines_by_outcome(lines: DataFrame) -> DataFrame:
    """Acceptance report: per ``file_name`` its lines, the records among them, and the others by the first reason they fail."""
    reason = record_reason(F.col("line"))
    return lines.select("file_name", reason.alias("reason")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("records"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])


def cast_fields(lines: DataFrame) -> DataFrame:
    """Lenient typed projection of lines with at least three fields; bad fields become NULL."""
    fields = record_fields(F.col("line"))
    kept = lines.where(F.size(fields) >= 3)
    return kept.select(*LINE_KEYS, parse_bigint(F.get(fields, 0)).alias("record_key"),
                       parse_bigint(F.get(fields, 1)).alias("group_id"),
                       parse_finite_double(F.get(fields, 2)).alias("value"))


def read_delimited(lines: DataFrame, fields: dict[int, tuple[str, str]], sep: str = "\t") -> DataFrame:
    """Lines split at every ``sep`` (the line is not trimmed), fields picked by position.

    ``fields`` maps a position to ``(name, type)`` with type 'bigint' or 'double'; each
    picked field is trimmed of ASCII white space and must convert, else the line is dropped.
    Fields beyond the highest picked position are ignored.
    """
    parts = F.split(F.col("line"), _regex_literal(sep), -1)
    need = max(fields) + 1
    typed = []
    for pos, (name, kind) in sorted(fields.items()):
        raw = trim_ascii(F.get(parts, pos))
        typed.append((parse_bigint(raw) if kind == "bigint" else parse_finite_double(raw)).alias(name))
    out = lines.where(F.size(parts) >= need).select(*LINE_KEYS, *typed)
    cond = None
    for _, (name, _) in fields.items():
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return out.where(cond)


def split_key_value(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``key`` before the first ``sep`` and ``rest`` after it, exactly as written.

    A line without ``sep`` is all key with a NULL rest.
    """
    lit = _sql_string(sep)
    pos = F.instr(F.col("line"), sep)
    key = F.when(pos == 0, F.col("line")).otherwise(F.expr(f"substring(line, 1, instr(line, {lit}) - 1)"))
    rest = F.when(pos > 0, F.expr(f"substring(line, instr(line, {lit}) + {len(sep)})"))
    return lines.select(*LINE_KEYS, key.alias("key"), rest.alias("rest"))


def first_field_key(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``*line keys, line, record_key``: the first ``sep``-separated field, trimmed, as BIGINT."""
    first = trim_ascii(F.get(F.split(F.col("line"), _regex_literal(sep), 2), 0))
    return lines.select(*LINE_KEYS, "line", parse_bigint(first).alias("record_key"))


def format_record_lines(df: DataFrame, id_col: str = "reading_id") -> DataFrame:
    """``id, line`` with line = key TAB group TAB value at six decimals, for complete rows."""
    v = F.col("value")
    rows = df.where(F.col("group_id").isNotNull() & v.isNotNull() & ~F.isnan(v))
    return rows.select(id_col, F.format_string("%d\t%d\t%.6f", "record_key", "group_id", "value").alias("line"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".[]{}()\\*+?^$|" else ch for ch in sep)


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


__all__ = [
    "ASCII_WS",
    "cast_fields",
    "first_field_key",
    "format_record_lines",
    "malformed_lines",
    "parse_record_lines",
    "read_delimited",
    "read_records",
    "read_text_lines",
    "record_reason",
    "split_key_value",
]
