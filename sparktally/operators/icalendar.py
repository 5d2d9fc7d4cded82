"""Events as iCalendar components and files (RFC 5545)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LINE_BYTES = 75
EVENTS_PER_FILE = 10_000
HEAD = "BEGIN:VCALENDAR\r\nVERSION:2.0\r\nPRODID:-//sparktally//calendar export//EN"
TAIL = "END:VCALENDAR"


def folded_line(line: str) -> str:
    """``line`` cut by line break and space, so that no piece exceeds 75 bytes of UTF-8 and no character is split."""
    data, pieces, start, room = line.encode("utf-8"), [], 0, LINE_BYTES
    while len(data) - start > room:
        end = start + room
        while data[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append(data[start:end])
        start, room = end, LINE_BYTES - 1
    return b"\r\n ".join([*pieces, data[start:]]).decode("utf-8")


@F.pandas_udf(StringType())
def folded(component: pd.Series) -> pd.Series:
    """Components with all long lines folded."""
    return component.map(lambda text: "\r\n".join(folded_line(line) for line in text.split("\r\n")))


def event_component(link: str, stamp: str, start: str, title: str, description: str, category: str) -> Column:
    """The VEVENT of a row, given its columns' names; fields without text give no line."""
    plain = lambda c: F.regexp_replace(F.col(c), r"[\x00-\x1F\x7F]", "")
    text = lambda c: F.regexp_replace(plain(c), r"([\\;,])", r"\\$1")
    line = lambda name, value: F.when(value != "", F.concat(F.lit(f"{name}:"), value))
    return folded(F.concat(F.concat_ws(
        "\r\n", F.lit("BEGIN:VEVENT"), line("UID", text(link)), line("DTSTAMP", F.date_format(stamp, "yyyyMMdd'T'HHmmss'Z'")),
        line("DTSTART", F.date_format(start, "yyyyMMdd'T'HHmmss")), line("SUMMARY", text(title)), line("DESCRIPTION", text(description)),
        line("CATEGORIES", text(category)), line("URL", plain(link)), F.lit("END:VEVENT")), F.lit("\r\n")))


def write_calendars(events: DataFrame, path: str, key: str = "link", component: str = "vevent", per_file: int = EVENTS_PER_FILE) -> None:
    """Writes the components as complete calendars ``<path>/calendar=<i>/part-*.txt`` of about ``per_file`` events.

    ``events`` is read twice, to count and to write. Without events one empty calendar is written.
    """
    files = events.count() // per_file + 1
    ids = events.sparkSession.range(files).select(F.col("id").alias("calendar"))
    rows = events.select(F.pmod(F.xxhash64(key), F.lit(files)).alias("calendar"), F.lit(1).alias("place"), F.rtrim(F.col(component), F.lit("\r\n")).alias("value"))
    ends = ids.select("calendar", F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(t).alias("value")) for i, t in ((0, HEAD), (2, TAIL))])))
    # A calendar lies in one task, which writes all of its calendars one after another.
    lines = rows.unionByName(ends).repartition("calendar").sortWithinPartitions("calendar", "place")
    lines.select("calendar", "value").write.partitionBy("calendar").option("lineSep", "\r\n").text(path)
