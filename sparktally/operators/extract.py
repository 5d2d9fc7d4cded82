"""Calendar events and hyperlinks from tables of HTML pages, as selectors over their elements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.operators.elements import extract_records

# Listing items and where their fields stand.
CALENDAR_ITEM = ".feed-list li div.item"
CALENDAR_FIELDS = {
    "link": ("div.middle-col.desc.hidden-xs a", "attr:href"),
    "title": ("div.middle-col.desc.hidden-xs a.title", "text"),
    "description": ("div span.desc", "text"),
    "event_type": ("div.middle-col.desc.hidden-xs span.meta", "text:0"),
    "day": ("div.left-col.calendar span.day", "text"),
    "month": ("div.left-col.calendar span.month", "text"),
    "year": ("div.left-col.calendar span.year", "text"),
    "time_text": ("div.middle-col.desc.hidden-xs span.meta", "text:1"),
}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def event_timestamp(year: Column, month: Column, day: Column, time_text: Column) -> Column:
    """year-month-day hour:minute as TIMESTAMP_NTZ; NULL when a part is missing or invalid.

    The month is an English three-letter abbreviation in any case; the time is what
    follows 'Time:' and the spaces after it. Impossible dates (30 February) give NULL.
    """
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    time = F.regexp_extract(time_text, r"Time:\s*(.*)$", 1)
    ok = (year.rlike(r"^[0-9]{4}$") & day.rlike(r"^[0-9]{1,2}$") & time.rlike(r"^[0-9]{1,2}:[0-9]{1,2}$")
          & time_text.contains("Time:"))
    month_no = F.element_at(lookup, F.lower(month))
    hour = F.split(time, ":").getItem(0).cast("int")
    minute = F.split(time, ":").getItem(1).cast("int")
    ts = F.try_make_timestamp_ntz(year.cast("int"), month_no, day.cast("int"), hour, minute, F.lit(0))
    return F.when(ok & month_no.isNotNull(), ts)


def calendar_events(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Typed events ``*keep, item_no, link, title, description, event_type, starts_at``, one per listing item."""
    items = extract_records(pages, CALENDAR_ITEM, CALENDAR_FIELDS, keep=keep)
    return items.select(*keep, "item_no", "link", "title", "description", "event_type",
                        event_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("time_text")).alias("starts_at"))


def extract_anchors(pages: DataFrame, selector: str = "a[href]", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Hyperlinks that match ``selector``, numbered from 1 per page: ``*keep, anchor_no, href`` as written, and ``text``."""
    return extract_records(pages, selector, {"href": ("", "attr:href"), "text": ("", "text:0")}, keep=keep, number="anchor_no")
