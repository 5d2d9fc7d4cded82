"""Calendar listing pages to event records, RDF triples, RDF/XML and a current-events table.

Pages (``calendar_pages``: page_id, url, fetched_at, html) are parsed once per task; the
events become triples that are merged as a set with the existing store (``graph_triples``).
Stores and documents are written under the session's shared folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.url import resolve, scheme, without_fragment
from sparktally.operators import extract as X
from sparktally.operators import triples as T
from sparktally.operators.elements import extract_records, field, page_elements, select
from sparktally.operators.history import version_history
from sparktally.operators.icalendar import event_component, write_calendars
from sparktally.operators.window import previous_values
from sparktally.session import checkpoint_root, read_table, store_dir, work_dir
from sparktally.sources import tables

EVENT_COLUMNS = ["page_id", "item_no", "link", "title", "description", "event_type", "starts_at"]
CURRENT_EVENT_SCHEMA = ("link string, title string, description string, event_type string, "
                        "starts_at timestamp_ntz, page_id bigint, fetched_at timestamp_ntz")


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "calendar_pages")


def _key(base_dir: str) -> str:
    return hashlib.sha1(base_dir.encode()).hexdigest()[:16]


def calendar_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed event per listing item of every fetched page."""
    return X.calendar_events(_pages(spark, base_dir)).select(*EVENT_COLUMNS)


def calendar_pages_without_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation report: pages from which no listing item can be extracted."""
    columns = ["page_id", "url", "fetched_at"]
    return page_elements(_pages(spark, base_dir), keep=columns).where(F.size(select(X.CALENDAR_ITEM)) == 0).select(*columns)


def page_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hyperlink on every fetched calendar page: anchor number, target and text."""
    return X.extract_anchors(_pages(spark, base_dir))


def pages_nav_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Navigation links of raw web pages: anchors inside a list item of a nav element."""
    return X.extract_anchors(read_table(spark, base_dir, "pages"), "nav li a[href]")


def page_articles(spark: SparkSession, base_dir: str, item: str = "article", headline: str = "h1", body: str = "p") -> DataFrame:
    """Headline and body text of every article of raw web pages.

    The selectors of the item, its headline (the first match) and its body (the texts of all
    matches) are parameters, so that pages with other markup can be read too.
    """
    found = extract_records(read_table(spark, base_dir, "pages"), item, {"headline": (headline, "text:0"), "body": (body, "text")})
    return found.withColumn("body", F.nullif("body", F.lit("")))


def calendar_links_to_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web addresses that fetched pages link to and that were not fetched, with the number of pages that link to them."""
    pages = _pages(spark, base_dir)
    links = extract_records(pages, "a[href]", {"href": ("", "attr:href")}, keep=["page_id", "url"])
    found = links.select("page_id", resolve(F.regexp_replace("href", r"^[ \t\n\r\f]+|[ \t\n\r\f]+\z", ""), F.col("url")).alias("address")).distinct()
    wanted = found.where(F.lower(scheme(F.col("address"))).isin("http", "https")).groupBy("address").agg(F.count(F.lit(1)).alias("n_pages"))
    return wanted.join(pages.select(without_fragment(F.col("url")).alias("address")), "address", "left_anti")


def calendar_listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links that appeared on or vanished from a listing page since its previous fetch.

    Each fetch carries the set of its links, so it is compared with the one before it without a
    join; a url that was fetched very often spreads over tasks.
    """
    link = F.transform(select(X.CALENDAR_ITEM), lambda i: field(*X.CALENDAR_FIELDS["link"], i))
    fetches = page_elements(_pages(spark, base_dir), keep=["url", "page_id", "fetched_at"]).select(
        "url", "page_id", "fetched_at", F.array_distinct(F.filter(link, lambda l: l != "")).alias("links"))
    pairs = previous_values(fetches, ["url", "fetched_at", "page_id"], {"old_url": "url", "old": "links"}).where("url = old_url")
    marked = lambda links, change: F.transform(links, lambda l: F.struct(l.alias("link"), F.lit(change).alias("change")))
    changes = F.concat(marked(F.array_except("links", "old"), "added"), marked(F.array_except("old", "links"), "removed"))
    return pairs.select("url", "page_id", "fetched_at", F.inline(changes))


def event_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triples of every extracted event (title, description, typed date, type), per item."""
    return T.event_triples(calendar_events(spark, base_dir)).select(
        "page_id", "item_no", "subject", "predicate", "object", "datatype")


def merged_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set union of the existing store and the triples of every page's events."""
    store = read_table(spark, base_dir, "graph_triples")
    return T.merge_triples(store, T.event_triples(calendar_events(spark, base_dir), keep=[]))


def merge_event_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges page triples into the triple store and writes the merged store back as a table."""
    path = tables.write_snapshot(merged_graph(spark, base_dir), store_dir(spark, f"graph/{_key(base_dir)}"))
    return spark.read.schema(T.TRIPLE_SCHEMA).parquet(path)


def refresh_event_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaces what the triple store says of listed events by what the pages say now, and writes the store as a table."""
    current = T.event_triples(latest_events(linked_events(_pages(spark, base_dir))), keep=[])
    path = work_dir(spark, "refresh_event_graph")
    T.refresh_triples(read_table(spark, base_dir, "graph_triples"), current).write.parquet(path)
    return spark.read.schema(T.TRIPLE_SCHEMA).parquet(path)


def graph_event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The triple store as a table of events: all titles, descriptions, types and start times of each subject."""
    return T.event_records(read_table(spark, base_dir, "graph_triples"))


def graph_conflicting_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """(subject, predicate) pairs with more than one distinct value in the merged store."""
    return T.conflicting_values(merged_graph(spark, base_dir))


def dedupe_graph_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The triple store collapsed to a set and written as the store's new snapshot."""
    root = store_dir(spark, f"graph-set/{_key(base_dir)}")
    distinct = T.merge_triples(read_table(spark, base_dir, "graph_triples"))
    path = tables.write_snapshot(distinct, root)
    return spark.read.schema(T.TRIPLE_SCHEMA).parquet(path)


def graph_rdf_xml_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the store as RDF/XML documents and returns the triples parsed back from them."""
    folder = f"{work_dir(spark, 'graph_rdf_xml_export')}/rdf"
    T.write_rdf_xml(read_table(spark, base_dir, "graph_triples"), folder)
    return T.read_exported(spark, folder)


def pages_rdf_export(pages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Listing pages (page_id, html) to events, their distinct triples written as RDF/XML.

    Returns the extracted events and the triples read back from ``folder``.
    """
    checkpoint_root(pages.sparkSession)
    # Parsed once: the events feed the documents and are returned for further use.
    events = X.calendar_events(pages).checkpoint()
    T.write_rdf_xml(T.merge_triples(T.event_triples(events, keep=[])), folder)
    return events, T.read_exported(pages.sparkSession, folder)


def calendar_rdf_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages to events to triples, written as RDF/XML documents; returns the distinct triples."""
    folder = f"{work_dir(spark, 'calendar_rdf_export')}/rdf"
    return pages_rdf_export(_pages(spark, base_dir), folder)[1]


def linked_events(pages: DataFrame) -> DataFrame:
    """Events with a link, each with the ``fetched_at`` of its page."""
    return X.calendar_events(pages, keep=["page_id", "fetched_at"]).where("link != ''")


def latest_events(events: DataFrame) -> DataFrame:
    """One row per link: the item of the latest fetch (then greatest page_id, then last item).

    A ``max_by`` aggregation with a partial step per task, so a link listed on very many
    pages does not gather in one task.
    """
    cols = ["link", "title", "description", "event_type", "starts_at", "page_id", "fetched_at"]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id", "item_no"))
    return events.groupBy("link").agg(best.alias("_e")).select(*[F.col(f"_e.{c}").alias(c) for c in cols])


def upsert_calendar_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges newly fetched events into the current-events table keyed by link; latest fetch wins."""
    events = linked_events(_pages(spark, base_dir))
    root = store_dir(spark, f"events/{_key(base_dir)}")
    current = tables.read_snapshot(spark, root, CURRENT_EVENT_SCHEMA).withColumn("item_no", F.lit(None).cast("int"))
    incoming = events.select("link", "title", "description", "event_type", "starts_at", "page_id", "fetched_at",
                             "item_no")
    # An event already in the table and fetched again from the same page keeps the new item number.
    merged = latest_events(incoming.unionByName(current.join(incoming.select("link", "page_id", "fetched_at"),
                                                             ["link", "page_id", "fetched_at"], "left_anti")))
    path = tables.write_snapshot(merged, root)
    return spark.read.schema(CURRENT_EVENT_SCHEMA).parquet(path)


def calendar_event_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every listed event's details with the time it held; written as a table.

    A fetch that lists a link several times counts once, with its last item.
    """
    details = ["title", "description", "event_type", "starts_at"]
    last = F.max_by(F.struct(*details), "item_no").alias("_e")
    listed = linked_events(_pages(spark, base_dir)).groupBy("link", "fetched_at", "page_id").agg(last)
    seen = listed.select("link", "fetched_at", "page_id", *[f"_e.{c}" for c in details])
    path = work_dir(spark, "calendar_event_history")
    history = version_history(seen, "link", details, "fetched_at", ["fetched_at", "page_id"])
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def calendar_ics_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events with a start time as iCalendar components; writes them as calendar files too."""
    folder = work_dir(spark, "calendar_ics_export")
    events = latest_events(linked_events(_pages(spark, base_dir))).where(F.col("starts_at").isNotNull())
    component = event_component("link", "fetched_at", "starts_at", "title", "description", "event_type")
    events.select("link", component.alias("vevent")).write.parquet(f"{folder}/events")
    written = spark.read.schema("link string, vevent string").parquet(f"{folder}/events")
    write_calendars(written, f"{folder}/calendars")
    return written


def calendar_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per start month and type, each link counted once in its latest fetched version.

    ``month`` is the first day of the start month (NULL when the start is unknown). One
    partial aggregation per link picks the latest version, then one per (month, type).
    """
    events = linked_events(_pages(spark, base_dir))
    latest = latest_events(events)
    month = F.trunc(F.col("starts_at").cast("date"), "month").alias("month")
    return latest.groupBy(month, "event_type").agg(F.count(F.lit(1)).alias("events"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return where SQL can state it; the test suite compares with them.
DEDUPE_GRAPH_TRIPLES_SQL = "SELECT DISTINCT subject, predicate, object, datatype FROM graph_triples"
GRAPH_RDF_XML_EXPORT_SQL = DEDUPE_GRAPH_TRIPLES_SQL
GRAPH_EVENT_RECORDS_SQL = """
WITH t AS (SELECT DISTINCT subject, predicate, object FROM graph_triples),
r AS (
  SELECT subject, predicate, object, CASE WHEN predicate = 'https://calendar.example.org/ns/date'
         AND regexp_full_match(object, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(object AS TIMESTAMP) END AS moment FROM t
  WHERE predicate IN ('http://xmlns.com/foaf/0.1/title', 'https://calendar.example.org/ns/description',
                      'https://calendar.example.org/ns/type', 'https://calendar.example.org/ns/date'))
SELECT subject AS link,
       coalesce(list(object ORDER BY object) FILTER (predicate = 'http://xmlns.com/foaf/0.1/title'), []) AS titles,
       coalesce(list(object ORDER BY object) FILTER (predicate = 'https://calendar.example.org/ns/description'), []) AS descriptions,
       coalesce(list(object ORDER BY object) FILTER (predicate = 'https://calendar.example.org/ns/type'), []) AS event_types,
       coalesce(list(moment ORDER BY moment) FILTER (moment IS NOT NULL), []) AS starts_at
FROM r GROUP BY subject
"""
