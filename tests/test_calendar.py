"""HTML extraction, triples, RDF/XML round trips and the current-events table."""

from __future__ import annotations

import datetime
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same, duck_rows
from sparktally.operators import extract as X
from sparktally.operators.elements import extract_records
from sparktally.plans import calendar as C


def item(link="https://example.org/events/1", title="Data &amp; Scale", day="7", month="May", year="2019",
         meta2='<span class="meta"><i>&#xE8B5;</i> Time: 13:15</span>', lead="", desc='<span class="desc">An open talk.</span>'):
    # Listing markup made up for the tests, shaped like the pages the job reads.
    return (f'<li><div class="item"><div class="left-col calendar"><span class="day">{day}</span>'
            f'<span class="month">{month}</span><span class="year">{year}</span></div>'
            f'<div class="middle-col desc hidden-xs">{lead}<a class="title" href="{link}">{title}</a>'
            f'<span class="meta">Seminar</span>{meta2}{desc}</div></div></li>')


def page(*items, extra=""):
    return f'<html><body>{extra}<ul class="feed-list">{"".join(items)}</ul></body></html>'


def events(spark, *docs):
    pages = spark.createDataFrame([(i + 1, d) for i, d in enumerate(docs)], "page_id long, html string")
    return X.calendar_events(pages).orderBy("page_id", "item_no").collect()


def test_template_item(spark):
    (e,) = events(spark, page(item()))
    assert (e.link, e.title, e.description, e.event_type) == ("https://example.org/events/1", "Data & Scale",
                                                              "An open talk.", "Seminar")
    assert e.starts_at == datetime.datetime(2019, 5, 7, 13, 15)


def test_odd_items(spark):
    rows = events(spark,
                  page(item(), item()),
                  page(item(lead='<a href="https://example.org/img"><img src="x.png"></a>')),
                  '<div class="item">outside</div><ul><li><div class="item">no feed list</div></li></ul>',
                  page(item(meta2="")), page(item(meta2='<span class="meta">Time: 13:15-15:00</span>')),
                  page(item(month="maj")), page(item(day="30", month="feb", year="2024")),
                  page(item(month="SEP", meta2='<span class="meta">Time:   9:05</span>')))
    by_page = {}
    for r in rows:
        by_page.setdefault(r.page_id, []).append(r)
    assert [r.item_no for r in by_page[1]] == [1, 2]
    assert by_page[2][0].link == "https://example.org/img" and by_page[2][0].title == "Data & Scale"
    assert 3 not in by_page
    assert all(by_page[p][0].starts_at is None for p in (4, 5, 6, 7))
    assert by_page[8][0].starts_at == datetime.datetime(2019, 9, 7, 9, 5)


def test_tree_rules(spark):
    doc = ('<ul class="feed-list"><li><div class="item">A<li><div class="item">B</ul>'
           '<script>var s = "<ul class=\\"feed-list\\"><li><div class=\\"item\\">x</div></li></ul>";</script>'
           '<!-- <ul class="feed-list"><li><div class="item">c</div></li></ul> --><p>one<p>two<div>three</div>')
    pages = spark.createDataFrame([(1, doc)], "page_id long, html string")
    texts = lambda selector: [r.t for r in extract_records(pages, selector, {"t": ("", "text:0")}).orderBy("item_no").collect()]
    assert texts("div.item") == texts("ul li") == ["A", "B"] and texts("li li") == []
    assert texts("p") == ["one", "two"]


def test_markup_in_titles_and_text_areas_is_text(spark):
    doc = "<title>A &amp; <a href=x>b</a></title><textarea><div class=item><a>no</a></div></textarea><a href=y>yes</a>"
    pages = spark.createDataFrame([(1, doc)], "page_id long, html string")
    assert [r.t for r in extract_records(pages, "a", {"t": ("", "text")}).collect()] == ["yes"]
    assert extract_records(pages, "title", {"t": ("", "text")}).first().t == "A & <a href=x>b</a>"


def test_anchor_jobs_on_odd_pages(spark):
    rows = C.page_anchors(spark, data_dir("odd")).collect()
    assert rows and all(r.anchor_no >= 1 for r in rows)
    nav = C.pages_nav_anchors(spark, data_dir("sf0.01"))
    assert nav.count() == 1413


def test_pages_without_events(spark, tmp_path):
    day = datetime.datetime(2020, 1, 1)
    htmls = [page(item()), "<html><ul class='feed-list'></ul></html>",
             "<script><ul class='feed-list'><li><div class='item'></div></li></ul></script>"]
    spark.createDataFrame([(i, f"u{i}", day, h) for i, h in enumerate(htmls, 1)],
                          "page_id long, url string, fetched_at timestamp, html string").write.parquet(f"{tmp_path}/calendar_pages.parquet")
    found = C.calendar_pages_without_events(spark, str(tmp_path))
    assert sorted((r.page_id, r.url) for r in found.collect()) == [(2, "u2"), (3, "u3")]


@pytest.mark.parametrize("name", ["dedupe_graph_triples", "graph_rdf_xml_export"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_graph_jobs_match_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(C, name)(spark, base)
    assert_same(df.collect(), duck_rows(base, getattr(C, name.upper() + "_SQL")), columns=df.columns)


def test_upsert_latest_fetch_wins(spark):
    base = data_dir("sf0.01")
    first = sorted(map(tuple, C.upsert_calendar_events(spark, base).collect()), key=str)
    again = sorted(map(tuple, C.upsert_calendar_events(spark, base).collect()), key=str)
    assert first == again
    ev = C.calendar_events(spark, base).join(spark.read.parquet(f"{base}/calendar_pages.parquet").select("page_id", "fetched_at"), "page_id")
    ev = ev.where(F.col("link").isNotNull() & (F.col("link") != "")).collect()
    best = {}
    for e in ev:
        key = (e.fetched_at, e.page_id, e.item_no)
        if e.link not in best or key > best[e.link][0]:
            best[e.link] = (key, e)
    assert len(first) == len(best)
    for row in first:
        e = best[row[0]][1]
        assert row == (e.link, e.title, e.description, e.event_type, e.starts_at, e.page_id, e.fetched_at)


def test_event_counts_follow_latest_versions(spark):
    import collections
    base = data_dir("odd")
    latest = C.latest_events(
        X.calendar_events(spark.read.parquet(f"{base}/calendar_pages.parquet").select("page_id", "html"))
        .where(F.col("link").isNotNull() & (F.col("link") != ""))
        .join(spark.read.parquet(f"{base}/calendar_pages.parquet").select("page_id", "fetched_at"), "page_id")).collect()
    want = collections.Counter(
        ((e.starts_at.date().replace(day=1) if e.starts_at else None), e.event_type) for e in latest)
    got = {(r.month, r.event_type): r.events for r in C.calendar_event_counts(spark, base).collect()}
    assert got == dict(want)
