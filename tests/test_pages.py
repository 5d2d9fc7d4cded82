"""Pages parsed as browsers do, records picked by selectors, and the jobs on fetched listing pages.

All markup here is made up for the tests.
"""

from __future__ import annotations

import datetime
import time

import pyarrow as pa
import pytest

from conftest import data_dir
from oracle import assert_same, duck_rows
from sparktally.functions import html as H
from sparktally.operators.elements import extract_records, outlined, page_elements, parse_selector
from sparktally.operators.extract import calendar_events, extract_anchors
from sparktally.plans import calendar as C


def written(node) -> str:
    """A tree as markup without attribute values."""
    return "".join(c if isinstance(c, str) else f"<{' '.join([c.tag, *c.attrs])}>{written(c)}" + ("" if c.tag in H.VOID else f"</{c.tag}>")
                   for c in node.children)


@pytest.mark.parametrize(("html", "tree"), [
    ("<div><a x>one</div><p>two", "<div><a x>one</a></div><p><a x>two</a></p>"),
    ("<a x>0<a y>1", "<a x>0</a><a y>1</a>"),
    ("<a><p></a></p>", "<a></a><p><a></a></p>"),
    ("<a x>0<b>1<a y>2", "<a x>0<b>1</b></a><b><a y>2</a></b>"),
    ("<b><i>1</b>2</i>", "<b><i>1</i></b><i>2</i>"),
    ("<b>1<i>2<p>3</b>4", "<b>1<i>2</i></b><i><p><b>3</b>4</p></i>"),
    ("<p><b><i><u></p> <p>X", "<p><b><i><u></u></i></b></p><b><i><u> <p>X</p></u></i></b>"),
    ("<a x>aa<marquee>aa<a y>bb</marquee>aa", "<a x>aa<marquee>aa<a y>bb</a></marquee>aa</a>"),
    ("<a><div><style></style><address><a>", "<a></a><div><a><style></style></a><address><a></a><a></a></address></div>"),
    ("<table><tr><td>1<td>2<tr><th>3</table>4", "<table><tr><td>1</td><td>2</td></tr><tr><th>3</th></tr></table>4"),
    ("<ul><li>1<ul><li>2</ul><li>3</ul><dl><dt>a<dd>b", "<ul><li>1<ul><li>2</li></ul></li><li>3</li></ul><dl><dt>a</dt><dd>b</dd></dl>"),
    ("<h1>a</h2><p>b<h3>c</p>d<br/>e", "<h1>a</h1><p>b</p><h3>c<p></p>d<br>e</h3>"),
    ("<xmp><a x></xmp><noframes><a></noframes><iframe>&amp;<a></iframe><title>&amp;<a></title>",
     "<xmp><a x></xmp><noframes><a></noframes><iframe>&amp;<a></iframe><title>&<a></title>"),
    ("a</b></div></span><", "a<"), ("", ""), (None, ""),
])
def test_trees_are_those_of_the_html_standard(html, tree):
    assert written(H.parse(html)) == tree


@pytest.mark.parametrize("opening", ["<div>", "<div><b>", "<ul><li>", "<p><span>"])
def test_deep_pages_take_time_in_proportion(opening):
    start = time.process_time()
    elements, texts = H.outline(opening * 20_000 + "x")
    assert len(elements) >= 20_000 and texts == ["x"]
    assert time.process_time() - start < 10


def pages(spark, *htmls):
    return spark.createDataFrame([(i, h, "extra") for i, h in enumerate(htmls, 1)], "page_id long, html string, texts string")


def test_elements_and_their_text(spark):
    (row,) = page_elements(pages(spark, '<div class="a\u000bb c a\tc" id=1 ID=2>x<i>y</i></div>z')).collect()
    div, i = row["elements"]
    assert (div["tag"], div["classes"], div["attributes"], div["last"], div["first_text"], div["end_text"]) == ("div", ["a\u000bb", "c", "a"], {"class": "a\u000bb c a\tc", "id": "1"}, 1, 0, 2)
    assert (i["last"], row["texts"]) == (1, ["x", "y", "z"])


def test_anchors_on_odd_pages(spark):
    found = extract_anchors(pages(
        spark, '<div><a href="/x">one</div><p>two', '<a href="/1" href="/2">x</a><a>none</a><A HREF>\u00a0e</A>',
        "<iframe><a href=n></a></iframe><xmp><a href=n></xmp><script>'<a href=n>'</script><!-- <a href=n> --><a href='a&amp;b'>&lt; &amp;lt;</a>", None, ""))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "/x", "one"), (1, 2, "/x", "two"), (2, 1, "/1", "x"), (2, 2, "", "\u00a0e"), (3, 1, "a&b", "< &lt;")]


def test_events_on_odd_pages(spark):
    item = ('<li><div class="{c}"><div class="left-col calendar"><span class=day>7</span><span class=month>May</span><span class=year>2026</span></div>'
            '<div class="middle-col desc hidden-xs" class="x"><a class=title href=/e href=/f>T<span class=meta>Talk</span><span class=meta>Time: 9:05</span></div></div>')
    page = '<ul class="feed-list">' + item.format(c="item") + item.format(c="item\u000b") + "</ul>"
    assert [tuple(r) for r in calendar_events(pages(spark, page, None)).collect()] == [
        (1, 1, "/e", "TTalkTime: 9:05", None, "Talk", datetime.datetime(2026, 5, 7, 9, 5))]


def test_nested_items_and_fields(spark):
    html = "<article><h1> A  b </h1><p>1<p></p><article><p>2<h1>C</article></article><article></article><section class='n m'><i data-x=5></section>"
    fields = {"headline": ("h1", "text:0"), "second": ("h1", "text:1"), "body": ("p", "text")}
    assert sorted(map(tuple, extract_records(pages(spark, html), "article", fields).collect())) == [
        (1, 1, "A b", "C", "1 2"), (1, 2, "C", None, "2"), (1, 3, None, None, None)]
    assert [tuple(r) for r in extract_records(pages(spark, html), "section.m.n [data-x]", {"x": ("", "attr:DATA-X"), "y": ("", "attr:y")}).collect()] == [(1, 1, "5", None)]
    for selector in ("a > b", "a..b", "p[", "#x"):
        with pytest.raises(ValueError):
            parse_selector(selector)
    with pytest.raises(ValueError):
        extract_records(pages(spark, html), "", fields)


def test_articles(spark, tmp_path):
    pages(spark, "<ARTICLE><h1></h1><p> </p></ARTICLE>", "<article><p>a\u00a0 b<p>c</article><h1>no</h1>", "<p>no</p>", None).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, C.page_articles(spark, str(tmp_path)).collect())) == [(1, 1, "", None), (2, 1, None, "a\u00a0 b c")]
    assert [tuple(r) for r in C.page_articles(spark, str(tmp_path), "p", "x", "").collect()][-1][-1] == "no"


# Examples of RFC 3986, section 5.4, without fragments.
REFERENCES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/",
    "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g",
    "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x", "g#s/./x": "http://a/b/c/g", "http:g": "http:g",
}


def listing(*links):
    return '<ul class="feed-list">' + "".join(f'<li><div class="item"><div class="middle-col desc hidden-xs"><a href="{x}">t</a></div></div>' for x in links) + "</ul>"


def fetched(spark, folder, *rows):
    """Writes fetches (page_id, url, day, html) as the table of calendar pages."""
    day = lambda d: datetime.datetime(2026, 1, d) if d else None
    spark.createDataFrame([(i, u, day(d), h) for i, u, d, h in rows], "page_id long, url string, fetched_at timestamp_ntz, html string").write.parquet(
        f"{folder}/calendar_pages.parquet")
    return str(folder)


def test_listing_changes(spark, tmp_path):
    base = fetched(spark, tmp_path, (5, "u", 1, listing("a", "b", "b", "")), (4, "u", 2, listing("b", "c")), (3, "u", 3, "<p>gone</p>"), (9, "u", 3, listing("c")),
                   (1, "U", 2, listing("z")), (2, "v", 1, None), (6, "v", 2, listing("a")), (7, None, 1, listing("a")), (8, None, 2, listing("b")))
    found = sorted((r.page_id, r.link, r.change) for r in C.calendar_listing_changes(spark, base).collect())
    assert found == [(3, "b", "removed"), (3, "c", "removed"), (4, "a", "removed"), (4, "c", "added"), (6, "a", "added"), (9, "c", "added")]


def test_changes_lead_from_the_first_listing_to_the_last(spark):
    base = data_dir("sf0.1")
    order = {r.page_id: (r.url, r.fetched_at, r.page_id) for r in spark.read.parquet(f"{base}/calendar_pages.parquet").collect()}
    links: dict = {p: set() for p in order}
    for e in C.calendar_events(spark, base).where("link != ''").collect():
        links[e.page_id].add(e.link)
    changes: dict = {}
    for r in C.calendar_listing_changes(spark, base).collect():
        changes.setdefault(r.page_id, []).append(r)
    now: dict = {}
    for page in sorted(order, key=order.get):
        url = order[page][0]
        assert url in now or page not in changes
        current = now.setdefault(url, set(links[page]))
        for c in changes.get(page, []):
            assert (c.link in current) == (c.change == "removed")
            current ^= {c.link}
        assert current == links[page]


def test_links_to_fetch(spark, tmp_path):
    html = '<a href=" ../x#1 "></a><a href="/x"></a><a href="HTTP://Other/%7e"></a><a href="mailto:a"></a><a href=""></a><a href="#t"></a><a href="known/"></a><a></a>'
    base = fetched(spark, tmp_path, (1, "http://h/a/b", 1, html), (2, "http://h/c#f", 1, '<a href="x">'), (3, "http://h/a/known/", 1, None), (4, None, 1, '<a href="y"></a><a href="http://h/c">'))
    assert sorted(map(tuple, C.calendar_links_to_fetch(spark, base).collect())) == [("HTTP://Other/%7e", 1), ("http://h/x", 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_records_match_sql(spark, scale):
    df = C.graph_event_records(spark, data_dir(scale))
    assert_same(df.collect(), duck_rows(data_dir(scale), C.GRAPH_EVENT_RECORDS_SQL), columns=df.columns)


def test_few_characters_are_parsed_at_once():
    pages = ["<p>a</p>" * 40_000, None, "<b>b</b>" * 40_000, "<i>c</i>", ""]
    whole = pa.RecordBatch.from_pydict({"page_id": range(5), "html": pa.array(pages, pa.string())})
    batches = list(outlined(iter([whole])))
    assert [b.column("page_id").to_pylist() for b in batches] == [[0, 1, 2], [3, 4]]
    assert [len(e) for b in batches for e in b.column("elements")] == [40_000, 0, 40_000, 1, 0]


def test_end_tags_close_only_within_their_scope():
    page = "<ul><li class='a\tb  a'>1<ol></li><li>2</ol>3</li></ul><table><tr><td><p>4</tr></table></p>5"
    elements, texts = H.outline(page)
    assert [e["tag"] for e in elements] == ["ul", "li", "ol", "li", "table", "tr", "td", "p", "p"]
    assert elements[1]["classes"] == ["a", "b"]
    assert texts == ["1", "2", "3", "4", "5"]
