"""Pages as tables of elements, and records picked from them by selectors.

Python only parses: :func:`page_elements` turns each page into an array of its elements and one
of its pieces of text, both in document order. Everything after that is a Spark expression within
the page's row. The descendants of an element are the elements up to its ``last`` one, so a
selector is a few filters over ranges, and no rows are joined or shuffled.

A selector is a row of descendant steps, each of a tag, classes and attributes that must be there:
``nav li a``, ``div.middle-col.desc a.title``, ``.feed-list a[href]``. Tags and attribute names are
matched in any case, classes exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparktally.functions.html import outline

ELEMENTS_SCHEMA = ("elements array<struct<tag: string, classes: array<string>, attributes: map<string, string>, last: int, "
                   "first_text: int, end_text: int>>, texts array<string>")
_ELEMENT = pa.struct([("tag", pa.string()), ("classes", pa.list_(pa.string())), ("attributes", pa.map_(pa.string(), pa.string())),
                      ("last", pa.int32()), ("first_text", pa.int32()), ("end_text", pa.int32())])
CHARS_PER_BATCH = 1 << 19
STEP = re.compile(r"([\w-]*)((?:\.[^.[\]]+|\[[^.[\]]+])*)")
# White space as HTML knows it; a no-break space is text.
SPACES = "[ \t\n\r\f]+"


def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose last column, HTML, is replaced by the pages' elements and texts.

    Parsed pages take many times the memory of their HTML, so few characters of it are parsed at once.
    """
    for whole in batches:
        parsed, chars, first = [], 0, 0
        for end, html in enumerate(whole.columns[-1], 1):
            page = html.as_py()
            parsed.append(outline(page))
            chars += len(page or "")
            if chars >= CHARS_PER_BATCH or end == whole.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*whole.slice(first, end - first).columns[:-1], pa.array([e for e, _ in parsed], pa.list_(_ELEMENT)),
                     pa.array([t for _, t in parsed], pa.list_(pa.string()))],
                    names=[*whole.schema.names[:-1], "elements", "texts"])
                parsed, chars, first = [], 0, end


def page_elements(pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``*keep, elements, texts`` for every page; a null page has no elements.

    Only the HTML and the columns to keep are sent to Python.
    """
    chosen = pages.select(*keep, F.col(html_col).cast("string").alias("_html"))
    schema = StructType([*chosen.schema.fields[:-1], *StructType.fromDDL(ELEMENTS_SCHEMA).fields])

    return chosen.mapInArrow(outlined, schema)


def parse_selector(selector: str) -> list[tuple[str, list[str], list[str]]]:
    """Descendant steps of a selector as (tag or '', classes, attributes); an empty selector has none."""
    steps = []
    for step in selector.split():
        match = STEP.fullmatch(step)
        if not match:
            raise ValueError(f"not a selector of tags, classes and attributes: {selector!r}")
        steps.append((match[1].lower(), re.findall(r"\.([^.[]+)", match[2]), [a.lower() for a in re.findall(r"\[(.+?)]", match[2])]))
    return steps


def _numbers(first: Column, last: Column) -> Column:
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _element(at: Column) -> Column:
    return F.get("elements", at)


def select(selector: str, within: Column | None = None) -> Column:
    """Numbers of the elements that match, each once and in document order.

    ``within`` is the number of an element whose descendants are searched (default: the whole
    page). An empty selector selects that element itself.
    """
    steps = parse_selector(selector)
    if not steps:
        if within is None:
            raise ValueError("an empty selector needs an element to start from")
        return F.array(within)

    def matching(numbers: Column, tag: str, classes: list[str], attributes: list[str]) -> Column:
        def test(i: Column) -> Column:
            e = _element(i)
            tests = [e["tag"] == tag] if tag else []
            tests += [F.array_contains(e["classes"], c) for c in classes] + [F.map_contains_key(e["attributes"], a) for a in attributes]
            return reduce(and_, tests)
        return F.filter(numbers, test)

    below = lambda i: _numbers(i + 1, _element(i)["last"])
    found = matching(_numbers(F.lit(0), F.size("elements") - 1) if within is None else below(within), *steps[0])
    for step in steps[1:]:
        found = F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda i: matching(below(i), *step)))))
    return found


def squeezed(text: Column) -> Column:
    """Text with runs of white space as one space, trimmed."""
    return F.trim(F.regexp_replace(text, SPACES, " "))


def element_text(at: Column) -> Column:
    """Text content of the element with number ``at``; null without such an element."""
    e = _element(at)
    pieces = F.transform(_numbers(e["first_text"], e["end_text"] - 1), lambda i: F.get("texts", i))
    return F.when(at.isNotNull(), squeezed(F.array_join(pieces, "")))


def field(selector: str, how: str, item: Column) -> Column:
    """One field of an item, null when no element matches.

    ``how`` is ``text`` (the texts of all matches, empty ones left out, joined by a space),
    ``text:N`` (that of match N, from 0), ``attr:NAME`` or ``attr:NAME:N`` (an attribute of the
    first match or of match N, null where it is missing).
    """
    kind, *rest = how.split(":")
    found = select(selector, item)
    if kind == "text" and not rest:
        joined = F.array_join(F.filter(F.transform(found, element_text), lambda t: t != ""), " ")
        return F.when(F.size(found) > 0, joined)
    if kind == "text" and len(rest) == 1:
        return element_text(F.get(found, F.lit(int(rest[0]))))
    if kind == "attr" and len(rest) in (1, 2):
        return F.try_element_at(_element(F.get(found, F.lit(int((*rest, 0)[1]))))["attributes"], F.lit(rest[0].lower()))
    raise ValueError(f"unknown kind of field: {how!r}")


def extract_records(pages: DataFrame, item: str, fields: dict[str, tuple[str, str]], html_col: str = "html",
                    keep: Sequence[str] = ("page_id",), number: str = "item_no") -> DataFrame:
    """One row per element that matches the selector ``item``: ``*keep``, its number from 1 per page, and its fields.

    ``fields`` maps an output name to a selector relative to the item and a way to read it (see
    :func:`field`); an empty selector reads the item itself. Pages without an item give no row.
    """
    record = lambda i, n: F.struct((n + 1).cast("int").alias(number), *[field(s, how, i).alias(name) for name, (s, how) in fields.items()])
    return page_elements(pages, html_col, keep).select(*keep, F.inline(F.transform(select(item), record)))
