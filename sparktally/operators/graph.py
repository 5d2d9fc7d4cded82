"""Questions to a triple store (``subject, predicate, object, datatype``): patterns and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.operators.triples import EVENT_NS, FOAF_TITLE, TRIPLE_COLUMNS

XSD = "http://www.w3.org/2001/XMLSchema#"
# Literals of XML Schema 1.1; the length of the month is checked apart.
DATE = r"-?([1-9][0-9]{3,}|0[0-9]{3})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
TIME = r"(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?|24:00:00(\.0+)?)"
ZONE = r"(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"

Term = str | tuple[str, str | None]


def _solutions(triples: DataFrame, pattern: tuple[Term, Term, Term]) -> DataFrame:
    """The distinct values that one pattern's variables take, each a column of (value, datatype)."""
    places = [(F.col("subject"), F.lit(None).cast("string")), (F.col("predicate"), F.lit(None).cast("string")), (F.col("object"), F.col("datatype"))]
    values: dict[str, Column] = {}
    found = triples
    for term, (value, datatype) in zip(pattern, places, strict=True):
        bound = F.struct(value.alias("value"), datatype.alias("datatype"))
        if isinstance(term, str) and term.startswith("?"):
            if term in values:
                found = found.where(values[term].eqNullSafe(bound))
            values.setdefault(term, bound)
        else:
            constant, kind = (term, None) if isinstance(term, str) else term
            found = found.where((value == constant) & datatype.eqNullSafe(F.lit(kind)))
    return found.select(*[v.alias(name) for name, v in values.items()]).distinct()


def match_patterns(triples: DataFrame, patterns: Sequence[tuple[Term, Term, Term]]) -> DataFrame:
    """All solutions of a list of triple patterns, one column ``?name`` per variable.

    A pattern is (subject, predicate, object). A text that starts with ``?`` is a variable; every
    other text is a constant, and ``(text, datatype)`` is a typed one. A variable's value is a
    struct ``value, datatype``, and both must be equal wherever it occurs (NULL datatypes are).

    Patterns about one subject are joined first, so that what relates two subjects is compared
    all at once: events of one type and time are paired, never all events of one type. Every
    subject must share a variable with those before it.
    """
    about: dict[Term, DataFrame] = {}
    for pattern in patterns:
        found, known = _solutions(triples, pattern), about.get(pattern[0])
        shared = [] if known is None else [c for c in found.columns if c in known.columns]
        if known is not None and not shared:
            raise ValueError(f"pattern {pattern} shares no variable with the others about its subject")
        about[pattern[0]] = found if known is None else known.join(found, shared)
    result, *waiting = about.values()
    while waiting:
        linked = next((w for w in waiting if set(w.columns) & set(result.columns)), None)
        if linked is None:
            raise ValueError("the patterns fall into parts that share no variable")
        waiting = [w for w in waiting if w is not linked]
        result = result.join(linked, [c for c in linked.columns if c in result.columns])
    return result


def valid_moment(literal: Column, datatype: Column) -> Column:
    """Whether a text is a literal of ``xsd:date`` or ``xsd:dateTime``, whichever ``datatype`` names."""
    part = lambda i: F.regexp_extract(literal, f"^{DATE}", i)
    year, month, day = F.right(part(1), F.lit(4)).cast("int"), part(2), part(3).cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days = F.when(month == "02", F.when(leap, 29).otherwise(28)).when(month.isin("04", "06", "09", "11"), 30).otherwise(31)
    form = F.when(datatype == XSD + "date", literal.rlike(rf"^{DATE}{ZONE}\z")).otherwise(literal.rlike(rf"^{DATE}T{TIME}{ZONE}\z"))
    return F.coalesce(form & (day <= days), F.lit(False))


def event_problems(triples: DataFrame, ns: str = EVENT_NS) -> DataFrame:
    """``subject, predicate, problem, n_triples``: what keeps subjects from being complete events.

    Every subject should have one title, description, date and type. Problems are ``missing``,
    ``several`` (distinct values), ``datatype`` (a date typed as neither date nor dateTime) and
    ``form`` (a date that is no literal of its type). Repeated triples count once.
    """
    date = ns + "date"
    expected = [FOAF_TITLE, ns + "description", date, ns + "type"]
    typed = F.coalesce(F.col("datatype").isin(XSD + "date", XSD + "dateTime"), F.lit(False))
    known = F.when(F.col("predicate").isin(*expected), F.col("predicate"))
    # Triples of other predicates only tell that their subject exists.
    distinct = triples.select("subject", known.alias("predicate"), *[F.when(known.isNotNull(), F.col(c)).alias(c) for c in TRIPLE_COLUMNS[2:]]).distinct()
    number = lambda condition: F.count(F.when(condition, 1))
    is_date = F.col("predicate") == date
    counted = distinct.groupBy("subject").agg(
        *[number(F.col("predicate") == p).alias(f"n{i}") for i, p in enumerate(expected)],
        number(is_date & ~typed).alias("untyped"), number(is_date & typed & ~valid_moment(F.col("object"), F.col("datatype"))).alias("malformed"))
    row = lambda p, problem, n, condition: F.when(condition, F.struct(F.lit(p).alias("predicate"), F.lit(problem).alias("problem"), n.alias("n_triples")))
    problems = [row(p, problem, F.col(f"n{i}"), condition) for i, p in enumerate(expected)
                for problem, condition in (("missing", F.col(f"n{i}") == 0), ("several", F.col(f"n{i}") > 1))]
    problems += [row(date, problem, F.col(n), F.col(n) > 0) for problem, n in (("datatype", "untyped"), ("form", "malformed"))]
    return counted.select("subject", F.inline(F.array_compact(F.array(*problems))))
