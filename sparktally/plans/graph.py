"""Questions to the triple store of calendar events (``graph_triples``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.graph import Term, event_problems, match_patterns
from sparktally.operators.triples import EVENT_NS, FOAF_TITLE
from sparktally.session import read_table

# Two events, ?a and ?b, of the same type and with the same start.
SAME_TYPE_AND_TIME = [
    ("?a", EVENT_NS + "type", "?t"), ("?b", EVENT_NS + "type", "?t"),
    ("?a", EVENT_NS + "date", "?d"), ("?b", EVENT_NS + "date", "?d"),
    ("?a", FOAF_TITLE, "?x"), ("?b", FOAF_TITLE, "?y"),
]


def graph_pattern_query(spark: SparkSession, base_dir: str, patterns: Sequence[tuple[Term, Term, Term]] = SAME_TYPE_AND_TIME) -> DataFrame:
    """Pairs of events of one type that start at the same time, with their titles.

    Other ``patterns`` can be asked for; they must bind ``?a``, ``?b``, ``?t``, ``?d``, ``?x`` and ``?y``.
    For questions with other variables see ``match_patterns``.
    """
    found = match_patterns(read_table(spark, base_dir, "graph_triples"), patterns).where(F.col("?a.value") < F.col("?b.value"))
    columns = {"?a.value": "a", "?b.value": "b", "?t.value": "event_type", "?d.value": "starts_at", "?d.datatype": "datatype",
               "?x.value": "title_a", "?y.value": "title_b"}
    return found.select(*[F.col(c).alias(name) for c, name in columns.items()]).distinct()


def graph_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What keeps subjects of the triple store from being complete events: missing, several or invalid values."""
    return event_problems(read_table(spark, base_dir, "graph_triples"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return; the test suite compares the jobs with them.
GRAPH_PATTERN_QUERY_SQL = """
WITH g AS (SELECT DISTINCT * FROM graph_triples),
e AS (SELECT t.subject, t.object AS event_type, t.datatype AS type_kind, d.object AS starts_at, d.datatype, x.object AS title
      FROM g t JOIN g d USING (subject) JOIN g x USING (subject)
      WHERE t.predicate = 'https://calendar.example.org/ns/type' AND d.predicate = 'https://calendar.example.org/ns/date'
        AND x.predicate = 'http://xmlns.com/foaf/0.1/title')
SELECT DISTINCT a.subject AS a, b.subject AS b, a.event_type, a.starts_at, a.datatype, a.title AS title_a, b.title AS title_b
FROM e a JOIN e b ON a.event_type = b.event_type AND a.starts_at = b.starts_at AND a.subject < b.subject
  AND a.datatype IS NOT DISTINCT FROM b.datatype AND a.type_kind IS NOT DISTINCT FROM b.type_kind
"""

GRAPH_VALIDATION_REPORT_SQL = r"""
WITH p(predicate) AS (VALUES ('http://xmlns.com/foaf/0.1/title'), ('https://calendar.example.org/ns/description'),
                             ('https://calendar.example.org/ns/date'), ('https://calendar.example.org/ns/type')),
g AS (SELECT DISTINCT subject, predicate, object, datatype,
             coalesce(datatype IN ('http://www.w3.org/2001/XMLSchema#date', 'http://www.w3.org/2001/XMLSchema#dateTime'), false) AS typed,
             regexp_full_match(object, '[0-9]{4}-[0-9]{2}-[0-9]{2}' || CASE WHEN datatype LIKE '%#date' THEN '' ELSE
               'T(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?|24:00:00(\.0+)?)' END
               || '(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?') AND TRY_CAST(left(object, 10) AS DATE) IS NOT NULL AS valid
      FROM graph_triples),
c AS (SELECT s.subject, p.predicate, count(g.object) AS n,
             count(g.object) FILTER (p.predicate LIKE '%/date' AND NOT typed) AS untyped,
             count(g.object) FILTER (p.predicate LIKE '%/date' AND typed AND NOT valid) AS malformed
      FROM (SELECT DISTINCT subject FROM g) s CROSS JOIN p LEFT JOIN g ON g.subject = s.subject AND g.predicate = p.predicate GROUP BY 1, 2)
SELECT subject, predicate, 'missing' AS problem, n AS n_triples FROM c WHERE n = 0
UNION ALL SELECT subject, predicate, 'several', n FROM c WHERE n > 1
UNION ALL SELECT subject, predicate, 'datatype', untyped FROM c WHERE untyped > 0
UNION ALL SELECT subject, predicate, 'form', malformed FROM c WHERE malformed > 0
"""
