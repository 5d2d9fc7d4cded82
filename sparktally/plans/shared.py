"""Jobs over the general-purpose tables: events, lineitem and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.histogram import summary_histogram
from sparktally.operators.median import exact_median
from sparktally.operators.stats import digit_histogram, duplicate_keys, group_summary, summary_stats
from sparktally.session import read_table


def events_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, min, max and a 10-bin histogram on [10, 210] of event values."""
    events = read_table(spark, base_dir, "events").select("value")
    return summary_histogram(events, "value", 10, 10.0, 210.0)


def events_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and exact median of event values."""
    return summary_stats(read_table(spark, base_dir, "events").select("value"), "value")


def events_click_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics, exact median and digit counts of click events; no row when none match."""
    clicks = (read_table(spark, base_dir, "events").where(F.col("event_type") == "click")
              .select(F.lit(0).cast("bigint").alias("_g"), "value"))
    return group_summary(clicks, "_g", "value").drop("_g")


def lineitem_price_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of l_extendedprice over the whole table."""
    return exact_median(read_table(spark, base_dir, "lineitem").select("l_extendedprice"), "l_extendedprice")


def customer_balance_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account balances counted by second decimal digit, negatives included."""
    return digit_histogram(read_table(spark, base_dir, "customer").select("c_acctbal"), "c_acctbal")


def lineitem_duplicate_orderkeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order keys on more than one line item row, with their counts."""
    return duplicate_keys(read_table(spark, base_dir, "lineitem").select("l_orderkey"), ["l_orderkey"])


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return; the test suite compares the jobs with them.
_DIGIT = ("CAST(floor(CASE WHEN ({v} * 100) % 10 < 0 THEN (({v} * 100) % 10 + 10) % 10 "
          "ELSE ({v} * 100) % 10 END) AS INTEGER)")

EVENTS_VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT value, CASE WHEN value < 10 THEN 0 WHEN value >= 210 THEN 9
                              ELSE CAST(floor((value - 10) / 20) AS INTEGER) END AS bin
           FROM events WHERE value IS NOT NULL AND NOT isnan(value)),
b AS (SELECT bin, count(*)::BIGINT AS n FROM v GROUP BY 1),
h AS (SELECT list({'bin': bin, 'n': n} ORDER BY bin) AS hist FROM b),
s AS (SELECT count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
             min(value) AS min_value, max(value) AS max_value FROM v)
SELECT s.n, s.mean, s.stddev, s.min_value, s.max_value, coalesce(h.hist, []) AS hist FROM s, h
"""

EVENTS_VALUE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value, median(value) AS median
FROM events WHERE value IS NOT NULL AND NOT isnan(value)
"""

EVENTS_CLICK_SUMMARY_SQL = f"""
WITH v AS (SELECT value, {_DIGIT.format(v='value')} AS digit FROM events
           WHERE event_type = 'click' AND value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT digit, count(*)::BIGINT AS n FROM v GROUP BY 1),
s AS (SELECT count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
             min(value) AS min_value, max(value) AS max_value, median(value) AS median FROM v)
SELECT s.*, (SELECT list({{'digit': digit, 'n': n}} ORDER BY digit) FROM d) AS digits FROM s WHERE s.n > 0
"""

LINEITEM_PRICE_MEDIAN_SQL = """
SELECT count(*)::BIGINT AS n, median(l_extendedprice) AS median FROM lineitem
WHERE l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice)
"""

CUSTOMER_BALANCE_DIGITS_SQL = f"""
SELECT {_DIGIT.format(v='c_acctbal')} AS digit, count(*)::BIGINT AS n FROM customer
WHERE c_acctbal IS NOT NULL AND NOT isnan(c_acctbal) GROUP BY 1
"""

LINEITEM_DUPLICATE_ORDERKEYS_SQL = """
SELECT l_orderkey, count(*)::BIGINT AS n FROM lineitem GROUP BY 1 HAVING count(*) > 1
"""
