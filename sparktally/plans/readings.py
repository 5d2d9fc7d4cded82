"""Jobs over the ``readings`` measurement table (record_key, group_id, value, ...).

Every job reads only the columns it needs, so the Parquet scan is pruned; group filters
are pushed into the scan. Values that are NULL or NaN are left out of every statistic,
out-of-range values count, and rows of files loaded twice count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.scalar import bin_index, decimal_digit
from sparktally.operators.histogram import bin_moments, dense_histogram, summary_histogram
from sparktally.operators.median import approx_median, approx_quantiles, exact_median
from sparktally.operators.stats import digit_histogram, duplicate_keys, group_summary, keep_latest, summary_stats, uniform_distance
from sparktally.session import read_table, work_dir

STAT_COLUMNS = ["n", "mean", "stddev", "min_value", "max_value"]


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def latest_reading_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest reading of every record key; writes these and the superseded readings as tables of their own."""
    columns = ["record_key", "reading_id", "group_id", "value", "source_file", "line_no", "recorded_at", "loaded_at"]
    return keep_latest(_readings(spark, base_dir).select(*columns), ["record_key"], ["recorded_at", "loaded_at", "reading_id"], work_dir(spark, "latest_reading_per_key"))[0]


def readings_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global count, mean, population stddev, min, max and exact median of the values."""
    return summary_stats(_readings(spark, base_dir).select("value"), "value")


def readings_group_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median per group, without gathering the largest group into one task."""
    r = _readings(spark, base_dir).where(F.col("group_id").isNotNull()).select("group_id", "value")
    return exact_median(r, "value", ["group_id"], many_groups=True)


def readings_uniformity_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each group's values from the uniform distribution, to find skewed, rounded or clipped measurements."""
    return uniform_distance(_readings(spark, base_dir).select("group_id", "value"), "value", "group_id")


def approx_group_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median per group within a rank error of 1% of the group's count, from mergeable sketches."""
    r = _readings(spark, base_dir).where(F.col("group_id").isNotNull()).select("group_id", "value")
    return approx_median(r, "value", ["group_id"], rank_error=0.01)


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deciles 0.1 .. 0.9 of all values within a rank error of 0.1% of the count."""
    levels = [round(i / 10, 1) for i in range(1, 10)]
    return approx_quantiles(_readings(spark, base_dir).select("value"), "value", levels, rank_error=0.001)


def readings_digit_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of values per second decimal digit."""
    return digit_histogram(_readings(spark, base_dir).select("value"), "value")


def readings_group_summary(spark: SparkSession, base_dir: str, group: int = 1) -> DataFrame:
    """Statistics, exact median and digit counts of one group (default 1)."""
    return group_summary(_readings(spark, base_dir).select("group_id", "value"), "group_id", "value", group)


def readings_all_group_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-group summary for every group at once."""
    return group_summary(_readings(spark, base_dir).select("group_id", "value"), "group_id", "value")


def readings_bin_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-bin count, sum, sum of squares, centred sum of squares, min and max; 10 bins on [0, 1]."""
    return bin_moments(_readings(spark, base_dir).select("value"), "value", 10, 0.0, 1.0).select(
        "bin", "n", "total", "sum_sq", "m2", "min_value", "max_value")


def readings_summary_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of statistics and the sparse 10-bin histogram on [0, 1]."""
    return summary_histogram(_readings(spark, base_dir).select("value"), "value", 10, 0.0, 1.0)


def readings_histogram_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and 10-bin histogram per group."""
    r = _readings(spark, base_dir).where(F.col("group_id").isNotNull()).select("group_id", "value")
    return summary_histogram(r, "value", 10, 0.0, 1.0, by=["group_id"])


def readings_dense_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10-bin histogram as ten bare counts, zeros included."""
    return dense_histogram(_readings(spark, base_dir).select("value"), "value", 10, 0.0, 1.0)


def readings_bin_and_digit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-reading bin and second decimal digit (a narrow projection, no shuffle)."""
    r = _readings(spark, base_dir)
    return r.select("reading_id", bin_index("value", 10, 0.0, 1.0).alias("bin"), decimal_digit("value").alias("digit"))


def readings_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record keys on more than one reading, with their counts."""
    return duplicate_keys(_readings(spark, base_dir).select("record_key"), ["record_key"])


def readings_duplicate_key_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """(record_key, group_id) pairs on more than one reading (NULL groups left out)."""
    r = _readings(spark, base_dir).where(F.col("group_id").isNotNull()).select("record_key", "group_id")
    return duplicate_keys(r, ["record_key", "group_id"])


def readings_reloaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source files loaded more than once: rows, distinct lines, extra rows and load times.

    A file loaded again repeats its lines under new reading ids. Rows are counted per
    (file, line) first, so a file's lines spread over tasks before the per-file roll-up.
    """
    r = _readings(spark, base_dir).select("source_file", "line_no", "loaded_at")
    per_line = r.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"))
    return per_file.where(F.col("rows") > F.col("lines")).select(
        "source_file", "rows", "lines", (F.col("rows") - F.col("lines")).alias("extra_rows"),
        "first_loaded_at", "last_loaded_at")


def first_loads(readings: DataFrame) -> DataFrame:
    """One reading per (source_file, line_no): the earliest loaded (then lowest reading_id)."""
    first = F.min_by(F.struct("reading_id", "record_key", "group_id", "value"), F.struct("loaded_at", "reading_id"))
    return readings.groupBy("source_file", "line_no").agg(first.alias("_r")).select(
        "source_file", "line_no", "_r.*")


def readings_first_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary statistics and ten-bin histogram with every file counted once.

    Rows of a file loaded again are left out, keeping each line's first load.
    """
    r = _readings(spark, base_dir).select("reading_id", "source_file", "line_no", "loaded_at", "record_key",
                                          "group_id", "value")
    return summary_histogram(first_loads(r), "value")


def readings_late_files(spark: SparkSession, base_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Source files with readings loaded more than ``late_hours`` after they were recorded.

    Per such file: rows, late rows, and the largest delay in hours. One partial
    aggregation per file; the delay is computed from the two timestamps in the scan.
    """
    r = _readings(spark, base_dir).select("source_file", "recorded_at", "loaded_at")
    delay = (F.unix_micros(F.col("loaded_at").cast("timestamp")) -
             F.unix_micros(F.col("recorded_at").cast("timestamp"))) / F.lit(3_600_000_000.0)
    per_file = r.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > F.lit(late_hours)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"))
    return per_file.where(F.col("late_rows") > 0)


def readings_group_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and standard deviation of the values of every group and recorded day.

    Shows groups whose measurements drift over time. NULL and NaN values and readings without
    a group are left out; late files count on the day they were recorded.
    """
    r = _readings(spark, base_dir).where("group_id is not null and value is not null and not isnan(value)")
    return r.groupBy("group_id", F.to_date("recorded_at").alias("day")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return; the test suite compares the jobs with them.
_COUNTED = "value IS NOT NULL AND NOT isnan(value)"
_BIN = "CASE WHEN value < 0 THEN 0 WHEN value >= 1 THEN 9 ELSE CAST(floor(value / 0.1) AS INTEGER) END"
_DIGIT = ("CAST(floor(CASE WHEN (value * 100) % 10 < 0 THEN ((value * 100) % 10 + 10) % 10 "
          "ELSE (value * 100) % 10 END) AS INTEGER)")

READINGS_SUMMARY_STATS_SQL = f"""
SELECT count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value, median(value) AS median
FROM readings WHERE {_COUNTED}
"""

READINGS_GROUP_MEDIANS_SQL = f"""
SELECT group_id, count(*)::BIGINT AS n, median(value) AS median
FROM readings WHERE {_COUNTED} AND group_id IS NOT NULL GROUP BY group_id
"""

READINGS_DIGIT_HISTOGRAM_SQL = f"""
SELECT {_DIGIT} AS digit, count(*)::BIGINT AS n FROM readings WHERE {_COUNTED} GROUP BY 1
"""

_GROUP_SUMMARY = f"""
WITH v AS (SELECT group_id, value, {_DIGIT} AS digit FROM readings WHERE {_COUNTED} AND group_id IS NOT NULL __WHERE__),
d AS (SELECT group_id, digit, count(*)::BIGINT AS n FROM v GROUP BY 1, 2),
dl AS (SELECT group_id, list({{'digit': digit, 'n': n}} ORDER BY digit) AS digits FROM d GROUP BY 1),
s AS (SELECT group_id, count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
             min(value) AS min_value, max(value) AS max_value, median(value) AS median FROM v GROUP BY 1)
SELECT s.*, dl.digits FROM s JOIN dl USING (group_id)
"""
READINGS_GROUP_SUMMARY_SQL = _GROUP_SUMMARY.replace("__WHERE__", "AND group_id = 1")
READINGS_ALL_GROUP_SUMMARIES_SQL = _GROUP_SUMMARY.replace("__WHERE__", "")

READINGS_BIN_MOMENTS_SQL = f"""
SELECT {_BIN} AS bin, count(*)::BIGINT AS n, sum(value) AS total, sum(value * value) AS sum_sq,
       var_pop(value) * count(*) AS m2, min(value) AS min_value, max(value) AS max_value
FROM readings WHERE {_COUNTED} GROUP BY 1
"""

_HISTOGRAM = f"""
WITH v AS (SELECT {{keys}} value, {_BIN} AS bin FROM readings WHERE {_COUNTED} {{where}}),
b AS (SELECT {{keys}} bin, count(*)::BIGINT AS n FROM v GROUP BY ALL),
h AS (SELECT {{keys}} list({{{{'bin': bin, 'n': n}}}} ORDER BY bin) AS hist FROM b GROUP BY ALL),
s AS (SELECT {{keys}} count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
             min(value) AS min_value, max(value) AS max_value FROM v GROUP BY ALL)
"""
READINGS_SUMMARY_HISTOGRAM_SQL = _HISTOGRAM.format(keys="", where="") + """
SELECT s.n, s.mean, s.stddev, s.min_value, s.max_value, coalesce(h.hist, []) AS hist FROM s LEFT JOIN h ON true
"""
READINGS_HISTOGRAM_BY_GROUP_SQL = _HISTOGRAM.format(keys="group_id,", where="AND group_id IS NOT NULL") + """
SELECT s.group_id, s.n, s.mean, s.stddev, s.min_value, s.max_value, h.hist FROM s JOIN h USING (group_id)
"""

READINGS_DENSE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT {_BIN} AS bin, count(*)::BIGINT AS n FROM readings WHERE {_COUNTED} GROUP BY 1)
SELECT list(coalesce(b.n, 0)::BIGINT ORDER BY r.bin) AS counts
FROM range(10) r(bin) LEFT JOIN b ON b.bin = r.bin
"""

READINGS_BIN_AND_DIGIT_SQL = f"""
SELECT reading_id,
       CASE WHEN {_COUNTED} THEN {_BIN} END AS bin,
       CASE WHEN {_COUNTED} THEN {_DIGIT} END AS digit
FROM readings
"""

READINGS_DUPLICATE_KEYS_SQL = """
SELECT record_key, count(*)::BIGINT AS n FROM readings GROUP BY 1 HAVING count(*) > 1
"""

READINGS_DUPLICATE_KEY_GROUPS_SQL = """
SELECT record_key, group_id, count(*)::BIGINT AS n FROM readings WHERE group_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

READINGS_RELOADED_FILES_SQL = """
WITH l AS (SELECT source_file, line_no, count(*) AS copies, min(loaded_at) AS f, max(loaded_at) AS l
           FROM readings GROUP BY 1, 2),
f AS (SELECT source_file, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines, min(f) AS first_loaded_at,
             max(l) AS last_loaded_at FROM l GROUP BY 1)
SELECT source_file, rows, lines, rows - lines AS extra_rows, first_loaded_at, last_loaded_at FROM f
WHERE rows > lines
"""

READINGS_FIRST_LOAD_SUMMARY_SQL = _HISTOGRAM.replace(
    "FROM readings WHERE",
    "FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY source_file, line_no "
    "ORDER BY loaded_at, reading_id) = 1) WHERE").format(keys="", where="") + """
SELECT s.n, s.mean, s.stddev, s.min_value, s.max_value, coalesce(h.hist, []) AS hist FROM s LEFT JOIN h ON true
"""

READINGS_LATE_FILES_SQL = """
WITH d AS (SELECT source_file, (epoch_us(loaded_at) - epoch_us(recorded_at)) / 3600000000.0 AS delay FROM readings)
SELECT source_file, count(*)::BIGINT AS rows, count_if(delay > 24.0)::BIGINT AS late_rows, max(delay) AS max_delay_hours
FROM d GROUP BY 1 HAVING count_if(delay > 24.0) > 0
"""

READINGS_GROUP_DRIFT_SQL = """
SELECT group_id, recorded_at::DATE AS day, count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS stddev
FROM readings WHERE group_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""

LATEST_READING_PER_KEY_SQL = """
SELECT record_key, reading_id, group_id, value, source_file, line_no, recorded_at, loaded_at FROM readings
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY recorded_at DESC NULLS LAST, loaded_at DESC NULLS LAST, reading_id DESC) = 1
"""

READINGS_UNIFORMITY_BY_GROUP_SQL = """
WITH v AS (SELECT group_id, value, least(greatest(value, 0), 1) AS f, count(*) OVER (PARTITION BY group_id) AS n,
                  count(*) OVER (PARTITION BY group_id ORDER BY value) AS upto, count(*) OVER (PARTITION BY group_id, value) AS here
           FROM readings WHERE group_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT group_id, any_value(n) AS n, max(greatest(abs(upto / n - f), abs((upto - here) / n - f))) AS distance FROM v GROUP BY 1)
SELECT group_id, n, distance, distance * sqrt(n) AS score FROM d
"""
