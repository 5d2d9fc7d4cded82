"""Running totals and previous-row values over an ordered table without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here the table is
range-partitioned on the order columns, each range is summed (one small row per range),
the range totals are turned into offsets (a tiny table), and every range then computes its
own running sums plus its offset. Every task holds one range, and only the range totals
meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.session import checkpoint_root


def running_sums(df: DataFrame, order: Sequence[str], sums: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Adds ``sums[out] = running sum of column in`` over rows ordered by ``order``.

    ``order`` must be unique per row (ties would be summed in an arbitrary order). The
    ranged rows are checkpointed once so the range each row falls in is fixed for both
    passes, also when a task is retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    totals = ranged.groupBy("_range").agg(*[F.sum(src).alias(f"_t_{out}") for out, src in sums.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per range: a single partition here holds a few hundred rows.
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}")
                                        for out in sums])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *[F.sum(src).over(within).alias(f"_w_{out}") for out, src in sums.items()])
    joined = summed.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, *[(F.col(f"_w_{out}") + F.col(f"_o_{out}")).alias(out) for out in sums])


def previous_values(df: DataFrame, order: Sequence[str], cols: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Adds ``cols[out]`` = the value of the column in the previous row by ``order`` (NULL first).

    A ``lag`` without a single-partition window: rows are range-partitioned on ``order``
    (checkpointed so each row's range is fixed), ``lag`` runs within each range, and the
    first row of a range takes the last row of the nearest non-empty range before it from a
    small table of one row per range. ``order`` must be unique per row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    key = F.struct(*order)
    lasts = ranged.groupBy("_range").agg(*[F.max_by(src, key).alias(f"_last_{out}") for out, src in cols.items()])
    # At most one row per range: a single partition here holds a few hundred rows.
    before = Window.orderBy("_range")
    prev = lasts.select("_range", *[F.lag(f"_last_{out}").over(before).alias(f"_p_{out}") for out in cols])
    within = Window.partitionBy("_range").orderBy(*order)
    lagged = ranged.select("*", F.row_number().over(within).alias("_rn"),
                           *[F.lag(src).over(within).alias(f"_l_{out}") for out, src in cols.items()])
    joined = lagged.join(F.broadcast(prev), "_range")
    return joined.select(*df.columns, *[F.when(F.col("_rn") == 1, F.col(f"_p_{out}")).otherwise(F.col(f"_l_{out}"))
                                        .alias(out) for out in cols])


def split_for_sorting(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Splits rows of keys and a value into those to sort as they are, key by key, and those to count first.

    Counting equal rows costs an exchange of its own. It pays for keys with more rows than an
    average shuffle partition, which one task should not sort, and for all keys where most rows
    are repeats, since only the counts move on. There are fewer such large keys than partitions,
    so their table stays small at any size of ``df``. Rows with a NULL key must be left out before.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.struct(*df.columns)).alias("distinct")).first()
    if found["rows"] > 3 * found["distinct"]:
        return df.where(F.lit(False)), df
    most = found["rows"] // int(spark.conf.get("spark.sql.shuffle.partitions"))
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*keys).checkpoint()
    return df.join(F.broadcast(large), list(keys), "left_anti"), df.join(F.broadcast(large), list(keys), "left_semi")


def running_sums_by_key(df: DataFrame, key: str, order: Sequence[str], sums: dict[str, str], partitions: int | None = None,
                        spread: bool = True) -> DataFrame:
    """Adds per ``key`` the running sum ``out`` and the whole sum ``out_total`` of every ``sums[out]``.

    Rows are range-partitioned on key and order, so a key with very many rows spreads over
    tasks. Keys that lie in several ranges take what their other ranges hold from a small
    table: at most two such keys meet in a range. ``order`` must be unique per key.

    Where every key fits in one partition (see ``split_for_sorting``), ``spread=False`` moves the
    rows once instead of twice; rows that are equal in ``order`` are then summed in any order.
    """
    if not spread:
        whole = Window.partitionBy(key)
        upto = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(src).over(upto).alias(out) for out, src in sums.items()],
                         *[F.sum(src).over(whole).alias(f"{out}_total") for out, src in sums.items()])
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("_range", key).agg(*[F.sum(src).alias(f"_s_{out}") for out, src in sums.items()])
    across = Window.partitionBy(key)
    before = across.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    split = parts.select(F.col("_range").alias("_r"), F.col(key).alias("_k"), F.count(F.lit(1)).over(across).alias("_n"),
                         *[F.sum(f"_s_{out}").over(before).alias(f"_o_{out}") for out in sums],
                         *[F.sum(f"_s_{out}").over(across).alias(f"_t_{out}") for out in sums]).where("_n > 1")
    here = Window.partitionBy("_range", key)
    within = here.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *[F.sum(src).over(within).alias(f"_w_{out}") for out, src in sums.items()],
                           *[F.sum(src).over(here).alias(f"_a_{out}") for out, src in sums.items()])
    joined = summed.join(F.broadcast(split), (F.col("_range") == F.col("_r")) & F.col(key).eqNullSafe(F.col("_k")), "left")
    return joined.select(*df.columns, *[(F.col(f"_w_{out}") + F.coalesce(f"_o_{out}", F.lit(0))).alias(out) for out in sums],
                         *[F.coalesce(f"_t_{out}", f"_a_{out}").alias(f"{out}_total") for out in sums])
