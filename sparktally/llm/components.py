"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.session import work_dir


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again, which ends its lineage."""
    path = work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _smallest(links: DataFrame, near: DataFrame) -> DataFrame:
    """Links every neighbour in ``links (u, v)`` of a node to the smallest node next to it, as listed in ``near``."""
    return links.join(near, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every node of ``links (a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    the smallest node next to it, then its smaller ones are. Both keep the components and
    need a number of rounds that grows with the logarithm of the graph's size. Links never
    leave the executors. Self-links, repeated links and links with a null end are allowed;
    the last are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null").distinct()
    links, before = _saved(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = _smallest(both.where("v > u"), near).where("u > v").distinct()
        near = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _smallest(large, near).where("u > v").unionByName(near.select("u", F.col("m").alias("v")))
        links = _saved(small.distinct())
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
