"""Prepares the documents of a corpus for training: filter, de-duplicate, mask, pack.

``run(spark, base_dir)`` reads ``<base_dir>/documents.parquet`` and returns the packed
pieces. Each stage takes what the one before it left, writes its result as Parquet under the
shared checkpoint folder and can be called alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import exact_dedup, near_dedup, packing, personal_data, quality
from sparktally.llm.jobs import trusted_ids
from sparktally.session import read_table, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Removes documents that fail the quality rules (also null and empty texts)."""
    return quality.keep_good(docs, trusted_ids(spark, base_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind and updates the text length."""
    clean = docs.withColumn("text", personal_data.masked(F.col("text")))
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encodes the documents and packs them into sequences of 4,096 tokens, ids included."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed pieces."""
    docs, folder = read_table(spark, base_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
