"""Ready-made corpus jobs: each takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet``
and returns one row per document (or piece)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import exact_dedup, language_model, near_dedup, packing, personal_data, pieces, quality, quality_model, resampling, token_counts, toxicity
from sparktally.session import read_table


def trusted_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents that annotators marked as good."""
    return read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics, likelihood-ratio score and verdict of every document."""
    return quality.quality_report(read_table(spark, base_dir, "documents"), trusted_ids(spark, base_dir))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of equal texts, with the SHA-256 of its text."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"), with_digest=True)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near-duplicates on sets of four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=4)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their place in sequences of 4,096 tokens and a checksum of their ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, base_dir, "documents"), path, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    always = F.filter("spans", lambda s: s["kind"].isin(*personal_data.ALWAYS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.ALWAYS],
                        F.sha2(written(always), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document, from a model that never sees a held-out quarter of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, base_dir, "documents"), path)


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stupid-backoff log score of every document under the corpus's runs of up to three words.

    Runs that occur once in the corpus say nothing of a document, which holds them itself; they back off.
    """
    return language_model.language_model_scores(read_table(spark, base_dir, "documents"), min_count=2)


def document_quality_scores(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, from a network that never sees a held-out fifth of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    vectors = quality_model.word_vectors(docs)
    net = quality_model.train(docs, read_table(spark, base_dir, "labels").where(~held_out), vectors)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality(docs, F.col("text"), vectors, net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn by their likeness to the benchmark's texts."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
