"""The corpus pipeline: every stage's decisions take effect on the next one's documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    copies = docs.where("doc_id < 20").withColumn("doc_id", docs["doc_id"] + 1_000_000)
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0)], docs.schema)
    left = docs.unionByName(copies).unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = left.count()
        stage(spark, left, sf0001).write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
        assert left.columns == docs.columns and 0 < left.count() <= before
    texts = [r.text for r in left.select("text").collect()]
    assert len(texts) == len(set(texts)) and not any("@mail" in t for t in texts)


def test_run_packs_every_remaining_document(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` != `max(doc_tokens)`").count() == 0
    assert packed.count() > 0


def test_empty_tables_pass_through(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
