"""Quality rules: text statistics and a hashed n-gram likelihood ratio.

Two multinomials over hashed word unigrams and bigrams are estimated, one from trusted
documents and one from the whole corpus. A document's score is the mean log ratio of the
two over its n-grams, so that length does not matter, and every document is compared with
the same threshold. Counting is one partial aggregation to at most ``buckets`` rows; the
resulting weights are the only thing sent to the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.expressions import bind, words

BUCKETS = 16384
TRUSTED_SAMPLE = 20_000
# Occurrences assumed in advance in both sources, so that rare n-grams say little.
PRIOR = 5.0
THRESHOLD = -0.15
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def _grams(hashes: Column, buckets: int) -> Column:
    """Bucket numbers (from 1) of the unigrams and bigrams of hashed words."""
    pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.size(hashes)),
                       lambda a, b: F.xxhash64(a, b))
    return F.transform(F.concat(hashes, pairs), lambda h: (F.pmod(h, F.lit(buckets)) + 1).cast("int"))


def gram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, sample: int = TRUSTED_SAMPLE,
                 id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log ratio of trusted to corpus frequency for every n-gram bucket, smoothed by ``PRIOR``.

    ``trusted`` holds the ids of trusted documents in its first column; repeated and null
    ids have no effect. The trusted side is fitted on at most ``sample`` of them, chosen by a
    hash of the id, so that their ids can be sent to every executor and no text is shuffled;
    the corpus side counts every document. With no trusted document at all, every weight is
    0. Returns ``buckets`` numbers, whatever the size of the corpus.
    """
    ids = trusted.select(trusted[trusted.columns[0]].alias("id")).where("id is not null").distinct()
    marks = ids.orderBy(F.xxhash64("id"), "id").limit(sample).withColumn("good", F.lit(1))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    grams = texts.join(F.broadcast(marks), "id", "left").select(
        "good", F.explode(bind(_hashes(words(F.col("text"))), lambda h: _grams(h, buckets))).alias("bucket"))
    rows = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("good")).collect()
    good, total = sum(r["good"] for r in rows), sum(r["n"] for r in rows)
    weights = [0.0] * buckets
    for r in rows if good else []:
        weights[r["bucket"] - 1] = math.log((r["good"] + PRIOR) / (r["n"] * good / total + PRIOR))
    return weights


def _repeated_words(hashes: Column) -> Column:
    """Words lying in a ``WINDOW``-word window that occurs twice or more in the text."""
    windows = F.slice(
        F.transform(hashes, lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])),
        1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda acc, p: F.struct((acc["n"] + p + WINDOW - F.greatest(acc["end"], p)).alias("n"), (p + WINDOW).alias("end"))
        return F.aggregate(starts, zero, step)["n"]

    def repeats(ordered: Column) -> Column:
        twice = lambda x, i: F.coalesce((F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]), F.lit(False))
        return covered(F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["i"])))

    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        bind(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeats)))


def quality_verdict(text: Column, weights: list[float], threshold: float = THRESHOLD) -> Column:
    """Statistics and verdict of one text, as a struct.

    Null and empty texts have no words, a null score and are not kept. ``base_failed`` marks
    texts with too few words or too much repetition; the others are kept when their score
    reaches ``threshold`` (a score equal to it passes).
    """
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce(text, F.lit(""))

    def verdict(tokens: Column, hashes: Column) -> Column:
        n = F.size(tokens)
        grams = _grams(hashes, len(weights))
        total = F.aggregate(grams, F.lit(0.0), lambda acc, b: acc + F.element_at(table, b))
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        counts = F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            F.when(n > 0, total / (2 * n - 1)).alias("score"))

        def judged(c: Column) -> Column:
            failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
            return F.struct(*[c[k].alias(k) for k in names], failed.alias("base_failed"),
                            (~failed & F.coalesce(c["score"] >= threshold, F.lit(False))).alias("kept"))

        return bind(counts, judged)

    return bind(words(text), lambda tokens: bind(_hashes(tokens), lambda hashes: verdict(tokens, hashes)))


def quality_report(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, text statistics, score and verdict."""
    weights = gram_weights(docs, trusted, id_col=id_col, text_col=text_col)
    verdict = quality_verdict(F.col(text_col), weights, threshold)
    return docs.select(F.col(id_col).alias("doc_id"), verdict.alias("v")).select("doc_id", "v.*")


def keep_good(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    weights = gram_weights(docs, trusted, id_col=id_col, text_col=text_col)
    return docs.where(quality_verdict(F.col(text_col), weights, threshold)["kept"])
