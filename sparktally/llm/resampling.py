"""Importance resampling: draws the documents whose words are most like those of a target text.

Features are the words of a text and its pairs of neighbouring words, hashed with CRC-32 into
a fixed number of buckets. A bucket's gain is the log ratio of its smoothed share in the target
to that in the corpus. A document's weight is its mean gain, and adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement in proportion to
exp(weight / 1000).

Word frequencies fall off steeply, so the vocabulary has a head and a tail. Every task gets the
CRC states of the frequent words and the buckets of all pairs of the most frequent ones; other
words are hashed where they occur, and other pairs from the state of their first word on. Both
ways give the same bucket, so the totals are exact and the head only saves time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.operators.window import running_sums
from sparktally.session import checkpoint_root

BUCKETS = 10_000
# Frequent words sent to every task, and how many of them have a bucket for each of their pairs.
HEAD, PAIRED = 20_000, 1000
# Lower-cases A-Z; every other ASCII character that is no digit or letter separates words.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)
# Texts that are read at once.
ROWS = 1000
# Second words of up to this many bytes are added to a first word's state by table.
SHORT = 127


def _shifts() -> np.ndarray:
    """``[n, k, b]``: the CRC-32 state ``b << 8k`` after ``n`` zero bytes; states combine by exclusive or."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(SHORT + 1):
        steps.append((steps[-1] >> np.uint32(8)) ^ one[steps[-1] & np.uint32(255)])
    return np.stack(steps)


SHIFTS = _shifts()


class Crc(dict):
    """CRC-32 states of frequent words; any other word is hashed when asked for, and not kept."""

    __missing__ = staticmethod(crc32)


class Head(NamedTuple):
    """The vocabulary's head: states of frequent words, ranks of the most frequent, buckets of their pairs."""

    states: dict[bytes, int]
    ranks: dict[bytes, int]
    pairs: np.ndarray


class Words(NamedTuple):
    """Words of several texts in order, as numbers of ``distinct`` words; text i has those from ``ends[i]`` to ``ends[i + 1]``."""

    codes: np.ndarray
    distinct: list[bytes]
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The words of texts; null texts have none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = FOLD[np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]]
    inside = data != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < offsets[-1]] - offsets[0]
    begins[borders] = inside[borders]
    at = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data[inside])]).dictionary_encode()
    return Words(words.indices.to_numpy(), words.dictionary.to_pylist(), np.searchsorted(np.flatnonzero(begins), offsets - offsets[0]))


def feature_buckets(words: Words, head: Head, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, and of every word with its next one; -1 where a text ends."""
    codes, distinct, ends = words
    states = np.array(list(map(Crc(head.states).__getitem__, distinct)), dtype=np.uint32)
    rank = np.array([head.ranks.get(w, -1) for w in distinct], dtype=np.int32)
    pairs = np.full(len(codes), -1, dtype=np.int64)
    joined = np.ones(len(codes), dtype=bool)
    joined[ends[1:][ends[1:] > 0] - 1] = False
    first = np.flatnonzero(joined)
    a, b = codes[first], codes[first + 1]
    known = (rank[a] >= 0) & (rank[b] >= 0)
    pairs[first[known]] = head.pairs[rank[a[known]], rank[b[known]]]
    first, a, b = first[~known], a[~known], b[~known]
    spaced = np.array([crc32(b" " + w) for w in distinct], dtype=np.uint32)
    sizes = np.array([len(w) + 1 for w in distinct], dtype=np.int64)
    state, size = states[a], np.minimum(sizes[b], SHORT + 1)
    crc = spaced[b]
    for k in range(4):
        crc = crc ^ SHIFTS[size, k, (state >> np.uint32(8 * k)) & np.uint32(255)]
    for i in np.flatnonzero(sizes[b] > SHORT + 1):
        crc[i] = crc32(b" " + distinct[b[i]], int(state[i]))
    pairs[first] = crc % buckets
    return (states % np.uint32(buckets)).astype(np.int64)[codes], pairs


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def vocabulary_head(docs: DataFrame, size: int = HEAD, paired: int = PAIRED, buckets: int = BUCKETS, text_col: str = "text") -> Head:
    """States of the ``size`` most frequent words of all texts, and buckets of all pairs of the first ``paired``.

    A word that makes up at least one in ``size`` of all words does so among some texts that a
    task reads at once, so tasks report only words with this share, and none of the most
    frequent is missed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = {}
        for batch in _slices(batches):
            words = split_words(batch.column(0))
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            for i in np.flatnonzero(counts * size >= len(words.codes)):
                w = words.distinct[i]
                found[w] = found.get(w, 0) + int(counts[i])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]
    best = words[:paired]
    pairs = np.array([[crc32(b" " + w, crc32(v)) % buckets for w in best] for v in best], dtype=np.int32).reshape(len(best), len(best))
    return Head({w: crc32(w) for w in words}, {w: i for i, w in enumerate(best)}, pairs)


def _share(docs: DataFrame, *values: object) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(values)


def bucket_totals(docs: DataFrame, head: Head, buckets: int = BUCKETS, text_col: str = "text") -> list[int]:
    """Number of features of all texts in every bucket."""
    shared = _share(docs, *head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, totals = Head(*shared.value), np.zeros(buckets + 1, dtype=np.int64)
        for batch in _slices(batches):
            for found in feature_buckets(split_words(batch.column(0)), own, buckets):
                totals += np.bincount(found + 1, minlength=buckets + 1)
        used = np.flatnonzero(totals[1:])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[1:][used])], names=["bucket", "n"])

    totals = [0] * buckets
    texts = docs.select(F.col(text_col).alias("text"))
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """1000 times the log ratio of smoothed shares in target and corpus, rounded down, for every bucket."""
    size, s_all, t_all = len(corpus), float(sum(corpus)), float(sum(target))
    return [math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)))) for s, t in zip(corpus, target, strict=True)]


def document_weights(docs: DataFrame, head: Head, gains: list[int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight`` per row: the mean gain of a text's features, rounded down; 0 without features."""
    shared = _share(docs, np.array([*gains, 0], dtype=np.int64), *head)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, own = shared.value[0], Head(*shared.value[1:])
        for batch in _slices(batches):
            words = split_words(batch.column(1))
            ones, pairs = feature_buckets(words, own, len(gain) - 1)
            running = np.concatenate(([0], np.cumsum(gain[ones] + gain[pairs])))
            n = np.maximum(2 * np.diff(words.ends) - 1, 0)
            weight = np.diff(running[words.ends]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(weight)], names=["doc_id", "n_features", "weight"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel variate made from a hash of seed and key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred (rounded down)
    are drawn: those with the highest scores, equal ones by smaller id. Their ranks count from 1;
    the others have none. Null and empty texts have no features and weight 0; rows that repeat an
    id are documents of their own. ``target`` needs a ``text_col`` column and may be empty.
    """
    checkpoint_root(docs.sparkSession)
    head = vocabulary_head(docs, buckets=buckets, text_col=text_col)
    gains = bucket_gains(bucket_totals(docs, head, buckets, text_col), bucket_totals(target, head, buckets, text_col))
    weights = document_weights(docs, head, gains, id_col, text_col)
    # A text of n words has 2n - 1 features.
    scored = weights.select("*", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
                            (F.col("n_features") >= max(2 * min_words - 1, 0)).cast("long").alias("able")).checkpoint()
    drawn = scored.where("able = 1").count() * percent // 100
    placed = running_sums(scored.withColumn("order", -F.col("score")), ["order", "doc_id"], {"place": "able"})
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when((F.col("able") == 1) & (F.col("place") <= drawn), F.col("place")).alias("rank"))
