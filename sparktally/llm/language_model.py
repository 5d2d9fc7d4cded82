"""Stupid-backoff scores of documents from the corpus's own n-gram counts.

A word's score given the words before it is ``c(before, word) / c(before)`` when that n-gram
occurs in the corpus. Otherwise it is ``BACKOFF`` times the score given one word less, down to
``c(word) / words``. Where a text has fewer words before, the longer n-grams count as not found.
Every n-gram of a scored document occurs in the corpus, in that document itself. A caller that
wants none to vouch for itself can ask for more than one occurrence.

1. Documents are dealt into blocks of about ``BLOCK_BYTES`` by a hash of id and text.
2. Every block lists its distinct n-grams with their counts, cut by ranges of their hash.
3. All blocks' lists for one range meet in a task and are summed: this is the count table of
   the corpus, partitioned by hash. An n-gram comes at most once from each block, so a
   frequent one is no heavier than others.
4. The sums go back to the blocks that asked for them, are joined to the block's n-grams and
   added up for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.shingles import window_hashes

BACKOFF = 0.4
# Text of one block; its n-grams and their counts take about ten times as much memory.
BLOCK_BYTES = 16 << 20
# Sorted with their places, n-grams take five times their memory, so this is done for one slice of them at a time.
SLICES = 16
# Stands for every word of the corpus in the count table; sorts before all hashes.
ALL_WORDS = np.zeros(1, dtype=np.uint64)


def _ngrams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, then of all pairs and so on up to ``order`` words, in text order, and the words of each text."""
    found, sizes = [[ALL_WORDS[:0]] for _ in range(order)], []
    for text in texts:
        data = (text.as_py() or "").lower().encode("utf-8", "surrogatepass")
        found[0].append(window_hashes(data, 1))
        sizes.append(len(found[0][-1]))
        for n in range(2, min(order, sizes[-1]) + 1):
            found[n - 1].append(window_hashes(data, n))
    return np.concatenate([h for hashes in found for h in hashes]), np.array(sizes, dtype=np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, with bytes of the same place together: the high ones are mostly equal."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(column: pa.ChunkedArray, dtype: type) -> Iterator[np.ndarray]:
    """The numbers of one row after another."""
    for row in column:
        read = np.frombuffer(pa.input_stream(row.as_buffer(), compression="zstd").read(), np.uint8)
        yield np.ascontiguousarray(read.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _slices(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the lowest n-grams, then of the next higher ones and so on; equal ones come together."""
    if len(ngrams):
        low, high = int(ngrams.min()), int(ngrams.max())
        for below, top in pairwise([low - 1, *(low + (high - low) * i // SLICES for i in range(1, SLICES + 1))]):
            yield np.flatnonzero((ngrams > below) & (ngrams <= top))


def _tally(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and how often each occurs."""
    lasts = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], len(ordered) > 0))
    return ordered[lasts], np.diff(lasts, prepend=-1)


def _list_ngrams(ranges: int, order: int):
    """Lists a block's distinct n-grams with their counts, one row for each range of hashes."""
    starts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)

    def count(group: pa.Table) -> pa.Table:
        ngrams, sizes = _ngrams(group["text"], order)
        ngrams.sort()
        filled = []
        for part, ordered in enumerate(np.split(ngrams, np.searchsorted(ngrams, starts))):
            distinct, counts = _tally(ordered)
            if part == 0:
                distinct, counts = np.concatenate([ALL_WORDS, distinct]), np.concatenate([[sizes.sum()], counts])
            if len(distinct):
                filled.append((part, _pack(np.diff(distinct, prepend=ALL_WORDS)), _pack(counts.astype(np.uint32))))
        return pa.table({
            "part": pa.array([part for part, _, _ in filled], pa.int64()),
            "block": pa.array([group["block"][0].as_py()] * len(filled), pa.int64()),
            "ngrams": pa.array([n for _, n, _ in filled], pa.binary()),
            "counts": pa.array([c for _, _, c in filled], pa.binary())})

    return count


def _sum_counts(group: pa.Table) -> pa.Table:
    """Replaces every block's own counts by those of the whole corpus (32-bit floats, exact up to 16 million)."""
    ngrams = np.concatenate([np.cumsum(gaps, dtype=np.uint64) for gaps in _unpack(group["ngrams"], np.uint64)])
    of_block = list(_unpack(group["counts"], np.uint32))
    ends, counts = np.cumsum([len(c) for c in of_block]), np.concatenate(of_block)
    totals = np.empty(len(ngrams), dtype=np.float32)
    for at in _slices(ngrams):
        _, place = np.unique(ngrams[at], return_inverse=True)
        totals[at] = np.bincount(place, weights=counts[at])[place]
    of_block = np.split(totals, ends[:-1])
    return pa.table({"part": group["part"], "block": group["block"], "totals": pa.array([_pack(t) for t in of_block], pa.binary())})


def _look_up(ngrams: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Every n-gram's own total; ``totals`` has one for each distinct n-gram, in ascending order."""
    found, done = np.empty(len(ngrams), dtype=totals.dtype), 0
    for at in _slices(ngrams):
        distinct, place = np.unique(ngrams[at], return_inverse=True)
        found[at] = totals[done:][place]
        done += len(distinct)
    return found


def _score(order: int, min_count: int):
    """Scores the documents of a block with the corpus counts of its n-grams."""

    def score(docs: pa.Table, sums: pa.Table) -> pa.Table:
        ngrams, sizes = _ngrams(docs["text"], order)
        totals = np.concatenate(list(_unpack(sums.sort_by("part")["totals"], np.float32)))
        words, counts = float(totals[0]), _look_up(ngrams, totals[1:])
        del ngrams, totals
        before = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        shorter, counts = np.split(counts, [len(before)])
        shorter = shorter.astype(np.float64)
        scores = np.log(shorter) - np.log(max(words, 1.0)) + (order - 1) * np.log(BACKOFF)
        for n in range(2, order + 1):
            # Counts of the n-grams that end at each word.
            ends, longer = np.flatnonzero(before >= n - 1), np.zeros(len(before))
            longer[ends], counts = np.split(counts, [len(ends)])
            known = np.flatnonzero(longer >= min_count)
            scores[known] = np.log(longer[known]) - np.log(shorter[known - 1]) + (order - n) * np.log(BACKOFF)
            shorter = longer
        of_text = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=scores, minlength=len(sizes))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(sizes), "log_score": pa.array(of_text, pa.float64())})

    return score


def language_model_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
                          order: int = 3, min_count: int = 1) -> DataFrame:
    """``doc_id, n_words, log_score`` for every row of ``docs``: the sum of its words' log scores.

    ``order`` is the number of words in the longest n-grams; n-grams of two or more words count as
    found from ``min_count`` occurrences in the corpus on (the default leaves none out). Words are the runs between ASCII
    white space, compared in lower case. A document's first word has no word before it and is
    scored by its own frequency. Null and empty texts have no
    words and a score of 0. Rows that repeat an id, or have none, are scored separately.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    lists = dealt.groupBy("block").applyInArrow(_list_ngrams(blocks, order), "part long, block long, ngrams binary, counts binary")
    sums = lists.groupBy("part").applyInArrow(_sum_counts, "part long, block long, totals binary")
    return dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(_score(order, max(min_count, 1)), "doc_id long, n_words long, log_score double")
