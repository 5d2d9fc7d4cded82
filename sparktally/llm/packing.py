"""Packing tokenized documents into training sequences with harmonic classes.

A sequence holds ``CAPACITY`` tokens. Class ``k`` takes pieces of up to ``CAPACITY / k``
tokens and fills each of its sequences with exactly ``k`` of them. Documents are cut so that
nearly every piece has the full length of its class, which leaves next to no padding. A
worker fills the sequences of its own partition without looking at any other; only the
sequences that a partition leaves unfinished, less than one for each class, are packed again
across partitions.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparktally.llm.token_counts import read_tokenizer
from sparktally.session import work_dir

CAPACITY = 4096
# A document's last tokens are not cut further from this length on.
SMALLEST_CUT = 64
# Share of a sequence that may stay empty to save a cut.
SLACK = 0.004
CACHED = 700_000
LAST_SIMPLE = "\u00ff"
PRINTABLE = "".join(map(chr, range(32, 127)))
# Unfinished pieces that one task packs again, about.
REPACKED = 200_000
REPACK_BASE = 1 << 30
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"

def cuts(tokens: int) -> list[tuple[int, int]]:
    """``(class, length)`` of the pieces of a document, in order."""
    pieces = [(1, CAPACITY)] * (tokens // CAPACITY)
    rest = tokens % CAPACITY
    while rest:
        k = CAPACITY // rest
        if rest < SMALLEST_CUT or CAPACITY - k * rest <= SLACK * CAPACITY:
            return [*pieces, (k, rest)]
        pieces.append((k + 1, CAPACITY // (k + 1)))
        rest -= CAPACITY // (k + 1)
    return pieces


class Encoder(dict):
    """Token ids of the parts of texts between spaces, as little-endian unsigned 32-bit numbers.

    A part is encoded when it is first asked for, and remembered. For tokenizers that lower-case,
    drop white space and keep letters and punctuation apart; then a word of Latin-1 letters goes
    straight to the tokenizer's model, and punctuation after it has tokens of its own.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        normalizer = self.tokenizer.normalizer
        if normalizer is None or normalizer.normalize_str(PRINTABLE) != PRINTABLE.lower():
            raise ValueError("packing needs a tokenizer that lower-cases its text")
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # Strings with a token of their own, wherever they stand.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # How the model sees a letter (several characters where it works on bytes).
        self.letters = {i: "".join(part for part, _ in split(chr(i))) for i in range(ord(LAST_SIMPLE) + 1) if chr(i).isalpha()}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED:
            # Frequent parts are met, and stay, among the first.
            for late in list(islice(reversed(self), CACHED // 2)):
                del self[late]
        stem = part.rstrip(punctuation)
        added = any(a in part for a in self.added)
        if not added and stem != part and stem[-1:].isalpha() and stem[-1] <= LAST_SIMPLE:
            ids = self[stem] + self[part[len(stem):]]
        elif added or not part.isalpha() or max(part) > LAST_SIMPLE:
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()
        elif part != part.lower():
            ids = self[part.lower()]
        else:
            tokens = self.tokenizer.model.tokenize(part.translate(self.letters))
            ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_workers: dict[int, Encoder] = {}


def _fill(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encodes and cuts one partition's documents and fills its sequences."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(definition)
    if key not in _workers:
        _workers.clear()
        _workers[key] = Encoder(definition)
    encode = _workers[key].encode
    end, sequence = np.array([end_id], dtype="<u4").tobytes(), TaskContext.get().partitionId() << 32
    waiting: dict[int, list[tuple]] = defaultdict(list)
    schema = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in (f.split()[0] for f in PIECES.split(", "))])
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        done = []
        for doc, text in zip(ids, texts, strict=True):
            data = encode(text) + end
            start, total = 0, len(data) // 4
            for k, length in cuts(total):
                group = waiting[k]
                group.append((doc, start, length, total, data[4 * start:4 * (start + length)]))
                start += length
                if len(group) == k:
                    offset = 0
                    for piece in group:
                        done.append((*piece, sequence, offset))
                        offset += piece[2]
                    sequence += 1
                    group.clear()
        if done:
            yield batch_of(done)
    if left := [(*piece, None, None) for group in waiting.values() for piece in group]:
        yield batch_of(left)


def best_fit(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, always taking the longest that still fits."""
    by_length: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        by_length[int(n)].append(i)
    sizes = sorted(by_length)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    number = used = placed = 0
    while placed < len(lengths):
        at = bisect_right(sizes, CAPACITY - used) - 1
        if at < 0:
            number, used = number + 1, 0
            continue
        i = by_length[sizes[at]].pop()
        bins[i], offsets[i] = number, used
        used, placed = used + int(lengths[i]), placed + 1
        if not by_length[sizes[at]]:
            del sizes[at]
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their place in the training sequences.

    Returns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``: ``ids`` are the
    piece's token ids as little-endian unsigned 32-bit numbers, ``start`` is its first token's
    place in the document and ``offset`` its place in the sequence. Every document ends with
    ``end_id``, so an empty or null text gives one piece of one token. Documents with equal or
    null ids are packed separately. The encoded pieces are written once under the
    checkpoint folder and read from there.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = work_dir(spark, "packing")
    texts.mapInArrow(lambda batches: _fill(batches, definition.value, end_id), PIECES).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    unfinished = pieces.where("sequence_id is null")
    groups = 1 + unfinished.count() // REPACKED

    def repack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ignore_index=True)
        bins, offsets = best_fit(group["length"].to_numpy())
        group["sequence_id"], group["offset"] = (REPACK_BASE + group["part"]) * 2**32 + bins, offsets
        return group.drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("part")
    again = unfinished.select("*", part).groupBy("part").applyInPandas(repack, PIECES)
    return pieces.where("sequence_id is not null").unionByName(again)
