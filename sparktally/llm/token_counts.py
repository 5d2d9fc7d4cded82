"""Token counts of texts without keeping their token ids.

A byte-level BPE never merges across the start of a word and its leading space. Texts are
therefore cut before single spaces, every distinct piece is counted once by the tokenizer,
and a text's count is the sum over its pieces. Each Python worker keeps the counts of the
pieces that it has met, in a table of bounded size, so the work follows the number of
distinct pieces and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED = 1_000_000
# Marks a piece after which the text may not be cut; larger than any number of tokens.
UNSAFE = -(1 << 60)

_workers: dict[int, tuple[Tokenizer, dict[str, int]]] = {}


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer, to be sent to the executors (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_batch(tokenizer: Tokenizer, known: dict[str, int], texts: list[str]) -> list[int]:
    """Tokens of every text; ``known`` holds the counts of pieces that follow a space."""
    split = [t.split(" ") for t in texts]
    new = list(set().union(*(parts[1:] for parts in split)).difference(known))
    if len(known) + len(new) > CACHED:
        known.clear()
        new = list(set().union(*(parts[1:] for parts in split)))
    for at in range(0, len(new), 4096):
        some = new[at:at + 4096]
        for piece, e in zip(some, tokenizer.encode_batch_fast([" " + p for p in some], add_special_tokens=False), strict=True):
            # White space joins the space that follows it, so no cut is possible there.
            known[piece] = UNSAFE if not piece or piece[-1].isspace() else len(e)
    heads = tokenizer.encode_batch_fast([parts[0] for parts in split], add_special_tokens=False)
    counts = [len(h) + sum(map(known.__getitem__, parts[1:])) if not parts[0][-1:].isspace() else -1
              for parts, h in zip(split, heads, strict=True)]
    for i, n in enumerate(counts):
        if n < 0:
            counts[i] = len(tokenizer.encode(texts[i], add_special_tokens=False))
    return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    Counts equal those of the tokenizer on the whole text, without added special tokens;
    special strings inside a text count as the tokenizer treats them. Null texts are empty
    and have no tokens.
    """
    spark: SparkSession = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(definition.value)
        if key not in _workers:
            _workers.clear()
            _workers[key] = Tokenizer.from_str(definition.value), {}
        for texts in batches:
            yield pd.Series(count_batch(*_workers[key], list(texts)), dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.pandas_udf(count, "long")(text).alias("n_tokens"))
