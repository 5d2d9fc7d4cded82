"""Quality scores from word vectors made by random indexing and a small neural network.

Every word has a fixed random index vector with a few entries of +1 or -1. A word's vector is
the sum of the index vectors of its neighbours in all texts, so words used alike get similar
vectors, without labels. A document is described by the mean and the spread of its words'
vectors and by how much those of neighbouring words agree. A network with one hidden layer, fitted on a bounded sample of labelled documents,
turns this into a probability, which a temperature found on documents kept from the fit then
calibrates.

Words share ``WORDS`` hashed rows and sums are whole numbers, so the vectors have a fixed size
and do not depend on how the texts are split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.shingles import window_hashes

# Rows of the table of word vectors, their length, entries of an index vector, and neighbours on each side.
WORDS, SIZE, ENTRIES, REACH = 1 << 14, 64, 4, 2
# Numbers that describe a document.
INPUTS = 3 * SIZE
# Labelled documents of each class that the network is fitted on, at most.
SAMPLE = 8000
HIDDEN, STEPS, RATE, DECAY = 32, 300, 0.02, 1e-4
# One document in so many is kept from the fit and calibrates the scores.
CALIBRATION = 5
TEMPERATURES = np.geomspace(0.25, 8, 41)
# Words handled at once.
BLOCK = 1 << 18


class Network(NamedTuple):
    """Centre and scale of the inputs, both layers, and the temperature that divides the output."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float


def word_rows(text: str | None) -> np.ndarray:
    """Table row of every word of a text, case and punctuation included; none for a null text."""
    return (window_hashes((text or "").encode("utf-8", "surrogatepass"), 1) >> np.uint64(50)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of every row's index vector; the extra last row stands for a text's border and is zero."""
    rng = np.random.Generator(np.random.PCG64(11))
    places = rng.integers(0, SIZE, (WORDS + 1, ENTRIES))
    signs = rng.choice([-1.0, 1.0], (WORDS + 1, ENTRIES))
    signs[WORDS] = 0
    return places, signs


def context_sums(rows: np.ndarray, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sums of the neighbours' index vectors for every table row, over words in order."""
    sums = np.zeros((WORDS + 1) * SIZE)
    for k in range(1, REACH + 1):
        for word, near in ((rows[:-k], rows[k:]), (rows[k:], rows[:-k])):
            for j in range(ENTRIES):
                sums += np.bincount(word * SIZE + places[near, j], weights=signs[near, j], minlength=len(sums))
    return sums.reshape(-1, SIZE)[:WORDS]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of length 1 (or 0 for unused rows) learned from every text of ``docs``.

    The direction that all words share, because all stand near frequent words, is taken out.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        sums, held, size = np.zeros((WORDS, SIZE)), [], 0
        border = np.full(REACH, WORDS)
        for batch in batches:
            for text in batch.column(0):
                rows = word_rows(text.as_py())
                held += [rows, border]
                size += len(rows)
                if size >= BLOCK:
                    sums += context_sums(np.concatenate(held), places, signs)
                    held, size = [], 0
        if size:
            sums += context_sums(np.concatenate(held), places, signs)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in sums[used].T.astype(np.int64)]], names=["row", *names])

    schema = ", ".join(f"{n} long" for n in ["row", *names])
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, schema).groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((WORDS, SIZE), dtype=np.float32)
    vectors[found["row"].to_numpy(dtype=np.int64)] = found[names].to_numpy(dtype=np.float64)
    common = _unit(vectors.sum(axis=0, keepdims=True, dtype=np.float64)).astype(np.float32)
    vectors = _unit(vectors)
    return _unit(vectors - vectors @ common.T * common)


def describe(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean and standard deviation of a text's word vectors, and the mean product of neighbours; zeros without words."""
    rows = word_rows(text)
    total, squares, products = np.zeros((3, SIZE))
    for at in range(0, len(rows), BLOCK):
        found = vectors[rows[at:at + BLOCK + 1]]
        own, after = found[:BLOCK], found[1:]
        total += own.sum(axis=0, dtype=np.float64)
        squares += np.einsum("ij,ij->j", own, own)
        products += np.einsum("ij,ij->j", found[:-1], after)
    mean = total / max(len(rows), 1)
    return np.concatenate((mean, np.sqrt(np.maximum(squares / max(len(rows), 1) - mean**2, 0)), products / max(len(rows) - 1, 1)))


def logits(net: Network, x: np.ndarray) -> np.ndarray:
    """The network's output before the temperature."""
    return np.tanh((x - net.centre) / net.scale @ net.inner + net.inner_bias) @ net.outer + net.outer_bias


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, good: np.ndarray, weight: np.ndarray, seed: int = 5) -> Network:
    """Fits the network on the weighted log loss, then its temperature on rows kept from the fit.

    Without examples of both classes, every text gets the smoothed base rate.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    positive, total = float((weight * good).sum()), float(weight.sum())
    base = float(np.log((positive + 1) / (total - positive + 1)))
    kept = np.arange(len(x)) % CALIBRATION == 0
    if len(np.unique(good[~kept])) < 2:
        return Network(np.zeros(INPUTS), np.ones(INPUTS), np.zeros((INPUTS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), base, 1.0)
    own, y, share = x[~kept], good[~kept], weight[~kept] / weight[~kept].sum()
    centre, scale = own.mean(axis=0), own.std(axis=0) + 1e-3
    own = (own - centre) / scale
    values = [rng.normal(0, (INPUTS) ** -0.5, (INPUTS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.array(base)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        inner, inner_bias, outer, outer_bias = values
        hidden = np.tanh(own @ inner + inner_bias)
        error = share * (probability(hidden @ outer + outer_bias) - y)
        back = error[:, None] * outer * (1 - hidden**2)
        slopes = [own.T @ back + DECAY * inner, back.sum(axis=0), hidden.T @ error + DECAY * outer, error.sum()]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g**2
            values[i] = values[i] - RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    net = Network(centre, scale, *values[:3], float(values[3]), 1.0)
    z, sign = logits(net, x[kept]), 2 * good[kept] - 1
    loss = [(weight[kept] * np.logaddexp(0, -sign * z / t)).sum() for t in TEMPERATURES]
    return net._replace(temperature=float(TEMPERATURES[int(np.argmin(loss))]))


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, sample: int = SAMPLE) -> Network:
    """Fits the network on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    At most ``sample`` documents of each class, chosen by a hash of their id, are described
    and brought to the driver. Rows with a null id or label are ignored.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)").distinct()
    totals = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    chosen = [labels.where(F.col("quality") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    described = F.pandas_udf(lambda texts: texts.map(lambda t: describe(shared.value, t)), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select(
        F.xxhash64("doc_id").alias("order"), "quality", described("text").alias("x")).toPandas().sort_values("order", kind="stable")
    good = rows["quality"].to_numpy(dtype=np.float64)
    found = np.maximum(np.bincount(good.astype(int), minlength=2), 1)
    weight = np.array([totals.get(y, 0) / found[y] for y in (0, 1)])[good.astype(int)]
    return fit(np.array(rows["x"].tolist(), dtype=np.float64).reshape(-1, INPUTS), good, weight)


def quality(docs: DataFrame, text: Column, vectors: np.ndarray, net: Network) -> Column:
    """Probability that a text is good, for the session of ``docs``; empty and null texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, tuple(net)))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, own = shared.value[0], Network(*shared.value[1])
        for texts in batches:
            x = np.array([describe(table, t) for t in texts]).reshape(-1, INPUTS)
            yield pd.Series(probability(logits(own, x) / own.temperature), dtype="float64")

    return F.pandas_udf(scores, "double")(text)
