"""Toxicity scores from a factorization machine over hashed terms.

The model sums a weight for every term of a text and a learned interaction for every pair of
terms, so that words which are harmless alone can count together. It is fitted on a bounded
sample of labelled documents and then applied to every text, whole, inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.shingles import window_hashes

TERM_BITS = 20
# Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 4000
# Pairs with a term found in few labelled documents count less: one found in as many as this counts half.
HALF_KNOWN = 20
# Documents assumed in advance to hold a term in both classes, so that rare terms say little alone.
PRIOR = 10
# Interactions of a text with more distinct terms than this are scaled down to those of so many.
TERMS = 32
FACTORS, STEPS, RATE, DECAY = 4, 60, 0.1, 1e-5
# ASCII punctuation separates terms.
SEPARATORS = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))


class Model(NamedTuple):
    """Bias, and the weight and factors of every hashed term, already scaled by what the sample says of it."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


def hashed_terms(text: str | None) -> np.ndarray:
    """Term numbers of a text's words, repeats included."""
    data = (text or "").encode("utf-8", "surrogatepass").lower().translate(SEPARATORS)
    return (window_hashes(data, 1) >> np.uint64(64 - TERM_BITS)).astype(np.int32)


def score(model: Model, text: str | None) -> float:
    """Probability that a text is toxic; a text without known terms gets the base rate."""
    terms = np.unique(hashed_terms(text))
    v = model.factors[terms].astype(np.float64) * (TERMS / max(len(terms), TERMS)) ** 0.5
    z = model.bias + model.weights[terms].sum(dtype=np.float64) + 0.5 * (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(texts_terms: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, seed: int = 7) -> Model:
    """Fits the machine on all terms by gradient descent on the weighted log loss.

    A term's weight is scaled by how much the term leans to one class, so that chance says
    little. Its interactions are not: two terms that are equally common in both classes can
    still tell them apart together. ``weight`` makes up for classes that were sampled at
    different rates. Without examples of both classes every text gets the smoothed base rate.
    """
    positive, total = float((weight * toxic).sum()), float(weight.sum())
    bias = float(np.log((positive + 1) / (total - positive + 1)))
    weights, factors = np.zeros(1 << TERM_BITS, dtype=np.float32), np.zeros((1 << TERM_BITS, FACTORS), dtype=np.float32)
    if len(np.unique(toxic)) < 2:
        return Model(bias, weights, factors)
    distinct = [np.unique(t) for t in texts_terms]
    # Column 0 is no term; it keeps texts without terms from being empty rows.
    used, column = np.unique(np.concatenate([np.array([-1]), *[np.append(t, -1) for t in distinct]]), return_inverse=True)
    column = column[1:]
    sizes = np.array([len(t) + 1 for t in distinct])
    starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(distinct)), sizes)
    by_term = lambda v: np.bincount(column, weights=v, minlength=len(used))
    by_text = lambda v: np.add.reduceat(v, starts)
    n, found, in_toxic = np.bincount(toxic.astype(int)), by_term(None), by_term(toxic[row])
    prior = PRIOR / n.min()
    leaning = np.abs(np.log((in_toxic / n[1] + prior) / ((found - in_toxic) / n[0] + prior)))
    known = found / (found + HALF_KNOWN)
    leaning[0] = known[0] = 0
    alone = leaning[column].astype(np.float32)
    paired = (known[column] * np.sqrt(TERMS / np.maximum(sizes - 1, TERMS))[row]).astype(np.float32)
    rng = np.random.Generator(np.random.PCG64(seed))
    values = [np.array([bias]), np.zeros(len(used)), rng.normal(0, 0.05, (FACTORS, len(used)))]
    first, second = [np.zeros_like(v) for v in values], [0.0, np.zeros(len(used)), 0.0]
    share = weight / total
    for step in range(1, STEPS + 1):
        b, w, v = values
        parts = [f.astype(np.float32)[column] * paired for f in v]
        sums = [by_text(p) for p in parts]
        z = b + by_text(w.astype(np.float32)[column] * alone) + 0.5 * sum(s**2 - by_text(p**2) for s, p in zip(sums, parts, strict=True))
        error = (share * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic))[row]
        slopes = [np.array([error.sum()]), by_term(error * alone) + DECAY * w,
                  np.stack([by_term(error * paired * (s[row] - p)) for s, p in zip(sums, parts, strict=True)]) + DECAY * v]
        for i, g in enumerate(slopes):
            # Factors share one step size: interactions of frequent terms are learned first.
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * (g**2 if i == 1 else (g**2).max())
            values[i] = values[i] - RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    weights[used[1:]], factors[used[1:]] = (values[1] * leaning)[1:], (values[2] * known).T[1:]
    return Model(float(values[0][0]), weights, factors)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fits a model on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``sample`` documents of each class, chosen by a hash of their id, are brought to
    the driver as hashed terms. Rows with a null id or label are ignored.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    terms = F.pandas_udf(lambda texts: texts.map(lambda t: np.unique(hashed_terms(t))), "array<int>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select(
        "toxic", terms("text").alias("terms")).toPandas()
    toxic = rows["toxic"].to_numpy(dtype=np.float32)
    found = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    weight = np.array([totals.get(y, 0) / found[y] for y in (0, 1)])[toxic.astype(int)]
    return fit([np.asarray(t, dtype=np.int32) for t in rows["terms"]], toxic, weight)


def toxicity(docs: DataFrame, text: Column, model: Model) -> Column:
    """Score of a text column between 0 and 1, for the session of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Model(*shared.value)
        for texts in batches:
            yield pd.Series([score(own, t) for t in texts], dtype="float64")

    return F.pandas_udf(scores, "double")(text)
