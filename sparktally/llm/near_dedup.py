"""Near-duplicate documents by b-bit MinHash.

1. One pass over the texts sketches every document: a digest of its shingle set, 32 band
   keys over 160 minima, and a packed signature of the minima's low bits.
2. Documents with equal sets become one class, so exact copies cost nothing further.
3. Classes that share a band key are candidates. Each is linked to the smallest one with
   its key; connected components of these links are families. No pairs are listed.
4. A family's texts meet in one task, or in several when the family is large: it is then
   cut into blocks, and every two blocks meet once. Signatures are compared by counting
   bits, pairs that could reach the threshold are confirmed on full sets, and only links that
   join parts not yet connected are returned.
5. Connected components of the confirmed links are the groups of near-duplicates.

Two documents at the threshold share no band key with a probability of 3 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm import shingles
from sparktally.llm.components import connected_components
from sparktally.session import work_dir

MINIMA, BANDS = 160, 32
ORDERS = shingles.permutations(MINIMA)
# Estimates scatter by 0.033 around a similarity of 0.8; this is over four times as far below.
MARGIN = 0.15
# What one block of a large family holds at most, about.
BLOCK_DOCS, BLOCK_SHINGLES = 4096, 4_000_000

SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"


def _set_key(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def _sketches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles.shingle_set(t.as_py(), size) for t in batch.column(1))
            counts, keys, bands, signatures = [], [], [], []
            for s in sets:
                low = shingles.minima(s, ORDERS) if len(s) else None
                counts.append(len(s))
                keys.append(_set_key(s) if len(s) else None)
                bands.append(shingles.band_keys(low, BANDS).view(np.int64) if len(s) else None)
                signatures.append(shingles.pack_low_bits(low).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return sketch


def confirmed_links(ids: list[int], sets: list[np.ndarray], signatures: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that are enough to connect all that belong together.

    With two different values in ``side``, only pairs across the two sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets, signatures, side = [ids[i] for i in order], [sets[i] for i in order], signatures[order], side[order]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(flat) + 1, dtype=bool)
    root, links, both = np.arange(len(ids)), [], side.min() != side.max()
    for x in range(1, len(ids)):
        first = int(np.searchsorted(sizes, -(-percent * sizes[x] // 100)))
        possible = root[first:x] != root[x]
        if both:
            possible &= side[first:x] != side[x]
        near = first + np.flatnonzero(possible)
        if len(near):
            near = near[shingles.estimated_similarity(signatures[x], signatures[near]) >= percent / 100 - MARGIN]
        if not len(near):
            continue
        own = flat[ends[x] - sizes[x]:ends[x]]
        marked[own] = True
        hits = marked[np.concatenate([flat[ends[y] - sizes[y]:ends[y]] for y in near])]
        common = np.add.reduceat(hits, np.concatenate(([0], np.cumsum(sizes[near])[:-1])), dtype=np.int64)
        marked[own] = False
        for y in near[100 * common >= percent * (sizes[near] + sizes[x] - common)]:
            if root[y] != root[x]:
                links.append((ids[x], ids[y]))
                root[root == root[y]] = root[x]
    return links


def _compare(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        rows = {}
        for r in group.select(["id", "text", "set_key", "signature", "block"]).to_pylist():
            s = shingles.shingle_set(r["text"], size)
            if r["id"] not in rows and _set_key(s) == r["set_key"]:
                rows[r["id"]] = s, r["signature"], r["block"]
        links = []
        if len(rows) > 1:
            sets, signatures, side = zip(*rows.values(), strict=True)
            packed = np.frombuffer(b"".join(signatures), dtype=np.uint64).reshape(len(rows), -1)
            links = confirmed_links(list(rows), list(sets), packed, np.array(side), percent)
        return pa.table({c: pa.array([x[i] for x in links], pa.int64()) for i, c in enumerate("ab")})

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` in a hundred; ``component_id`` is the smallest id reachable over links, and the
    document with that id is kept. Null and empty texts are linked with nothing. Rows without
    an id are kept, with a null component. Rows that repeat an id and a text share their verdict.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    path = work_dir(spark, "near-duplicates")
    texts.mapInArrow(_sketches(shingle_words), SKETCH).write.parquet(f"{path}/sketches")
    sketches = spark.read.schema(SKETCH).parquet(f"{path}/sketches")

    usable = sketches.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "signature")])
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    keys = classes.select("id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "hub")
    families = connected_components(keys.join(hubs, "key").where("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b")))

    members = families.withColumnRenamed("component_id", "family").join(classes.drop("bands"), "id")
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(blocks, "family").select(
        "id", "family", "set_key", "signature", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meetings = texts.withColumnRenamed("doc_id", "id").join(members, "id").select("*", other.alias("other")).select(
        "id", "text", "set_key", "signature", "block", "family",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    links = meetings.groupBy("family", "i", "j").applyInArrow(_compare(shingle_words, percent), "a long, b long")

    found = connected_components(links)
    labels = classes.select("set_key", "id").join(found, "id", "left").select(
        "set_key", F.coalesce("component_id", "id").alias("component_id"))
    own = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    component = F.coalesce("component_id", "doc_id")
    return own.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of every group of near-duplicates, all columns kept."""
    verdicts = near_duplicates(docs, shingle_words, percent, id_col, text_col)
    dropped = verdicts.groupBy(F.col("doc_id").alias("id")).agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(dropped, docs[id_col] == dropped["id"], "left_anti")
