"""Prefix trie of conversations: which openings are shared, by how many, and what that would save.

A node stands for a sequence of turns with which at least one conversation begins. Sequences are
known by 128-bit digests that grow by one turn at a time, so no text is compared or moved. The
totals of subtrees are added up in shards of conversations:

1. The smallest conversation of a node brings the node's own figures into its shard, so that
   every node counts once, however many shards know it.
2. A shard gives each distinct digest a slot of a minimal perfect hash table, checked against the
   digest stored there, and scatters the figures into flat arrays.
3. From the deepest turns up, every slot adds its figures to its parent's slot.
4. The shards' results for a node are added.

Shards hold whole blocks of conversations of a bounded number of turns, whatever they begin with,
so neither a common opening nor a very long conversation ends up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.expressions import words
from sparktally.llm.shingles import mix
from sparktally.session import checkpoint_root

# Turns of a conversation that are handled together, and turns in a shard, about.
BLOCK, SHARD = 4096, 500_000
DIGEST = ["a", "b"]


class Slots:
    """A minimal perfect hash table of distinct digests: n digests get the slots 0 to n - 1.

    Digests that are alone at their place get a slot; the others try again with another hash.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels, order, left = [], [], np.arange(len(a))
        while len(left):
            at = self._places(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left))[at] == 1
            slots = np.full(2 * len(left), -1)
            slots[at[alone]] = np.arange(np.count_nonzero(alone)) + sum(map(len, order))
            self.levels.append(slots)
            order.append(left[alone])
            left = left[~alone]
        chosen = np.concatenate([np.empty(0, dtype=np.int64), *order])
        self.a, self.b = a[chosen], b[chosen]

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a ^ mix(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of every digest, -1 for those that are not in the table."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            found[left] = slots[self._places(a[left], b[left], level, len(slots))]
            left = left[found[left] < 0]
        known = np.flatnonzero(found >= 0)
        wrong = (self.a[found[known]] != a[known]) | (self.b[found[known]] != b[known])
        found[known[wrong]] = -1
        return found


def subtree_sums(a: np.ndarray, b: np.ndarray, parent_a: np.ndarray, parent_b: np.ndarray, depth: np.ndarray,
                 figures: np.ndarray, block: int) -> tuple[Slots, np.ndarray]:
    """Figures (one column each) of every distinct digest with all below it in its block, by slot.

    Rows may repeat digests. What lies in a later block of ``block`` turns has to be brought in by rows.
    """
    order = np.lexsort((b, a))
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[order[1:]] != a[order[:-1]]) | (b[order[1:]] != b[order[:-1]])
    table = Slots(a[order[new]], b[order[new]])
    slots = table.find(a, b)
    sums = np.zeros((len(table.a), figures.shape[1]), dtype=np.int64)
    np.add.at(sums, slots, figures)
    parent, level = np.full(len(sums), -1), np.zeros(len(sums), dtype=np.int64)
    level[slots], parent[slots] = depth, table.find(parent_a, parent_b)
    parent[(level == 0) | (level > 1) & (level % block == 1 % block)] = -1
    by_depth = np.argsort(-level, kind="stable")
    for same in np.split(by_depth, np.flatnonzero(np.diff(level[by_depth])) + 1):
        same = same[parent[same] >= 0]
        np.add.at(sums, parent[same], sums[same])
    return table, sums


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, turn_key, n_words``: turns counted from 1 in every conversation.

    Turns with equal numbers come in a fixed order. A long conversation reaches over several ranges.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("turn_key"),
        F.size(words(text)).cast("long").alias("n_words"))
    ranged = rows.repartitionByRange("conv_id", "turn", "turn_key").withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only a conversation that reaches over the border of a range has such a row: there are fewer of them than ranges.
    before = ranged.groupBy("conv_id", "part").count().select("conv_id", "part", F.sum("count").over(earlier).alias("before")).where("before > 0")
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "turn_key"))
    return ranged.join(F.broadcast(before), ["conv_id", "part"], "left").select(
        "conv_id", (place + F.coalesce("before", F.lit(0))).alias("depth"), "turn_key", "n_words")


def prefix_digests(numbered: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Adds the digest ``a, b`` of all turns up to each one, that of its parent, and the turn's ``block``.

    A digest is the exclusive or of hashes of every turn with its place.
    """
    terms = numbered.withColumns({"block": F.expr(f"(depth - 1) div {block}"), "ta": F.xxhash64(F.lit(seed), "turn_key", "depth"),
                                  "tb": F.xxhash64("depth", "turn_key", F.lit(seed + 1))})
    per_block = terms.groupBy("conv_id", "block").agg(F.bit_xor("ta").alias("xa"), F.bit_xor("tb").alias("xb"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("conv_id", "block", F.bit_xor("xa").over(earlier).alias("xa"), F.bit_xor("xb").over(earlier).alias("xb")).where("block > 0")
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    inside = terms.withColumns({"a": F.bit_xor("ta").over(upto), "b": F.bit_xor("tb").over(upto)})
    whole = lambda x, y: F.col(x).bitwiseXOR(F.coalesce(y, F.lit(0)))
    digests = inside.join(before, ["conv_id", "block"], "left").withColumns({"a": whole("a", "xa"), "b": whole("b", "xb")})
    return digests.select("conv_id", "block", "depth", "turn_key", "n_words", "a", "b",
                          F.col("a").bitwiseXOR(F.col("ta")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("tb")).alias("parent_b"))


def _carried(prefixes: DataFrame, own: DataFrame, block: int) -> DataFrame:
    """Figures of a long conversation's later blocks, at the last turn of each block before them."""
    later = own.where("block > 0").groupBy("conv_id", "block").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    ends = prefixes.where(f"depth > 0 and depth % {block} = 0")
    nothing = ends.select("conv_id", "block", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved"))
    each = later.unionByName(nothing).groupBy("conv_id", "block").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    after = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    sums = each.select("conv_id", "block", *[F.sum(c).over(after).alias(c) for c in ("n_leaves", "saved")]).where("n_leaves is not null")
    return ends.drop("n_leaves", "saved").join(sums, ["conv_id", "block"])


def _shard_sums(prefixes: DataFrame, own: DataFrame, shards: int, block: int) -> DataFrame:
    """``a, b, n_leaves, saved`` of the subtrees, one row for each node and shard that knows it."""
    columns = [*DIGEST, "parent_a", "parent_b", "depth", "n_leaves", "saved"]
    shard = F.pmod(F.xxhash64("conv_id", "block"), F.lit(shards)).alias("shard")
    rows = prefixes.unionByName(own).unionByName(_carried(prefixes, own, block)).select(shard, *columns)

    def add_up(table: pa.Table) -> pa.Table:
        a, b, parent_a, parent_b, depth, leaves, saved = (table.column(c).to_numpy() for c in columns)
        found, sums = subtree_sums(*(x.view(np.uint64) for x in (a, b, parent_a, parent_b)), depth, np.column_stack((leaves, saved)), block)
        return pa.table({"a": found.a.view(np.int64), "b": found.b.view(np.int64), "n_leaves": sums[:, 0], "saved": sums[:, 1]})

    return rows.groupBy("shard").applyInArrow(add_up, "a long, b long, n_leaves long, saved long")


def id_digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` of ``conv_id, a, b``: SHA-256 of each digest's ids, ascending, with commas between.

    Ids are first joined within ranges, so that the task which reads them all reads few rows, one at a time.
    """
    parts = ends.repartitionByRange("a", "b", "conv_id").withColumn("part", F.spark_partition_id()).groupBy("a", "b", "part").agg(
        F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if key == (a, b):
                    state.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*key, state.hexdigest())] if key else [])

    ordered = parts.repartition("a", "b").sortWithinPartitions("a", "b", "first").select("a", "b", "ids")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """One row per node of the trie of ``turns (conv_id, turn, role, text)``.

    - ``conv_id, depth``: smallest conversation that begins with the node's turns, and their number;
    - ``parent_conv_id``: that of the node without the last turn, null for the root;
    - ``n_convs, n_children, n_leaves``: conversations, next nodes, and childless nodes at or below it;
    - ``saved_tokens``: words that need not be read again where openings are kept, at or below it;
    - ``ends_sha256``: digest of the conversations that end here.

    Null roles and texts are empty, null turn numbers come first, and rows without a ``conv_id`` are
    left out. ``conversations (conv_id)`` adds conversations without turns. No conversation gives no row.
    ``block`` turns of a conversation are handled together, and about ``shard`` turns in one task.
    """
    checkpoint_root(turns.sparkSession)
    numbered = numbered_turns(turns).checkpoint()
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", zero.alias("block"), zero.cast("int").alias("depth"), F.lit("").alias("turn_key"),
                                  *[zero.alias(c) for c in ("n_words", *DIGEST, "parent_a", "parent_b")])
    clash, seed = True, 0
    while clash:
        prefixes = prefix_digests(numbered, seed, block).unionByName(roots).checkpoint()
        ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*DIGEST), "depth").alias("d")).select("conv_id", "d.*")
        same = F.struct("depth", "parent_a", "parent_b", "turn_key")
        last = ends.groupBy(*DIGEST).agg(F.count(F.lit(1)).alias("n_ends"))
        nodes = prefixes.groupBy(*DIGEST).agg(
            F.count(F.lit(1)).alias("n_convs"), F.min(F.struct("conv_id", "block")).alias("first"), F.max("n_words").alias("n_words"),
            F.min(same).alias("one"), F.max(same).alias("other")).join(last, DIGEST, "left").checkpoint()
        # Different sequences with one digest differ in their last turn or in their parents.
        clash, seed = not nodes.where("one != other").isEmpty(), seed + 2
    nodes = nodes.select(*DIGEST, "first.*", "one.depth", "one.parent_a", "one.parent_b", "n_convs",
                         (F.coalesce("n_ends", zero) == F.col("n_convs")).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved"))
    known = prefixes.drop("turn_key", "n_words").withColumns({"n_leaves": zero, "saved": zero})
    shards = -(-known.count() // shard)
    sums = _shard_sums(known, nodes.drop("n_convs"), max(shards, 1), block).groupBy(*DIGEST).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), F.lit(True).alias("inner"))
    # Both sides come straight from written tables, so that Spark can split the many children of a common opening.
    placed = nodes.drop("n_leaves", "saved", "block").join(parents, ["parent_a", "parent_b"])
    return placed.join(sums, DIGEST).join(children, DIGEST, "left").join(id_digests(ends), DIGEST, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
