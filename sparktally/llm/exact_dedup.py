"""Exact de-duplication by progressive refinement.

Rows are first grouped by the length of their text, then by a hash of its first characters,
and only texts that still share a group are hashed in full, where they lie. What the counts
of one step leave over reaches the next as a bitmap of fixed size that every task gets: a
text that shares its bit by chance is hashed for nothing, and nothing else changes. Only
ids and hashes travel between executors.

Rows find their group's verdict by its full hash. Groups with more than a thousandth of all
rows, of which there are fewer than a thousand, are sent to the rows; only the others are
joined by a shuffle, so a text with very many copies never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.session import checkpoint_root

PREFIX_CHARS = 128
# Bits of a bitmap: 8 MB in all, in parts of 32,768.
BITS = 1 << 26
# A group with more than this share of all rows is sent to the rows.
LARGE_SHARE = 1000


def _bit(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITS)) + 1


def _marked(rows: DataFrame, bits: DataFrame, bit: Column, name: str) -> DataFrame:
    """``rows`` with a boolean column: whether ``bit`` is among those listed in ``bits``."""
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(parts), F.bitmap_bucket_number(bit) == F.col("_part"), "left").select(*[rows[c] for c in rows.columns], found.alias(name))


def _hashed(docs: DataFrame, id_col: str, text_col: str, with_digest: bool) -> DataFrame:
    """``id, shared, digest``: whether a row's text may have copies, and its SHA-256 if so (or for every row)."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = F.octet_length("text")
    repeated = lambda rows, bit: rows.groupBy(bit.alias("bit")).count().where("count > 1").select("bit")
    by_size = _marked(texts, repeated(texts, _bit(size)), _bit(size), "same_size")
    start = _bit(size, F.left("text", F.lit(PREFIX_CHARS)))
    by_start = _marked(by_size, repeated(by_size.where("same_size"), start), start, "same_start")
    shared = F.col("same_size") & F.col("same_start") & F.col("id").isNotNull()
    digest = F.sha2("text", 256)
    return by_start.select("id", shared.alias("shared"), (digest if with_digest else F.when(shared, digest)).alias("digest")).checkpoint()


def _verdicts(hashed: DataFrame) -> DataFrame:
    """``id, digest, keep_id, group_size`` of every row."""
    groups = hashed.where("shared").groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_SHARE > hashed.count()))
    columns = ["id", "digest", "keep_id", "group_size"]
    alone = hashed.where("not shared").select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    in_large = hashed.where("shared").join(large, "digest").select(*columns)
    in_small = hashed.where("shared").join(large, "digest", "left_anti").join(groups, "digest").select(*columns)
    return alone.unionByName(in_large).unionByName(in_small)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_digest: bool = False) -> DataFrame:
    """For every row its group of equal texts: ``doc_id, keep_id, group_size, kept``.

    Of equal texts the largest id stays. A null text counts as empty. Rows that repeat both
    id and text count in ``group_size`` and share their verdict. A row without an id cannot
    be told from others and stands alone: kept, with a null ``keep_id``. ``with_digest`` adds
    ``text_sha256``, for which every text is read in full.
    """
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.lit(True)).alias("kept")
    return _verdicts(_hashed(docs, id_col, text_col, with_digest)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", kept, *[F.col("digest").alias("text_sha256")] * with_digest)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts, all columns kept.

    The row with the largest id stays. Of rows that repeat both id and text one stays; rows
    that share an id but not a text are different documents, and so are rows without an id.
    Only rows that may have to go are moved.
    """
    hashed = _hashed(docs, id_col, text_col, with_digest=False)
    dropped = _verdicts(hashed).where("id < keep_id").select("id", "digest")
    repeated = hashed.where("shared").groupBy("id", "digest").count().where("count > 1").select("id")
    ids = dropped.select("id").unionByName(repeated).select(_bit(F.col("id")).alias("bit")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    marked = _marked(rows, ids, _bit(F.col("id")), "doubtful").withColumn("doubtful", F.col("doubtful") & F.col("id").isNotNull())
    doubtful = marked.where("doubtful").select("row", "id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    stay = doubtful.join(dropped, ["id", "digest"], "left_anti").groupBy("id", "digest").agg(F.first("row").alias("row"))
    return marked.where("not doubtful").select("row.*").unionByName(stay.select("row.*"))
