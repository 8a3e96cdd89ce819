"""Exact duplicates of whole texts, shuffling only rows that a Bloom filter marks as repeated.

The first pass sets two bits per text and keeps the bits that were set more than once. The
second pass tests every text against them: a text with either bit unset has no copy and passes
straight through; only the others are grouped. A false alarm costs a little shuffling and
changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import cut, join_keys, keep_rows

BLOCK_BITS = 32_768  # of one bitmap of Spark's bitmap functions
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()).cast("binary"), 256)


def _bit(number: int) -> Column:
    return F.shiftright("mark", 15 * number).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("long")


def _is_set(position: Column) -> Column:
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.pmod(F.floor(byte / F.pow(F.lit(2.0), position % 8)), F.lit(2)) == 1


def repeated_bits(hashes: DataFrame, blocks: int) -> DataFrame:
    """Bitmaps (``block``, ``bits``) of the filter positions that ``mark`` values hit twice or more."""
    hits = hashes.select(F.pmod("mark", F.lit(blocks)).alias("block"), F.explode(F.array(_bit(1), _bit(2))).alias("bit"))
    return (
        hits.groupBy("block", "bit").agg(F.count("*").alias("n")).where("n > 1")
        .groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits_per_row: int = 16, most_blocks: int = 4096) -> DataFrame:
    """For each row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical with A-Z in lower case; null equals the empty text. Of equal
    texts the row with the largest id stays; a null id is smaller than any other, and rows that
    share an id and a text stay or go together. An empty table gives an empty result. The filter
    has ``bits_per_row`` bits a row up to ``most_blocks`` blocks of 4 KB, the bound of what is
    broadcast; more rows than it can tell apart are grouped like copies.
    """
    digests = cut(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("text_sha256")))
    marked = digests.withColumn("mark", F.xxhash64("text_sha256"))
    blocks = max(1, min(most_blocks, -(-digests.count() * bits_per_row // BLOCK_BITS)))
    tested = marked.withColumn("block", F.pmod("mark", F.lit(blocks))).join(F.broadcast(repeated_bits(marked, blocks)), "block", "left")
    tested = tested.select("id", "text_sha256", F.coalesce(_is_set(_bit(1)) & _is_set(_bit(2)), F.lit(False)).alias("maybe"))
    single = tested.where("not maybe").select("id", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = tested.where("maybe").drop("maybe")
    groups = maybe.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = join_keys(maybe, groups, "text_sha256").select(*single.columns)
    return single.union(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, with all its columns: the one with the largest id, be it repeated or null."""
    def row(digest: Column) -> Column:
        return F.concat_ws(":", F.col(id_col).cast("string"), digest)

    copies = exact_copies(docs, id_col, text_col).where("group_size > 1")
    return keep_rows(docs, row(text_digest(F.col(text_col))), copies.select(row(F.col("text_sha256")).alias("_row"), "kept"))
