"""Exact deduplication by progressive refinement.

Documents are told apart by cheap keys first: byte length and the hash of a
short prefix. Only documents that may share both with another one have their
whole text hashed, and only those hashes are grouped. Texts never leave the
scan: what is shuffled is a few numbers per document.

Which documents may share a key is kept as a bit table of fixed size. Two
different keys can fall on one bit; that costs a needless hash, never a wrong
answer, because groups form on the full hash alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import whole_text
from reelstats.operators.joins import split_hot_key_join

# Code points of the text that the prefix hash covers.
PREFIX_CHARS = 256
# Bits in the table of shared keys (64 a row, so 65,536 rows at most are broadcast).
KEY_BITS = 1 << 22


def short_key(text: Column, prefix_chars: int = PREFIX_CHARS) -> Column:
    """Hash of a text's byte length and prefix."""
    return F.xxhash64(F.octet_length(text), F.substring(text, 1, prefix_chars))


def shared_key_bits(keys: DataFrame, bits: int = KEY_BITS) -> DataFrame:
    """The bits on which more than one row's ``_key`` falls: _word, _bits."""
    slot = F.pmod("_key", F.lit(bits))
    return (
        keys.groupBy(slot.alias("_slot"))
        .count()
        .where("count > 1")
        .groupBy(F.floor(F.col("_slot") / 64).alias("_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("_slot", F.lit(64)).cast("int"))).alias("_bits"))
    )


def copy_groups(docs: DataFrame, carry: tuple[str, ...] = (), bits: int = KEY_BITS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the ``carry`` columns.

    Documents with equal texts form a group; null counts as the empty text.
    The row with the largest ``doc_id`` stays. Rows that repeat both id and
    text tie: all of them are marked as kept. A null id loses to any other.
    """
    text = whole_text(F.col("text"))
    keyed = docs.select("doc_id", text.alias("_text"), short_key(text).alias("_key"), *carry)
    table = F.broadcast(shared_key_bits(keyed.select("_key"), bits))
    slot = F.pmod("_key", F.lit(bits))
    may_repeat = F.call_function(
        "getbit", F.coalesce("_bits", F.lit(0).cast("long")), F.pmod(slot, F.lit(64)).cast("int")
    )
    # A few numbers per document; stored once, so the texts are hashed once.
    records = (
        keyed.join(table, F.floor(slot / 64) == F.col("_word"), "left")
        .select("doc_id", F.when(may_repeat == 1, F.sha2("_text", 256)).alias("_hash"), *carry)
        .checkpoint()
    )
    groups = (
        records.where(F.col("_hash").isNotNull())
        .groupBy("_hash")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    grouped = split_hot_key_join(records.where(F.col("_hash").isNotNull()), groups, "_hash", "left")
    alone = records.where(F.col("_hash").isNull())
    rows = grouped.unionByName(alone, allowMissingColumns=True)
    keep_id = F.when(F.col("group_size").isNotNull(), F.col("keep_id")).otherwise(F.col("doc_id"))
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        *carry,
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text a document with a larger id repeats."""
    digest = F.sha2(whole_text(F.col("text")), 256)
    judged = copy_groups(docs.select("doc_id", "text", digest.alias("_digest")), carry=("_digest",))
    return without_rows(docs, digest, judged.where(~F.col("kept")))


def without_rows(docs: DataFrame, digest: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text are those of ``dropped`` (doc_id, _digest).

    An id alone does not tell rows apart: it may be null or stand for several texts.
    """
    rows = dropped.select(F.col("doc_id").alias("_dropped"), F.col("_digest").alias("_dropped_digest")).distinct()
    return docs.join(rows, docs["doc_id"].eqNullSafe(F.col("_dropped")) & (digest == F.col("_dropped_digest")), "left_anti")
