"""The corpus operators applied to a folder of tables: each takes ``(spark, folder)``.

``folder`` holds ``documents.parquet`` (doc_id, text, ...) and ``labels.parquet``
(doc_id, quality, ...). Each query runs its operator over the whole table and
returns one row per document (or piece), with counts and checksums in place of
long values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.exact_copies import copy_groups
from reelstats.llm.line_templates import drop_recurring_lines
from reelstats.llm.near_copies import near_copy_groups
from reelstats.llm.packing import pack_documents
from reelstats.llm.personal_data import CHECKED, personal_spans, span_list
from reelstats.llm.piece_encoding import encode_pieces
from reelstats.llm.quality_ratio import quality_verdicts
from reelstats.llm.ranked_search import ranked_search
from reelstats.llm.repeated_passages import repeated_passages
from reelstats.llm.set_join import similar_set_groups
from reelstats.llm.text import whole_text
from reelstats.llm.token_store import read_token_store, write_token_store
from reelstats.sources.tables import table_path
from reelstats.sources.workspace import new_output_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def quality_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, score and verdict of every document."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    judged = quality_verdicts(documents(spark, folder).select("doc_id", "text"), labels)
    return judged.select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed",
        "quality.kept",
        "quality.score",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it stays."""
    docs = documents(spark, folder).select("doc_id", "text", F.sha2(whole_text(F.col("text")), 256).alias("text_sha256"))
    return copy_groups(docs, carry=("text_sha256",))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the stored token files."""
    path = new_output_dir(spark, "tokens")
    write_token_store(documents(spark, folder), path)
    return read_token_store(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and the checksum of the text decoded from them."""
    return encode_pieces(documents(spark, folder)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its sequence."""
    packed = pack_documents(documents(spark, folder))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(documents(spark, folder).select("doc_id", "text"))
    checked = F.filter("personal", lambda s: s.checked)

    def number(kind: str) -> Column:
        return F.size(F.filter(checked, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in CHECKED],
        F.sha2(span_list(checked), 256).alias("base_sha256"),
        span_list(F.col("personal")).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, on shingles of four words."""
    return near_copy_groups(documents(spark, folder), width=4)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return repeated_passages(documents(spark, folder))


def line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Number of boilerplate lines in every document and a checksum of the text without them."""
    cleaned = drop_recurring_lines(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "dropped_lines", F.octet_length(whole_text(F.col("text"))).cast("bigint").alias("kept_bytes"),
        F.sha2(whole_text(F.col("text")), 256).alias("kept_sha256"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each text of the benchmark table best."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return ranked_search(documents(spark, folder), items)


def similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that every document is linked to by a similarity of 0.85 or more, found exactly."""
    return similar_set_groups(documents(spark, folder))
