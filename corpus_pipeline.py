"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``; its result is stored and read
again as the next stage's documents. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.exact_copies import drop_copies
from reelstats.llm.near_copies import drop_near_copies
from reelstats.llm.packing import pack_documents
from reelstats.llm.personal_data import redact
from reelstats.llm.quality_ratio import keep_good_documents
from reelstats.sources.tables import table_path
from reelstats.sources.workspace import new_output_dir


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resemble trusted text."""
    return keep_good_documents(docs, spark.read.parquet(table_path(folder, "labels")))


def exact_copy_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return drop_copies(docs)


def near_copy_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_copies(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("exact copies", exact_copy_stage),
    ("near copies", near_copy_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of ``folder``'s documents after all stages."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
