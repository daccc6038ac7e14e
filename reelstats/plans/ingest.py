"""Ingesting raw CSV drops and merging them into the stored tables.

Each job parses its line table once (the parse is persisted so the valid and
the rejected outputs share it), writes its tables to new folders and returns
them read back. Merges are maxima over a fixed order, so running a merge
again with the same drop gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ratings import recency_key
from reelstats.operators.joins import valid_ratings
from reelstats.sources.csv_lines import (
    parse_movie_lines,
    parse_rating_lines,
    rejected_lines,
    valid_movie_rows,
    valid_rating_rows,
)


@dataclass(frozen=True)
class IngestResult:
    """The written valid-row table and quarantine table, read back."""

    rows: DataFrame
    quarantine: DataFrame


def _ingest(parsed: DataFrame, valid: DataFrame, table_dir: str, quarantine_dir: str) -> IngestResult:
    spark = parsed.sparkSession
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid.write.mode("errorifexists").parquet(table_dir)
        rejected_lines(parsed).write.mode("errorifexists").parquet(quarantine_dir)
    finally:
        parsed.unpersist()
    return IngestResult(spark.read.parquet(table_dir), spark.read.parquet(quarantine_dir))


def ingest_rating_csv(lines: DataFrame, table_dir: str, quarantine_dir: str) -> IngestResult:
    """Parse raw rating lines; write valid rows as a rating table and rejected lines aside."""
    parsed = parse_rating_lines(lines)
    return _ingest(parsed, valid_rating_rows(parsed), table_dir, quarantine_dir)


def ingest_movie_csv(lines: DataFrame, table_dir: str, quarantine_dir: str) -> IngestResult:
    """Parse raw catalogue lines; write valid rows as a catalogue table and rejected lines aside."""
    parsed = parse_movie_lines(lines)
    return _ingest(parsed, valid_movie_rows(parsed), table_dir, quarantine_dir)


def merge_rating_rows(ratings: DataFrame, drop_rows: DataFrame) -> DataFrame:
    """One current rating per (user_id, movie_id) over the stored log and a drop.

    The current row has the greatest ts (null oldest); on equal ts a drop row
    beats a stored row, then the higher rating wins. Both tables are dealt by
    (user, movie) once; each task sorts its rows and takes a maximum per pair.
    """
    stored = valid_ratings(ratings).select("user_id", "movie_id", "rating", "ts", F.lit(False).alias("_drop"))
    drop = drop_rows.select("user_id", "movie_id", "rating", "ts", F.lit(True).alias("_drop"))
    latest = (
        stored.unionByName(drop)
        .repartition("user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(F.max(recency_key(F.col("ts"), F.col("rating"), F.col("_drop"))).alias("_l"))
    )
    return latest.select("user_id", "movie_id", F.col("_l.score").alias("rating"), F.when(F.col("_l.has_ts"), F.col("_l.ts_value")).alias("ts"))


def merge_rating_drop(ratings: DataFrame, lines: DataFrame, table_dir: str) -> DataFrame:
    """Validate a drop of rating lines and write the merged rating table."""
    drop_rows = valid_rating_rows(parse_rating_lines(lines))
    merge_rating_rows(ratings, drop_rows).write.mode("errorifexists").parquet(table_dir)
    return ratings.sparkSession.read.parquet(table_dir)


def upsert_movie_rows(movies: DataFrame, drop_rows: DataFrame) -> DataFrame:
    """One row per movie_id over the catalogue and a drop of catalogue rows.

    An id in the drop takes its row from the greatest file_name, then
    line_no (source 'drop'). Other ids keep their catalogue row; of several,
    the lowest title, then lowest genres, nulls after values (source
    'catalogue'). Values are kept verbatim.
    """
    newest = drop_rows.groupBy("movie_id").agg(
        F.max(F.struct("file_name", "line_no", "title", "genres")).alias("_d")
    )
    from_drop = newest.select("movie_id", "_d.title", "_d.genres", F.lit("drop").alias("source"))
    kept = movies.join(newest.select("movie_id"), "movie_id", "left_anti")
    first = kept.groupBy("movie_id").agg(
        F.min(
            F.struct(
                F.col("title").isNull().alias("_tn"), "title", F.col("genres").isNull().alias("_gn"), "genres"
            )
        ).alias("_c")
    )
    from_catalogue = first.select("movie_id", "_c.title", "_c.genres", F.lit("catalogue").alias("source"))
    return from_drop.unionByName(from_catalogue)


def upsert_movie_catalogue(movies: DataFrame, lines: DataFrame, table_dir: str) -> DataFrame:
    """Validate a drop of catalogue lines and write the merged catalogue, one row per movie."""
    parsed = parse_movie_lines(lines).where(F.col("reason").isNull())
    drop_rows = parsed.select("movie_id", "title", "genres", "file_name", "line_no")
    upsert_movie_rows(movies, drop_rows).write.mode("errorifexists").parquet(table_dir)
    return movies.sparkSession.read.parquet(table_dir)
