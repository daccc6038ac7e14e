"""Reading catalogue and rating CSV files.

Files are read as lines, split across tasks by file ranges, and parsed by the
same rules as raw line tables (see :mod:`reelstats.sources.csv_lines`), so a
file and a line table with the same lines give the same rows. A header line
has no integer id and is rejected like any other line without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.csv_lines import parse_movie_lines, parse_rating_lines, valid_movie_rows, valid_rating_rows


def read_line_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of text files in the form of a line table; lines carry no number of their own."""
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_movie_csv_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Valid catalogue records of ``movieId,title,genres`` CSV files: movie_id, title, genres."""
    return valid_movie_rows(parse_movie_lines(read_line_files(spark, path))).drop("line_id")


def read_rating_csv_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Valid records of ``userId,movieId,rating,timestamp`` CSV files: user_id, movie_id, rating.

    The timestamp field is read but never validated, so a bad timestamp
    does not reject its line.
    """
    return valid_rating_rows(parse_rating_lines(read_line_files(spark, path))).drop("line_id", "ts")
