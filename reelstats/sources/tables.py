"""Loading the rating service's tables.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
select only the columns a job needs, so the scan's ``ReadSchema`` stays narrow
and filters on them reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Column names and types of the tables the library reads.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "genre_vocab": "label string, code string",
    "tags": "user_id bigint, movie_id bigint, tag string, ts bigint",
    "links": "movie_id bigint, imdb_id bigint, tmdb_id bigint",
    "rating_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "movie_lines": "line_id bigint, file_name string, line_no bigint, line string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path that streams a whole table, be it one file or a folder of part files.

    The file source lists a plain path as a folder; a pattern matches either.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared columns, in declared order."""
    columns = [field.strip().split(" ")[0] for field in SCHEMAS[name].split(",")]
    return spark.read.parquet(table_path(folder, name)).select(*columns)


@dataclass(frozen=True)
class RatingTables:
    """The tables of one rating service snapshot, read lazily from a folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def vocab(self) -> DataFrame:
        return self.table("genre_vocab")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @property
    def links(self) -> DataFrame:
        return self.table("links")

    @property
    def rating_lines(self) -> DataFrame:
        return self.table("rating_lines")

    @property
    def movie_lines(self) -> DataFrame:
        return self.table("movie_lines")
