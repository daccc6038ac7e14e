"""Films that the catalogue lists under several ids.

Two ids are the same film if they share a dated title or an external id, and so
are all ids that such keys connect. Each id is linked to the lowest id of each
of its keys, so a key that very many ids share costs one link for each of them
and not one for every two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import release_year, trim_ws
from reelstats.operators.graph import connected_components
from reelstats.operators.joins import split_hot_key_join, valid_ratings
from reelstats.sources.workspace import stored


def film_keys(movies: DataFrame, links: DataFrame) -> DataFrame:
    """What identifies the film of each catalogue id: movie_id, key (kind and value).

    Keys are titles that end in a year, without outer white space, and the ids at
    both external databases. Links of ids that the catalogue lacks are left out.
    """
    def keys(rows: DataFrame, kind: str, value: str) -> DataFrame:
        return rows.where(F.col(value).isNotNull()).select("movie_id", F.struct(F.lit(kind).alias("kind"), F.col(value).cast("string").alias("value")).alias("key"))

    dated = movies.where(release_year(F.col("title")).isNotNull()).select("movie_id", trim_ws(F.col("title")).alias("title"))
    listed = links.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    return keys(dated, "title", "title").unionByName(keys(listed, "imdb", "imdb_id")).unionByName(keys(listed, "tmdb", "tmdb_id")).distinct()


def film_ids(movies: DataFrame, links: DataFrame, **split) -> DataFrame:
    """The film of every catalogue id: movie_id, film_id (the lowest id of the film)."""
    # Keys and edges are read several times; stored, their titles are shuffled for one reading only.
    keys = stored(film_keys(movies, links), "film-keys")
    shared = keys.groupBy("key").agg(F.min("movie_id").alias("first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    edges = stored(split_hot_key_join(keys, shared, "key", **split).where("movie_id <> first").select(F.col("movie_id").alias("a"), F.col("first").alias("b")).distinct(), "same-films")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    films = connected_components(nodes, edges).select(F.col("node").alias("movie_id"), F.col("component").alias("film_id"))
    ids = movies.select("movie_id").distinct()
    return ids.join(films, "movie_id", "left").select("movie_id", F.coalesce("film_id", "movie_id").alias("film_id"))


def film_rating_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every id of ``films`` (movie_id, film_id) with the number and mean of all valid ratings of its film."""
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    totals = films.join(per_movie, "movie_id").groupBy("film_id").agg(F.sum("n").alias("rating_count"), F.sum("s").alias("_sum"))
    return films.join(totals, "film_id", "left").select(
        "movie_id", "film_id", F.coalesce("rating_count", F.lit(0)).alias("rating_count"), (F.col("_sum") / F.col("rating_count")).alias("average_rating")
    )


def combine_duplicate_films(movies: DataFrame, links: DataFrame, ratings: DataFrame, table_dir: str) -> DataFrame:
    """Write the film of every catalogue id to ``table_dir`` and count the ratings of each film together."""
    film_ids(movies, links).write.mode("errorifexists").parquet(table_dir)
    return film_rating_stats(movies.sparkSession.read.parquet(table_dir), ratings)
