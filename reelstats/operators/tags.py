"""User tags on movies: normalised tag counts per movie and per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.text import normalize_tag
from reelstats.operators.catalogue import movie_code_sets


def normalized_tags(tags: DataFrame) -> DataFrame:
    """Tags rows with normalised text; rows whose tag normalises to nothing are dropped."""
    return tags.select("user_id", "movie_id", normalize_tag(F.col("tag")).alias("tag")).where(
        F.col("tag").isNotNull()
    )


def tag_counts_per_movie(tags: DataFrame) -> DataFrame:
    """Per (movie_id, normalised tag): times applied and distinct taggers."""
    per_user = normalized_tags(tags).groupBy("movie_id", "tag", "user_id").agg(F.count("*").alias("_n"))
    return per_user.groupBy("movie_id", "tag").agg(
        F.sum("_n").alias("tag_count"), F.count("*").alias("user_count")
    )


def top_tags_per_genre(tags: DataFrame, movies: DataFrame, vocab: DataFrame, k: int = 5) -> DataFrame:
    """Per genre, the ``k`` most used normalised tags (count desc, then tag asc).

    Tags are counted per movie first; each movie's count then goes to every
    code in its code set. The rank filter lets Spark keep ``k`` rows per genre
    in each task before the final shuffle.
    """
    per_movie = normalized_tags(tags).groupBy("movie_id", "tag").agg(F.count("*").alias("_n"))
    per_genre = (
        per_movie.join(movie_code_sets(movies, vocab), "movie_id")
        .groupBy("genre", "tag")
        .agg(F.sum("_n").alias("tag_count"))
    )
    order = Window.partitionBy("genre").orderBy(F.desc("tag_count"), F.asc("tag"))
    ranked = per_genre.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "genre", F.col("rank").cast("bigint").alias("rank"), "tag", "tag_count"
    )
