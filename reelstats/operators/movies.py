"""Per-movie questions: a movie's best rating, top-k per genre, damped scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.catalogue import movie_code_rows
from reelstats.operators.joins import split_hot_key_join, task_count, valid_ratings


def movie_max_rating_where(movies: DataFrame, ratings: DataFrame, selector: Column) -> DataFrame:
    """Highest valid rating of the catalogue rows chosen by ``selector``.

    One row per distinct (movie_id, title) of the chosen rows that have a
    valid rating. A rating counts once however many genres the movie has, so
    there is no genre explode. Only ratings of the chosen movies are reduced,
    one row per movie and task before the shuffle; a selector on ``movie_id``
    also reaches both scans.
    """
    chosen = movies.where(selector).select("movie_id", F.coalesce(F.col("title"), F.lit("")).alias("title")).distinct()
    rated = valid_ratings(ratings).join(chosen.select("movie_id").distinct(), "movie_id", "left_semi")
    best = rated.groupBy("movie_id").agg(F.max("rating").alias("max_rating"))
    return chosen.join(best, "movie_id").select("movie_id", "title", "max_rating")


def movie_max_rating(movies: DataFrame, ratings: DataFrame, movie_id: int = 1) -> DataFrame:
    """A chosen movie's highest single rating across all its genres."""
    movie_filter = F.col("movie_id") == F.lit(movie_id)
    return movie_max_rating_where(movies, ratings.where(movie_filter), movie_filter)


def movie_max_rating_by_title(movies: DataFrame, ratings: DataFrame, title: str) -> DataFrame:
    """Highest single rating of each movie carrying exactly ``title`` (no trimming)."""
    return movie_max_rating_where(movies, ratings, F.col("title") == F.lit(title))


def top_k_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, vocab: DataFrame, k: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Per genre, the ``k`` best movies by mean among movies with ``min_ratings`` ratings.

    Ranking uses mean desc, count desc, movie_id asc. The filter on the rank
    lets Spark limit each genre to ``k`` rows inside every task before the
    shuffle, so a popular genre never gathers all its movies in one task.
    """
    per_movie = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("rating_count"), F.avg("rating").alias("average_rating"))
        .where(F.col("rating_count") >= min_ratings)
    )
    members = movie_code_rows(movies, vocab).select("movie_id", "genre").distinct()
    candidates = members.join(per_movie, "movie_id")
    order = Window.partitionBy("genre").orderBy(
        F.desc("average_rating"), F.desc("rating_count"), F.asc("movie_id")
    )
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "genre", F.col("rank").cast("bigint").alias("rank"), "movie_id", "rating_count", "average_rating"
    )


def bayesian_movie_score(movies: DataFrame, ratings: DataFrame, damping: float = 25.0) -> DataFrame:
    """Damped mean per catalogue movie: (C*m + s) / (C + n), m the global mean.

    The global mean is a scalar subquery over the per-movie totals, so no
    value passes through the driver.
    """
    per_movie = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("_s"))
        .join(movies.select("movie_id"), "movie_id", "left_semi")
    )
    global_mean = per_movie.agg(F.sum("_s") / F.sum("rating_count")).scalar()
    c = F.lit(float(damping))
    return per_movie.select(
        "movie_id",
        "rating_count",
        (F.col("_s") / F.col("rating_count")).alias("average_rating"),
        ((c * global_mean + F.col("_s")) / (c + F.col("rating_count"))).alias("weighted_score"),
    )


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies with no valid rating, with their lowest non-null title."""
    rated = valid_ratings(ratings).select("movie_id").distinct()
    return (
        movies.join(rated, "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame, **split) -> DataFrame:
    """Valid ratings of movie ids missing from the catalogue, per missing id.

    The missing ids are found first, from one row per rated movie; only their
    ratings are then aggregated, per rater and then per movie. The ratings of a
    popular movie are dealt over several tasks, whether it is missing or not.
    """
    rated = valid_ratings(ratings).select("user_id", "movie_id", "ts")
    missing = rated.select("movie_id").distinct().join(movies.select("movie_id"), "movie_id", "left_anti")
    per_rater = split_hot_key_join(rated, missing, "movie_id", "left_semi", **{"tasks": task_count(ratings), **split}).groupBy("movie_id", "user_id").agg(
        F.count("*").alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    return per_rater.groupBy("movie_id").agg(
        F.sum("_n").alias("rating_count"),
        F.count("*").alias("user_count"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
