"""Publishing the rating data as CSV files without telling who rated."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.text import trim_ws
from reelstats.operators.joins import split_hot_key_join
from reelstats.operators.quality import latest_rating_per_user_movie
from reelstats.sources.sinks import write_csv
from reelstats.sources.workspace import stored

# Users with fewer rated movies are left out.
MIN_MOVIES = 20


def anonymous_ids(users: DataFrame) -> DataFrame:
    """Number the distinct users from 1 without gaps, in an order that tells nothing about them: user_id, new_id.

    The order is that of a keyed hash. The key is drawn for each call and not
    kept, but Spark's event log shows it as part of the plan, so keep that log
    private. Numbers are given within 65,536 groups of hashes, so no task needs all users.
    """
    key = secrets.token_hex(32)
    drawn = users.select("user_id", F.sha2(F.concat(F.lit(key), F.col("user_id").cast("string")), 256).alias("_hash"))
    drawn = drawn.withColumn("_group", F.substring("_hash", 1, 4))
    sizes = drawn.groupBy("_group").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("_hash"))
    return drawn.withColumn("_place", place).join(offsets, "_group").select("user_id", (F.col("_before") + F.col("_place")).alias("new_id"))


def publishable_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The latest rating per user and catalogue movie among complete rows in half steps from 0.5 to 5."""
    rating = F.col("rating")
    in_steps = rating.between(0.5, 5.0) & (rating * 2 == F.floor(rating * 2))
    latest = latest_rating_per_user_movie(ratings.where(in_steps & F.col("ts").isNotNull()))
    known = movies.select("movie_id").distinct()
    return split_hot_key_join(latest, known, "movie_id", "left_semi", key_source=ratings.where(F.col("movie_id").isNotNull()))


def publish_rating_dataset(movies: DataFrame, ratings: DataFrame, tags: DataFrame, links: DataFrame, out_dir: str, min_movies: int = MIN_MOVIES) -> DataFrame:
    """Write ``ratings``, ``tags``, ``movies`` and ``links`` as CSV folders under ``out_dir``; return what was published per movie.

    Published are users with at least ``min_movies`` rated movies, under new
    ids, with their ratings and tags, and every movie that has one of either.
    Each file has a header row; ratings and tags are ordered by new user id and
    movie. Output: movie_id, title, genres, imdb_id, tmdb_id, rating_count,
    average_rating, tag_count.
    """
    usable = stored(publishable_ratings(movies, ratings), "usable-ratings")
    users = usable.groupBy("user_id").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_movies)
    ids = stored(anonymous_ids(users), "new-user-ids")
    rated = stored(usable.join(ids, "user_id").select("new_id", "movie_id", "rating", "ts"), "published-ratings")
    known = movies.select("movie_id").distinct()
    worded = tags.where(trim_ws(F.col("tag")) != "")
    of_users = split_hot_key_join(worded, ids, "user_id").select("new_id", "movie_id", "tag", "ts")
    tagged = stored(split_hot_key_join(of_users, known, "movie_id", "left_semi", key_source=worded), "published-tags")

    # The lowest title, then the lowest genres, nulls last.
    row = F.struct(F.col("title").isNull(), "title", F.col("genres").isNull(), "genres")
    named = movies.groupBy("movie_id").agg(F.min(row).alias("_row"))
    rating_totals = rated.groupBy("movie_id").agg(F.count("*").alias("rating_count"), F.avg("rating").alias("average_rating"))
    tag_totals = tagged.groupBy("movie_id").agg(F.count("*").alias("tag_count"))
    published = stored(
        rating_totals.join(tag_totals, "movie_id", "full").join(named, "movie_id").join(links, "movie_id", "left").select(
            "movie_id", *[F.coalesce(f"_row.{c}", F.lit("")).alias(c) for c in ("title", "genres")], "imdb_id", "tmdb_id",
            F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "average_rating", F.coalesce("tag_count", F.lit(0)).alias("tag_count"),
        ),
        "published-movies",
    )
    user, movie, time = F.col("new_id").alias("userId"), F.col("movie_id").alias("movieId"), F.col("ts").alias("timestamp")
    write_csv(rated.select(user, movie, "rating", time).orderBy("userId", "movieId"), f"{out_dir}/ratings")
    write_csv(tagged.select(user, movie, "tag", time).orderBy("userId", "movieId", "timestamp", "tag"), f"{out_dir}/tags")
    write_csv(published.select(movie, "title", "genres").orderBy("movieId"), f"{out_dir}/movies")
    write_csv(published.select(movie, F.col("imdb_id").alias("imdbId"), F.col("tmdb_id").alias("tmdbId")).orderBy("movieId"), f"{out_dir}/links")
    return published
