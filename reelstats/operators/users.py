"""Per-user analyses: activity, genre profiles and user-centred genre means.

Valid ratings are joined to the catalogue's code rows with
:func:`split_hot_key_join` (a heavily rated movie would otherwise send all its
ratings to one task) and reduced per (user, genre); that reduction starts in
the join's own tasks. Reducing per (user, movie) first would not pay: those
pairs are nearly unique, so it would add a shuffle without shrinking rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.ratings import utc_date
from reelstats.operators.catalogue import movie_code_rows
from reelstats.operators.joins import split_hot_key_join, task_count, valid_ratings


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: valid ratings, distinct movies, mean score, first and last non-null ts."""
    per_pair = (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("_n"),
            F.sum("rating").alias("_s"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
        )
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("_n").alias("rating_count"),
        F.count("*").alias("distinct_movies"),
        (F.sum("_s") / F.sum("_n")).alias("average_rating"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def user_genre_totals(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Exploded rating count ``n`` and sum ``s`` per (user_id, genre).

    A join task sees nearly every pair of user and genre only once, so its
    totals take memory in proportion to its ratings, whose number is limited.
    """
    rated = valid_ratings(ratings).select("user_id", "movie_id", "rating")
    codes = movie_code_rows(movies, vocab).select("movie_id", "genre")
    return (
        split_hot_key_join(rated, codes, "movie_id", **{"tasks": task_count(ratings), **split})
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    )


def user_genre_profile(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Per (user, genre): count, mean and the share of the user's exploded ratings.

    The share window is partitioned by user over at most one row per genre.
    """
    totals = user_genre_totals(movies, ratings, vocab, **split)
    per_user = Window.partitionBy("user_id")
    return totals.select(
        "user_id",
        "genre",
        F.col("n").alias("rating_count"),
        (F.col("s") / F.col("n")).alias("average_rating"),
        (F.col("n") / F.sum("n").over(per_user)).alias("share"),
    )


def user_top_genre(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Each user's most-rated genre; ties to the higher mean, then the lowest code."""
    totals = user_genre_totals(movies, ratings, vocab, **split).withColumn("_avg", F.col("s") / F.col("n"))
    best = totals.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), (-F.col("_avg")).alias("neg_avg"), "genre", "n", "_avg")).alias("_b")
    )
    return best.select(
        "user_id",
        F.col("_b.genre").alias("genre"),
        F.col("_b.n").alias("rating_count"),
        F.col("_b._avg").alias("average_rating"),
    )


def user_centered_genre_stats(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Per genre, the mean of (rating - the rater's own mean rating).

    A user's mean covers all of the user's valid ratings, orphans included.
    Per (user, genre) the centred sum is ``s - n * user_mean``.
    """
    user_mean = (
        valid_ratings(ratings).groupBy("user_id").agg(F.avg("rating").alias("_mean"))
    )
    totals = user_genre_totals(movies, ratings, vocab, **split).join(user_mean, "user_id")
    return totals.groupBy("genre").agg(
        F.sum("n").alias("rating_count"),
        (F.sum(F.col("s") - F.col("n") * F.col("_mean")) / F.sum("n")).alias("average_centered"),
    )


def genre_rater_pairs(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Distinct (genre, user_id) with the number of exploded ratings ``n``."""
    return user_genre_totals(movies, ratings, vocab, **split).select("genre", "user_id", "n")


def distinct_raters_per_genre(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Per genre: distinct raters and exploded ratings."""
    return genre_rater_pairs(movies, ratings, vocab, **split).groupBy("genre").agg(
        F.count("*").alias("rater_count"), F.sum("n").alias("rating_count")
    )


def genre_cohort_ratings(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Per genre and rater cohort: exploded rating count and mean.

    A rater's cohort is the UTC year of the rater's first valid rating that
    has a timestamp; raters with no timestamped rating have no cohort and
    are left out. Comparing cohorts within a genre shows whether newer
    raters judge a genre differently from earlier ones. Both inputs of the
    final join are per user (a user's genre totals are at most one row per
    genre), so a very active rater adds no skew.
    """
    first_seen = (
        valid_ratings(ratings)
        .where(F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.year(utc_date(F.min("ts"))).alias("cohort_year"))
    )
    totals = user_genre_totals(movies, ratings, vocab, **split).join(first_seen, "user_id")
    return totals.groupBy("genre", "cohort_year").agg(
        F.sum("n").alias("rating_count"), (F.sum("s") / F.sum("n")).alias("average_rating")
    )
