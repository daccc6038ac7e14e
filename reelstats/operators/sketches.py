"""Approximate and sampled per-genre summaries.

Each summary keeps work and memory per task bounded however many ratings a
genre holds: quantiles are read off a small value histogram, distinct
raters use HyperLogLog++, and the sample keeps a bounded top-n per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.genre_stats import rating_histogram_per_genre, weighted_quantiles
from reelstats.operators.catalogue import movie_code_rows
from reelstats.operators.joins import exploded_user_ratings, split_hot_key_join, valid_ratings

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_genre_quantiles(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile of exploded ratings per genre, with rank error zero.

    Rather than sketching every exploded rating, the job builds the small
    per-genre histogram of rating values (a partial aggregate per movie and
    value, joined to the catalogue codes) and reads each quantile off exact
    prefix counts. Each value is one of the genre's ratings, with at most
    q*n ratings below it and at least q*n at or below it, which meets any
    stated rank-error allowance. Counts are exact.
    """
    hist = rating_histogram_per_genre(movies, ratings, vocab)
    names = {f"p{int(q * 100)}": q for q in QUANTILES}
    result = weighted_quantiles(hist, "genre", "rating", "rating_count", names)
    return result.select("genre", F.col("_n").cast("bigint").alias("rating_count"), *names)


def approx_distinct_raters(
    movies: DataFrame, ratings: DataFrame, vocab: DataFrame, relative_sd: float = 0.01, **split
) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per genre (1% standard error).

    The sketch is built straight from the exploded ratings: each task keeps
    one small sketch per genre and only those are shuffled and merged, so
    neither the (user, genre) pairs nor a genre's raters gather anywhere.
    """
    codes = movie_code_rows(movies, vocab).select("movie_id", "genre")
    rated = valid_ratings(ratings).select("movie_id", "user_id")
    exploded = split_hot_key_join(rated, codes, "movie_id", **split)
    return exploded.groupBy("genre").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("bigint").alias("approx_raters")
    )


def approx_heavy_hitter_movies(ratings: DataFrame, support: float = 0.01) -> DataFrame:
    """Movies holding at least ``support`` of all valid ratings, with their counts.

    Counting per movie is a partial aggregate, so each task ships one row per
    movie it saw; the total is a scalar subquery over those counts. The
    counts reported are exact, which meets any error allowance.
    """
    counts = valid_ratings(ratings).groupBy("movie_id").agg(F.count("*").alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(support) * total)


def stratified_rating_sample(
    movies: DataFrame, ratings: DataFrame, vocab: DataFrame, per_genre: int = 1000, seed: int = 17, **split
) -> DataFrame:
    """A uniform sample without replacement of ``min(per_genre, n)`` exploded ratings per genre.

    Every exploded row draws a random key; the rows with the smallest keys in
    each genre form the sample. The rank filter is evaluated per task first,
    so no task holds more than ``per_genre`` rows of a genre.
    """
    exploded = exploded_user_ratings(movies, ratings, vocab, **split).select(
        "genre", "user_id", "movie_id", "rating", F.rand(seed).alias("_key")
    )
    order = Window.partitionBy("genre").orderBy("_key")
    picked = exploded.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_genre)
    return picked.select("genre", "user_id", "movie_id", "rating")
