"""Joining ratings to the catalogue.

The rating log is long-tailed: one movie can hold a large share of all rows.
A plain shuffle join sends every rating of such a movie to one task, so
:func:`split_hot_key_join` spreads the rows of heavy keys over several tasks
and replicates the few matching catalogue rows to each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ratings import is_valid_rating
from reelstats.operators.catalogue import movie_code_rows, project_movies

# Default number of rows of one key that one join task should receive.
SPLIT_ROWS = 250_000
# At most this many keys are split; each holds more than 1/MAX_HOT_KEYS of the
# big side, so the broadcast list of heavy keys can never exceed this length.
MAX_HOT_KEYS = 100_000
# Ratings that one task should hold. Spark sizes tasks by bytes, and 64 MB of
# compressed ratings are many millions of rows, each of which may need a place in memory.
TASK_ROWS = 500_000


def task_count(ratings: DataFrame) -> int:
    """How many tasks ``ratings`` should be dealt over so that none holds much more than ``TASK_ROWS``."""
    return max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // TASK_ROWS))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with both ids and a finite score; out-of-range scores and any ts stay."""
    return ratings.where(is_valid_rating())


def heavy_keys(big: DataFrame, key: str, split_rows: int = SPLIT_ROWS, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys of ``big`` with too many rows for one task, and how many splits each needs.

    A key is heavy when it has more than ``split_rows`` rows and more than
    ``1/max_hot_keys`` of all rows. The second condition bounds the result to
    ``max_hot_keys`` rows, which makes it safe to broadcast. Counting is a
    partial aggregate, so the scan ships one row per key and task.
    """
    counts = big.groupBy(key).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    threshold = F.greatest(F.lit(split_rows), total / F.lit(max_hot_keys))
    return counts.where(F.col("_n") > threshold).select(
        key, F.ceil(F.col("_n") / F.lit(split_rows)).cast("int").alias("_splits")
    )


def split_hot_key_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    split_rows: int = SPLIT_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
    key_source: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` without one task per heavy key.

    Rows of a heavy key are dealt over ``_splits`` salt values by a hash of the
    whole row, so a row keeps its salt when its task runs again, and the key's
    ``small`` rows are copied once per salt value; every other key keeps salt 0. The join then runs on (key, salt), so no task receives more
    than about ``split_rows`` rows of one key. Results equal a plain join.

    ``key_source`` (default ``big``) is the table whose key counts decide
    which keys are heavy. When ``big`` is an aggregate of a raw table, the raw
    table's counts bound ``big``'s and are cheaper to get: one partial count
    over a single column instead of recomputing the aggregate.

    ``tasks`` is the number of join tasks; without it Spark chooses by bytes.
    """
    source = big if key_source is None else key_source
    hot = F.broadcast(heavy_keys(source.select(key), key, split_rows, max_hot_keys))
    salted_big = (
        big.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(
                F.col("_splits").isNotNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_splits")),
            ).otherwise(F.lit(0)).cast("long"),
        )
        .drop("_splits")
    )
    salted_small = (
        small.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(
                    F.col("_splits").isNotNull(),
                    F.sequence(F.lit(0), F.col("_splits") - 1),
                ).otherwise(F.array(F.lit(0)))
            ),
        )
        .withColumn("_salt", F.col("_salt").cast("long"))
        .drop("_splits")
    )
    if tasks:
        salted_big, salted_small = (side.repartition(tasks, key, "_salt") for side in (salted_big, salted_small))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def join_movie_ratings(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Each valid rating with every catalogue row of its movie: user_id, movie_id, title, genres, rating.

    Genres are parsed on the catalogue side before the join, once per movie.
    Ratings of unknown movies and movies without ratings give no row.
    """
    catalogue = project_movies(movies, vocab)
    rated = valid_ratings(ratings).select("user_id", "movie_id", "rating")
    joined = split_hot_key_join(rated, catalogue, "movie_id", **split)
    return joined.select("user_id", "movie_id", "title", "genres", "rating")


def explode_rating_genres(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """One row per valid rating, catalogue row and genre code: movie_id, title, genre, rating."""
    codes = movie_code_rows(movies, vocab).select("movie_id", "title", "genre")
    rated = valid_ratings(ratings).select("movie_id", "rating")
    return split_hot_key_join(rated, codes, "movie_id", **split).select("movie_id", "title", "genre", "rating")


def exploded_user_ratings(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, **split) -> DataFrame:
    """Exploded ratings that keep the rater and time: user_id, movie_id, title, genre, rating, ts."""
    codes = movie_code_rows(movies, vocab).select("movie_id", "title", "genre")
    rated = valid_ratings(ratings).select("user_id", "movie_id", "rating", "ts")
    return split_hot_key_join(rated, codes, "movie_id", **split).select(
        "user_id", "movie_id", "title", "genre", "rating", "ts"
    )
