"""Per-genre rating statistics.

Every per-genre figure counts a rating once for each genre code of each
catalogue row of its movie. Rather than exploding the rating log, the jobs
first reduce valid ratings to one row per movie (or per movie and bucket),
which Spark partially aggregates before the shuffle, and only then join the
catalogue's code rows and reduce again by genre. This eager aggregation turns
a join of the whole log into a join of two catalogue-sized tables and removes
the skew of heavily rated movies. Counts and sums are exact either way.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.ratings import utc_date, utc_month
from reelstats.functions.text import release_year
from reelstats.operators.catalogue import genre_pairs_per_movie, movie_code_rows
from reelstats.operators.joins import valid_ratings

def _totals(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("rating").alias("s"))


def genre_bucket_totals(
    movies: DataFrame, ratings: DataFrame, vocab: DataFrame, buckets: dict[str, Column] | None = None
) -> DataFrame:
    """Rating count ``n`` and sum ``s`` per genre and optional rating-side buckets.

    ``buckets`` maps output names to expressions over a rating row (for
    example its month). Ratings are reduced per movie and bucket, joined to
    the catalogue's code rows and reduced per genre and bucket.
    """
    buckets = buckets or {}
    rated = valid_ratings(ratings).select("movie_id", "rating", *[e.alias(k) for k, e in buckets.items()])
    per_movie = _totals(rated, ["movie_id", *buckets])
    codes = movie_code_rows(movies, vocab).select("movie_id", "genre")
    return (
        codes.join(per_movie, "movie_id")
        .groupBy("genre", *buckets)
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )


def _stats(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.select(
        *keys,
        F.col("n").alias("rating_count"),
        F.col("s").alias("total_rating"),
        (F.col("s") / F.col("n")).alias("average_rating"),
    )


def genre_rating_stats(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """genre, rating_count, total_rating, average_rating (a rating-weighted mean)."""
    return _stats(genre_bucket_totals(movies, ratings, vocab), "genre")


def rank_genres(stats: DataFrame) -> DataFrame:
    """Genre statistics with ``genre_rank``: 1 for the best mean, ties to the lower code.

    The window has no partition key on purpose: it runs on the aggregated
    statistics, one row per genre code.
    """
    order = Window.orderBy(F.desc("average_rating"), F.asc("genre"))
    return stats.withColumn("genre_rank", F.row_number().over(order).cast("bigint"))


def top_genre(stats: DataFrame) -> DataFrame:
    """The one genre with the highest mean, ties to the lowest code; no minimum count."""
    return stats.orderBy(F.desc("average_rating"), F.asc("genre")).limit(1)


def sort_genres_within_partitions(stats: DataFrame) -> DataFrame:
    """Genre statistics ordered by mean (then code) inside each partition only."""
    return stats.sortWithinPartitions(F.desc("average_rating"), F.asc("genre"))


def genre_movie_best(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per catalogue row and code, the movie's best positive rating: genre, movie_id, title, best."""
    best = (
        valid_ratings(ratings)
        .where(F.col("rating") > 0)
        .groupBy("movie_id")
        .agg(F.max("rating").alias("best"))
    )
    return movie_code_rows(movies, vocab).join(best, "movie_id").select("genre", "movie_id", "title", "best")


def top_movie_per_genre_from(candidates: DataFrame) -> DataFrame:
    """Reduce (genre, movie_id, title, best) rows to the winner per genre.

    The winner has the highest rating, then the lowest movie_id, then the
    lowest title. ``min`` over an ordered struct is an ordinary aggregate, so
    each task pre-reduces to one candidate per genre before the shuffle.
    """
    winner = candidates.groupBy("genre").agg(
        F.min(F.struct((-F.col("best")).alias("neg"), "movie_id", "title")).alias("_w")
    )
    return winner.select("genre", "_w.movie_id", "_w.title", (-F.col("_w.neg")).alias("rating"))


def top_movie_per_genre(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per genre, the movie holding the highest single rating above zero."""
    return top_movie_per_genre_from(genre_movie_best(movies, ratings, vocab))


def genre_stats_by_month(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Statistics per genre and UTC calendar month (first day) of the rating time."""
    totals = genre_bucket_totals(
        movies, ratings.where(utc_date(F.col("ts")).isNotNull()), vocab, {"month": utc_month(F.col("ts"))}
    )
    return _stats(totals, "genre", "month")


def genre_monthly_trend(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Monthly mean per genre with the previous month having ratings and the change.

    The window is partitioned by genre over monthly aggregates, so each
    partition holds one row per month with ratings, not rating rows.
    """
    monthly = genre_stats_by_month(movies, ratings, vocab)
    order = Window.partitionBy("genre").orderBy("month")
    return monthly.select(
        "genre",
        "month",
        "rating_count",
        "average_rating",
        F.lag("month").over(order).alias("prev_month"),
        (F.col("average_rating") - F.lag("average_rating").over(order)).alias("change"),
    )


def rolling_genre_average(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day count and mean per genre, for each day the genre has ratings."""
    totals = genre_bucket_totals(
        movies, ratings.where(utc_date(F.col("ts")).isNotNull()), vocab, {"day": utc_date(F.col("ts"))}
    )
    day_number = F.unix_date(F.col("day"))
    trailing = Window.partitionBy("genre").orderBy(day_number).rangeBetween(-(days - 1), 0)
    n = F.sum("n").over(trailing)
    return totals.select(
        "genre",
        "day",
        n.alias("window_count"),
        (F.sum("s").over(trailing) / n).alias("window_average"),
    )


def rating_histogram_per_genre(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Number of exploded ratings per genre and exact rating value."""
    totals = genre_bucket_totals(movies, ratings, vocab, {"value": F.col("rating")})
    return totals.select("genre", F.col("value").alias("rating"), F.col("n").alias("rating_count"))


def value_positions(hist: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Place histogram rows on each group's sorted value axis.

    Input rows are (group, value, weight); output adds ``_end`` (the number of
    the group's items at or below ``value``) and ``_n`` (the group's total),
    so a row covers 0-based positions ``[_end - weight, _end)``. The numeric
    values are cut into slices of a thousandth; prefix weights are summed
    inside each slice and offset by the weights of the slices before it (a
    table of one row per slice and group). No task ever holds all values of a
    group, and a row's slice depends on its value alone.
    """
    ranged = hist.where(F.col(weight) > 0).withColumn("_slice", F.rint(F.col(value) * 1000))
    in_slice = Window.partitionBy("_slice", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(in_slice))
    slice_totals = ranged.groupBy("_slice", group).agg(F.sum(weight).alias("_w"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "_slice",
        group,
        F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"),
        F.sum("_w").over(Window.partitionBy(group)).alias("_n"),
    )
    return local.join(offsets, ["_slice", group]).withColumn("_end", F.col("_offset") + F.col("_local"))


def _covers(weight: str, pos: Column) -> Column:
    return (F.col("_end") - F.col(weight) <= pos) & (pos < F.col("_end"))


def weighted_median(hist: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` from (group, value, weight) histogram rows.

    The middle value for an odd total weight, the mean of the two middle
    values for an even one; see :func:`value_positions`. Output: group,
    ``_n``, ``median``.
    """
    placed = value_positions(hist, group, value, weight)
    low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    middle = placed.where(_covers(weight, low) | _covers(weight, high))
    return middle.groupBy(group).agg(
        F.first("_n").alias("_n"),
        ((F.max(F.when(_covers(weight, low), F.col(value))) + F.max(F.when(_covers(weight, high), F.col(value)))) / 2).alias("median"),
    )


def weighted_quantiles(hist: DataFrame, group: str, value: str, weight: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact lower quantiles per group: for q, the value at 0-based position ceil(q*n) - 1.

    At most q*n items lie below that value and at least q*n at or below it.
    Output: group, ``_n`` and one column per name in ``quantiles``.
    """
    placed = value_positions(hist, group, value, weight)

    def position(q: float) -> Column:
        # ceil(q * n) in integer arithmetic, with q as an exact fraction.
        ratio = Fraction(q).limit_denominator(1_000_000)
        ceiling = F.expr(f"({ratio.numerator} * _n + {ratio.denominator - 1}) div {ratio.denominator}")
        return F.greatest(ceiling - 1, F.lit(0))

    wanted = F.lit(False)
    for q in quantiles.values():
        wanted = wanted | _covers(weight, position(q))
    picked = placed.where(wanted)
    return picked.groupBy(group).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(_covers(weight, position(q)), F.col(value))).alias(name) for name, q in quantiles.items()],
    )


def genre_median_rating(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Exact median per genre, from the per-genre histogram of rating values.

    The histogram is a partial aggregate of the exploded ratings; the median
    is then read off prefix counts with :func:`weighted_median`.
    """
    hist = rating_histogram_per_genre(movies, ratings, vocab)
    medians = weighted_median(hist, "genre", "rating", "rating_count")
    return medians.select(
        "genre", F.col("_n").cast("bigint").alias("rating_count"), F.col("median").alias("median_rating")
    )


def genre_stats_by_release_year(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Statistics per genre and release year of the paired catalogue title."""
    per_movie = _totals(valid_ratings(ratings), ["movie_id"])
    codes = movie_code_rows(movies, vocab).select("movie_id", "genre", release_year(F.col("title")).alias("release_year"))
    totals = (
        codes.where(F.col("release_year").isNotNull())
        .join(per_movie, "movie_id")
        .groupBy("genre", "release_year")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    return _stats(totals, "genre", "release_year")


def genre_year_rollup(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Counts and means per (genre, decade), per genre and overall, in one result.

    One ``rollup`` pass; ``grouping_id`` tells the levels apart so rows whose
    title has no year join the genre and total levels only.
    """
    per_movie = _totals(valid_ratings(ratings), ["movie_id"])
    decade = (F.floor(release_year(F.col("title")) / 10) * 10).cast("int")
    joined = movie_code_rows(movies, vocab).select("movie_id", "genre", decade.alias("decade")).join(per_movie, "movie_id")
    rolled = joined.rollup("genre", "decade").agg(
        F.sum("n").alias("rating_count"), F.sum("s").alias("_s"), F.grouping_id().alias("_level")
    )
    level = (
        F.when(F.col("_level") == 0, "genre_decade").when(F.col("_level") == 1, "genre").otherwise("total")
    )
    return rolled.where((F.col("_level") != 0) | F.col("decade").isNotNull()).select(
        level.alias("level"),
        "genre",
        "decade",
        "rating_count",
        (F.col("_s") / F.col("rating_count")).alias("average_rating"),
    )


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie: count, sum, mean, min and max of its valid ratings.

    Each rating counts once even when the catalogue repeats the id; orphan
    ratings and unrated movies give no row.
    """
    per_movie = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("rating").alias("total_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )
    known = per_movie.join(movies.select("movie_id"), "movie_id", "left_semi")
    return known.select(
        "movie_id",
        "rating_count",
        "total_rating",
        (F.col("total_rating") / F.col("rating_count")).alias("average_rating"),
        "min_rating",
        "max_rating",
    )


def genre_pair_ratings(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Count and mean of the ratings of movies whose code set holds both genres of a pair."""
    per_movie = _totals(valid_ratings(ratings), ["movie_id"])
    return (
        genre_pairs_per_movie(movies, vocab)
        .join(per_movie, "movie_id")
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("_s"))
        .select("genre_a", "genre_b", "rating_count", (F.col("_s") / F.col("rating_count")).alias("average_rating"))
    )
