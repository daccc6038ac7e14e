"""Month by month: the most-rated movies, and how long raters stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.ratings import utc_month
from reelstats.operators.joins import valid_ratings


def monthly_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid ratings per UTC month and catalogue movie: month, movie_id, rating_count."""
    dated = valid_ratings(ratings).select(utc_month(F.col("ts")).alias("month"), "movie_id").where(F.col("month").isNotNull())
    counts = dated.groupBy("month", "movie_id").agg(F.count("*").alias("rating_count"))
    return counts.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")


def ranks_by_counting(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rank of each ``wanted`` (month, movie_id, rating_count) row among all rows of its month in ``counts``.

    A rank is one more than the number of movies with more ratings, read off
    the month's histogram of counts, and of those with as many and a lower id,
    which are counted and never sorted. So no task needs a whole month.
    """
    histogram = counts.groupBy("month", "rating_count").agg(F.count("*").alias("_movies"))
    above = Window.partitionBy("month").orderBy(F.desc("rating_count")).rowsBetween(Window.unboundedPreceding, -1)
    more = histogram.select("month", "rating_count", F.coalesce(F.sum("_movies").over(above), F.lit(0)).alias("_more"))
    others = counts.select("month", "rating_count", F.col("movie_id").alias("_other"))
    before = (
        wanted.join(others, ["month", "rating_count"])
        .where(F.col("_other") <= F.col("movie_id"))  # the movie itself makes ranks start at 1
        .groupBy("month", "rating_count", "movie_id")
        .agg(F.count("*").alias("_tied"))
    )
    return before.join(more, ["month", "rating_count"]).select("month", "movie_id", (F.col("_more") + F.col("_tied")).alias("rank"))


def monthly_movie_chart(counts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-rated movies of each month with their rank in the month before: month, rank, movie_id, rating_count, previous_rank.

    ``counts`` is a stored table of :func:`monthly_rating_counts`. Ties rank by
    ``movie_id``. ``previous_rank`` is null for a movie without a rating then.
    """
    order = Window.partitionBy("month").orderBy(F.desc("rating_count"), "movie_id")
    chart = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    earlier = chart.select(F.add_months("month", -1).alias("month"), "movie_id").join(counts, ["month", "movie_id"])
    previous = ranks_by_counting(counts, earlier).select(
        F.add_months("month", 1).alias("month"), "movie_id", F.col("rank").alias("previous_rank")
    )
    return chart.join(previous, ["month", "movie_id"], "left").select(
        "month", F.col("rank").cast("bigint"), "movie_id", "rating_count", "previous_rank"
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """How many raters of each starting month rate again in later months.

    Output: cohort_month, months_since, active_users, cohort_size, retention,
    for months in which someone of the cohort was active. The log is shuffled
    once, as one set of months per user, which tasks fill before they send it.
    """
    dated = valid_ratings(ratings).select("user_id", utc_month(F.col("ts")).alias("month")).where(F.col("month").isNotNull())
    active = dated.groupBy("user_id").agg(F.collect_set("month").alias("_months"))
    months = active.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("month"))

    def number(month: str) -> Column:
        return F.year(month) * 12 + F.month(month)

    counts = months.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since")).agg(F.count("*").alias("active_users"))
    cohorts = counts.where("months_since = 0").select("cohort_month", F.col("active_users").alias("cohort_size"))
    return counts.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "active_users", "cohort_size", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )
