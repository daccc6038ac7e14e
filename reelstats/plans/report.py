"""The rating report: best genre by mean rating and best single-rated movie per genre.

Both answers come from one shared table: valid ratings reduced per movie
(count, sum, best positive score), joined once to the catalogue's genre code
rows. The genre question reduces it by genre, the movie question picks the
winner per genre, and the two answers are stacked into one result table.
The writing job materialises the shared table first, so the rating log is
read once for both answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.catalogue import movie_code_rows
from reelstats.operators.genre_stats import top_movie_per_genre_from
from reelstats.operators.joins import valid_ratings
from reelstats.sources.csv_files import read_movie_csv_files, read_rating_csv_files


def genre_movie_summary(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per catalogue row and code: genre, movie_id, title, n, s, best (positive max or null)."""
    per_movie = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("s"),
            F.max(F.when(F.col("rating") > 0, F.col("rating"))).alias("best"),
        )
    )
    return movie_code_rows(movies, vocab).join(per_movie, "movie_id").select(
        "genre", "movie_id", "title", "n", "s", "best"
    )


def report_from_summary(shared: DataFrame) -> DataFrame:
    """Both answers from a :func:`genre_movie_summary` table.

    Columns: question, genre, movie_id, title, score, rating_count. The genre
    row has the highest mean (ties to the lowest code) with its exploded
    rating count; a movie row has the best single rating (ties to the lowest
    movie_id, then title). No joined rows give no rows.
    """
    stats = shared.groupBy("genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    best_genre = (
        stats.select("genre", (F.col("s") / F.col("n")).alias("score"), F.col("n").alias("rating_count"))
        .orderBy(F.desc("score"), F.asc("genre"))
        .limit(1)
        .select(
            F.lit("top_genre").alias("question"),
            "genre",
            F.lit(None).cast("bigint").alias("movie_id"),
            F.lit(None).cast("string").alias("title"),
            "score",
            "rating_count",
        )
    )
    best_movies = top_movie_per_genre_from(shared.where(F.col("best").isNotNull())).select(
        F.lit("top_movie").alias("question"),
        "genre",
        "movie_id",
        "title",
        F.col("rating").alias("score"),
        F.lit(None).cast("bigint").alias("rating_count"),
    )
    return best_genre.unionByName(best_movies)


def rating_report(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """One ``top_genre`` row and one ``top_movie`` row per genre with a positive rating (lazy)."""
    return report_from_summary(genre_movie_summary(movies, ratings, vocab))


def write_rating_report(movies: DataFrame, ratings: DataFrame, vocab: DataFrame, out_dir: str) -> DataFrame:
    """Write the shared summary once, answer both questions from it, write and return the report.

    ``out_dir/genre_movie_summary`` holds the shared joined input, so the
    rating log is read and aggregated once for both answers; the result
    table is ``out_dir/report``.
    """
    spark = movies.sparkSession
    summary_dir = f"{out_dir}/genre_movie_summary"
    genre_movie_summary(movies, ratings, vocab).write.mode("errorifexists").parquet(summary_dir)
    report_dir = f"{out_dir}/report"
    report_from_summary(spark.read.parquet(summary_dir)).write.mode("errorifexists").parquet(report_dir)
    return spark.read.parquet(report_dir)


def write_rating_report_from_files(
    spark: SparkSession, movie_path: str, rating_path: str, vocab: DataFrame, out_dir: str
) -> DataFrame:
    """The report on a catalogue and a rating log given as CSV files.

    Each path is one file or a folder of files. Invalid lines are left out and
    repeated lines all count. The tables are written as by
    :func:`write_rating_report`.
    """
    movies, ratings = read_movie_csv_files(spark, movie_path), read_rating_csv_files(spark, rating_path)
    return write_rating_report(movies, ratings, vocab, out_dir)
