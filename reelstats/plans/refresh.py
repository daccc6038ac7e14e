"""The nightly refresh: new catalogue and rating files, new tables, and what they did to the genre ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.genre_stats import genre_rating_stats, rank_genres
from reelstats.plans.ingest import merge_rating_rows, upsert_movie_rows
from reelstats.sources.csv_lines import parse_movie_lines, parse_rating_lines, rejected_lines, valid_rating_rows
from reelstats.sources.versions import VersionedTables


def ranking_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ranked genre statistics of two states side by side.

    genre, then count, average and rank, old and new. A state without ratings
    of a genre has count 0 and neither average nor rank.
    """
    def side(ranked: DataFrame, name: str) -> DataFrame:
        return ranked.select("genre", F.col("rating_count").alias(f"{name}_count"), F.col("average_rating").alias(f"{name}_average"), F.col("genre_rank").alias(f"{name}_rank"))

    both = side(old, "old").join(side(new, "new"), "genre", "full")
    return both.select(
        "genre",
        F.coalesce("old_count", F.lit(0)).alias("old_count"), "old_average", "old_rank",
        F.coalesce("new_count", F.lit(0)).alias("new_count"), "new_average", "new_rank",
    )


def refresh_genre_ranking(
    tables: VersionedTables, run: str, movies: DataFrame, ratings: DataFrame, movie_lines: DataFrame, rating_lines: DataFrame, vocab: DataFrame
) -> DataFrame:
    """Apply a drop of catalogue and rating lines and return how each genre's ranking moved.

    Starts from the published version of ``tables`` or, for the first run, from
    ``movies`` and ``ratings``, reduced to one row per movie and one rating per
    user and movie. Writes both tables anew, the rejected lines of both drops
    and the ranking, then publishes them together. ``run`` names the run: called
    again with the same name, it goes on after the last finished table, and
    after publication only returns the ranking. Applying a drop twice changes
    nothing, because merges keep the newest row by a fixed order.
    """
    spark = tables.spark
    base = tables.previous_run(run)
    if base is None:
        no_movies = spark.createDataFrame([], "movie_id bigint, title string, genres string, file_name string, line_no bigint")
        no_ratings = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, ts bigint")
        old_movies = tables.step(run, "old_movies", lambda: upsert_movie_rows(movies, no_movies).drop("source"))
        old_ratings = tables.step(run, "old_ratings", lambda: merge_rating_rows(ratings, no_ratings))
    else:
        old_movies, old_ratings = tables.table(base, "movies"), tables.table(base, "ratings")
    parsed_movies = tables.step(run, "movie_lines", lambda: parse_movie_lines(movie_lines))
    parsed_ratings = tables.step(run, "rating_lines", lambda: parse_rating_lines(rating_lines))
    tables.step(run, "rejected_movie_lines", lambda: rejected_lines(parsed_movies))
    tables.step(run, "rejected_rating_lines", lambda: rejected_lines(parsed_ratings))
    new_movies = tables.step(run, "movies", lambda: upsert_movie_rows(old_movies, parsed_movies.where("reason is null")).drop("source"))
    new_ratings = tables.step(run, "ratings", lambda: merge_rating_rows(old_ratings, valid_rating_rows(parsed_ratings)))

    def ranking() -> DataFrame:
        old, new = (rank_genres(genre_rating_stats(m, r, vocab)) for m, r in ((old_movies, old_ratings), (new_movies, new_ratings)))
        return ranking_change(old, new)

    moved = tables.step(run, "genre_ranking", ranking)
    tables.publish(run)
    return moved
