"""Jobs over a table folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the rating service's tables as ``<name>.parquet``. Jobs
that must write (ingests, merges, exports, streams) write under the
session's checkpoint folder (see :mod:`reelstats.sources.workspace`) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import (
    catalogue, confidence, films, genre_stats, history, joins, models, monthly, movies, quality, returning, similarity, sketches, tags, users,
)
from reelstats.plans import ingest
from reelstats.plans.publish import publish_rating_dataset
from reelstats.plans.refresh import refresh_genre_ranking
from reelstats.plans.report import write_rating_report
from reelstats.sources.csv_lines import parse_movie_lines, parse_rating_lines, valid_movie_rows, valid_rating_rows
from reelstats.sources.sinks import write_results
from reelstats.sources.tables import RatingTables, stream_path
from reelstats.sources.versions import VersionedTables
from reelstats.sources.workspace import new_output_dir, shared_dir, stored
from reelstats.streaming import ratings as streams

# Default movie for the single-movie question, and default title for the
# by-title question (a title that several movie ids share).
DEFAULT_MOVIE_ID = 1
DEFAULT_TITLE = "Hidden Summer (2001)"
# Default first day of the 90 days for which returning raters are forecast.
DEFAULT_FORECAST_DAY = dt.date(2024, 1, 1)


def _t(spark: SparkSession, folder: str) -> RatingTables:
    return RatingTables(spark, folder)


# --- catalogue ---------------------------------------------------------------

def project_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalogue.project_movies(t.movies, t.vocab)


def split_genre_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.split_genre_labels(_t(spark, folder).movies)


def normalize_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalogue.normalize_genres(t.movies, t.vocab)


def distinct_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.distinct_genres(_t(spark, folder).movies)


def unknown_genre_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalogue.unknown_genre_labels(t.movies, t.vocab)


def duplicate_movie_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.duplicate_movie_ids(_t(spark, folder).movies)


def shared_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.shared_titles(_t(spark, folder).movies)


def release_year_from_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.release_year_from_title(_t(spark, folder).movies)


def movie_genre_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalogue.movie_genre_matrix(t.movies, t.vocab)


def genre_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalogue.genre_cooccurrence(t.movies, t.vocab)


def movie_links_check_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalogue.movie_links_check(t.movies, t.links)


def combine_duplicate_films_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the film of every catalogue id and count its ratings over all of the film's ids."""
    t = _t(spark, folder)
    return films.combine_duplicate_films(t.movies, t.links, t.ratings, new_output_dir(spark, "films"))


# --- ratings and joins ---------------------------------------------------------

def drop_invalid_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drop_invalid_ratings(_t(spark, folder).ratings)


def project_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The valid rating log reduced to user, movie and score."""
    return joins.valid_ratings(_t(spark, folder).ratings).select("user_id", "movie_id", "rating")


def join_movie_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return joins.join_movie_ratings(t.movies, t.ratings, t.vocab)


def explode_rating_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return joins.explode_rating_genres(t.movies, t.ratings, t.vocab)


# --- per-genre statistics ------------------------------------------------------

def genre_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.genre_rating_stats(t.movies, t.ratings, t.vocab)


def rank_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_stats.rank_genres(genre_rating_stats_job(spark, folder))


def top_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_stats.top_genre(genre_rating_stats_job(spark, folder))


def sort_genres_within_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_stats.sort_genres_within_partitions(genre_rating_stats_job(spark, folder))


def top_movie_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.top_movie_per_genre(t.movies, t.ratings, t.vocab)


def genre_stats_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.genre_stats_by_month(t.movies, t.ratings, t.vocab)


def genre_monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.genre_monthly_trend(t.movies, t.ratings, t.vocab)


def rolling_genre_average_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.rolling_genre_average(t.movies, t.ratings, t.vocab)


def rating_histogram_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.rating_histogram_per_genre(t.movies, t.ratings, t.vocab)


def genre_median_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.genre_median_rating(t.movies, t.ratings, t.vocab)


def genre_stats_by_release_year_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.genre_stats_by_release_year(t.movies, t.ratings, t.vocab)


def genre_year_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.genre_year_rollup(t.movies, t.ratings, t.vocab)


def genre_pair_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.genre_pair_ratings(t.movies, t.ratings, t.vocab)


# --- per-movie questions -------------------------------------------------------

def movie_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return genre_stats.movie_rating_stats(t.movies, t.ratings)


def movie_max_rating_job(spark: SparkSession, folder: str, movie_id: int = DEFAULT_MOVIE_ID) -> DataFrame:
    t = _t(spark, folder)
    return movies.movie_max_rating(t.movies, t.ratings, movie_id)


def movie_max_rating_by_title_job(spark: SparkSession, folder: str, title: str = DEFAULT_TITLE) -> DataFrame:
    t = _t(spark, folder)
    return movies.movie_max_rating_by_title(t.movies, t.ratings, title)


def top_k_movies_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return movies.top_k_movies_per_genre(t.movies, t.ratings, t.vocab)


def bayesian_movie_score_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return movies.bayesian_movie_score(t.movies, t.ratings)


def unrated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return movies.unrated_movies(t.movies, t.ratings)


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return movies.orphan_ratings(t.ratings, t.movies)


def monthly_movie_chart_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monthly.monthly_movie_chart(stored(monthly.monthly_rating_counts(t.movies, t.ratings), "monthly_counts"))


# --- users -----------------------------------------------------------------------

def user_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_rating_stats(_t(spark, folder).ratings)


def rater_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.rater_retention(_t(spark, folder).ratings)


def user_genre_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return users.user_genre_profile(t.movies, t.ratings, t.vocab)


def user_top_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return users.user_top_genre(t.movies, t.ratings, t.vocab)


def user_centered_genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return users.user_centered_genre_stats(t.movies, t.ratings, t.vocab)


def genre_cohort_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and rater cohort (year of first rating): count and mean."""
    t = _t(spark, folder)
    return users.genre_cohort_ratings(t.movies, t.ratings, t.vocab)


def distinct_raters_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return users.distinct_raters_per_genre(t.movies, t.ratings, t.vocab)


def movie_similarity_top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return similarity.movie_similarity_top_k(t.movies, t.ratings)


def rater_overlap_components_job(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    t = _t(spark, folder)
    return similarity.rater_overlap_components(t.movies, t.ratings)


# --- rating log hygiene ----------------------------------------------------------

def latest_rating_per_user_movie_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.latest_rating_per_user_movie(_t(spark, folder).ratings)


def duplicate_rating_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rating_rows(_t(spark, folder).ratings)


def rating_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.rating_quality_report(t.ratings, t.movies)


# --- tags --------------------------------------------------------------------------

def tag_counts_per_movie_job(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_counts_per_movie(_t(spark, folder).tags)


def top_tags_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return tags.top_tags_per_genre(t.tags, t.movies, t.vocab)


# --- sketches and samples ----------------------------------------------------------

def approx_genre_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sketches.approx_genre_quantiles(t.movies, t.ratings, t.vocab)


def approx_distinct_raters_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sketches.approx_distinct_raters(t.movies, t.ratings, t.vocab)


def approx_heavy_hitter_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_hitter_movies(_t(spark, folder).ratings)


def stratified_rating_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sketches.stratified_rating_sample(t.movies, t.ratings, t.vocab)


# --- models ------------------------------------------------------------------------

def als_rating_model_job(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    t = _t(spark, folder)
    return models.als_rating_model(t.movies, t.ratings)


def als_top_n_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    t = _t(spark, folder)
    return models.als_top_n_recommendations(t.movies, t.ratings)


def cross_validate_rating_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every known rating with the prediction of a model that has not seen it."""
    t = _t(spark, folder)
    return models.cross_validate_rating_model(t.movies, t.ratings, new_output_dir(spark, "cross_validation"))


def user_genre_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.user_genre_clusters(t.movies, t.ratings, t.vocab)


def predict_returning_raters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast who rates again within 90 days; the forecast's error is written beside it."""
    out = new_output_dir(spark, "returning_raters")
    periods = stored(returning.rater_periods(_t(spark, folder).ratings, DEFAULT_FORECAST_DAY), "rater-periods")
    forecast = write_results(returning.predict_returning_raters(periods), f"{out}/forecast")
    write_results(returning.forecast_error(forecast), f"{out}/error")
    return forecast


def rating_history_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training table of ratings with what was known before each, written and read back."""
    t = _t(spark, folder)
    rated = stored(history.dated_catalogue_ratings(t.movies, t.ratings, t.vocab), "dated-ratings")
    return write_results(history.rating_history_features(rated), new_output_dir(spark, "rating_history_features"))


def genre_ranking_confidence_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    users = stored(confidence.users_by_genre(t.movies, t.ratings, t.vocab), "users-by-genre")
    return confidence.genre_ranking_confidence(users)


# --- end-to-end report, ingest and merges ---------------------------------------------

def rating_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answer both questions from the typed tables and write the result table."""
    t = _t(spark, folder)
    return write_rating_report(t.movies, t.ratings, t.vocab, new_output_dir(spark, "rating_report"))


def rating_report_from_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from raw CSV lines: parse, drop invalid lines, answer, write."""
    t = _t(spark, folder)
    movie_rows = valid_movie_rows(parse_movie_lines(t.movie_lines)).select("movie_id", "title", "genres")
    rating_rows = valid_rating_rows(parse_rating_lines(t.rating_lines)).select("user_id", "movie_id", "rating", "ts")
    return write_rating_report(movie_rows, rating_rows, t.vocab, new_output_dir(spark, "rating_report_from_csv"))


def distinct_genres_from_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw genre labels of the valid lines of the raw catalogue files."""
    movie_rows = valid_movie_rows(parse_movie_lines(_t(spark, folder).movie_lines))
    return catalogue.distinct_genres(movie_rows.select("movie_id", "title", "genres"))


def ingest_rating_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "ingest_rating_csv")
    return ingest.ingest_rating_csv(_t(spark, folder).rating_lines, f"{out}/ratings", f"{out}/quarantine").rows


def quarantine_rating_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "ingest_rating_csv")
    return ingest.ingest_rating_csv(_t(spark, folder).rating_lines, f"{out}/ratings", f"{out}/quarantine").quarantine


def ingest_movie_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "ingest_movie_csv")
    return ingest.ingest_movie_csv(_t(spark, folder).movie_lines, f"{out}/movies", f"{out}/quarantine").rows


def quarantine_movie_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "ingest_movie_csv")
    return ingest.ingest_movie_csv(_t(spark, folder).movie_lines, f"{out}/movies", f"{out}/quarantine").quarantine


def merge_rating_drop_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.merge_rating_drop(t.ratings, t.rating_lines, new_output_dir(spark, "merged_ratings"))


def upsert_movie_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.upsert_movie_catalogue(t.movies, t.movie_lines, new_output_dir(spark, "merged_movies"))


def refresh_genre_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both drops to the stored tables and show how each genre's ranking moved."""
    t = _t(spark, folder)
    tables = VersionedTables(spark, new_output_dir(spark, "rating_tables"))
    return refresh_genre_ranking(tables, "first", t.movies, t.ratings, t.movie_lines, t.rating_lines, t.vocab)


def publish_rating_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the data of active raters as four CSV folders and return what was published per movie."""
    t = _t(spark, folder)
    return publish_rating_dataset(t.movies, t.ratings, t.tags, t.links, new_output_dir(spark, "rating_dataset"))


def export_genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write genre statistics as a CSV folder and return them read back."""
    return write_results(genre_rating_stats_job(spark, folder), new_output_dir(spark, "genre_stats_csv"), "csv")


def write_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranked genre statistics as Parquet and return them read back."""
    return write_results(rank_genres_job(spark, folder), new_output_dir(spark, "ranked_genres"))


# --- streaming -------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    out = new_output_dir(spark, name)
    return f"{out}/table", f"{out}/checkpoint"


def streaming_genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    stream = streams.read_rating_stream(spark, stream_path(folder, "ratings"))
    return streams.streaming_genre_stats(stream, t.movies, t.vocab, *_stream_dirs(spark, "streaming_genre_stats"))


def windowed_genre_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    stream = streams.read_rating_stream(spark, stream_path(folder, "ratings"))
    return streams.windowed_genre_counts(stream, t.movies, t.vocab, *_stream_dirs(spark, "windowed_genre_counts"))


def streaming_top_movie_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    stream = streams.read_rating_stream(spark, stream_path(folder, "ratings"))
    return streams.streaming_top_movie_per_genre(
        stream, t.movies, t.vocab, *_stream_dirs(spark, "streaming_top_movie_per_genre")
    )


def streaming_rating_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    stream = streams.read_rating_stream(spark, stream_path(folder, "ratings"))
    return streams.streaming_rating_dedup(stream, *_stream_dirs(spark, "streaming_rating_dedup"))


def streaming_latest_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    stream = streams.read_rating_stream(spark, stream_path(folder, "ratings"))
    return streams.streaming_latest_rating(stream, *_stream_dirs(spark, "streaming_latest_rating"))


def restartable_rating_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = streams.read_line_stream(spark, stream_path(folder, "rating_lines"))
    out = new_output_dir(spark, "restartable_rating_ingest")
    return streams.restartable_rating_ingest(lines, f"{out}/ratings", f"{out}/quarantine", f"{out}/checkpoint")
