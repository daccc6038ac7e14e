"""Physical plan checks: no Python in the hot path, no nested-loop joins, pushdown reaches the scan."""

from __future__ import annotations

import pytest

from reelstats.plans import jobs
from reelstats.plans.ingest import merge_rating_rows
from tests import fixtures

PLAN_JOBS = [
    "genre_rating_stats", "top_movie_per_genre", "explode_rating_genres", "join_movie_ratings",
    "user_genre_profile", "top_k_movies_per_genre", "genre_median_rating", "rolling_genre_average",
    "rating_quality_report", "latest_rating_per_user_movie", "genre_cooccurrence",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_or_nested_loops(spark, small_dir, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_movie_filter_reaches_both_scans(spark, small_dir):
    plan = _plan(jobs.movie_max_rating_job(spark, small_dir, 2))
    assert plan.count("EqualTo(movie_id,2)") >= 2


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.genre_rating_stats_job(spark, small_dir))
    assert "ts:bigint" not in plan


@pytest.mark.parametrize("name", ["top_k_movies_per_genre", "stratified_rating_sample", "top_tags_per_genre"])
def test_top_k_is_limited_before_the_shuffle(spark, small_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_best_movie_needs_no_window(spark, small_dir):
    plan = _plan(jobs.top_movie_per_genre_job(spark, small_dir))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_latest_rating_uses_hash_aggregation(spark, small_dir):
    # Hash tables of all pairs took several gigabytes in one task; a sort can go to disk.
    plan = _plan(jobs.latest_rating_per_user_movie_job(spark, small_dir))
    assert "HashAggregate" not in plan
    assert "partial_max" in plan and plan.count("Exchange hashpartitioning") == 1


def test_merged_ratings_need_no_hash_tables(spark):
    plan = _plan(merge_rating_rows(fixtures.ratings(spark), fixtures.ratings(spark)))
    assert "HashAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
