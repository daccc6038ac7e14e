"""Earlier-rating features, returning raters and how sure a genre's lead is."""

from __future__ import annotations

import datetime as dt

import numpy as np

from reelstats.operators import confidence, returning
from reelstats.sources.tables import RatingTables
from reelstats.sources.workspace import stored
from tests import fixtures


def test_ranges_and_leads_match_plain_redraws(spark, small_dir):
    t = RatingTables(spark, small_dir)
    users = stored(confidence.users_by_genre(t.movies, t.ratings, t.vocab), "users")
    found = {r.genre: r for r in confidence.genre_ranking_confidence(users).collect()}
    table = users.toPandas()
    genres = sorted(found)
    n, s = (table[[f"{part}_{g}" for g in genres]].to_numpy(float) for part in "ns")
    picks = np.random.default_rng(5).multinomial(len(table), np.full(len(table), 1 / len(table)), size=4000)
    with np.errstate(invalid="ignore"):
        means = np.round(picks @ s / (picks @ n), 9)
    leads = np.bincount(np.nanargmax(means, axis=1), minlength=len(genres)) / len(means)
    assert abs(sum(r.top_share for r in found.values()) - 1) < 1e-9
    for i, genre in enumerate(genres):
        row, (low, high) = found[genre], np.nanquantile(means[:, i], [0.025, 0.975])
        assert row.rating_count == n[:, i].sum() and abs(row.average_rating - s[:, i].sum() / n[:, i].sum()) < 1e-9
        assert abs(row.top_share - leads[i]) < 0.05
        if (n[:, i] > 0).sum() >= 30:
            assert max(abs(row.low - low), abs(row.high - high)) < (high - low) / 8


def test_draws_are_those_of_a_poisson_number():
    drawn = confidence.times_drawn(np.arange(2000), 1001)
    assert drawn.shape == (2000, 1001)
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.01
    assert abs(np.corrcoef(drawn[:-1].ravel(), drawn[1:].ravel())[0, 1]) < 0.01
    assert abs(np.corrcoef(drawn[:, :-1].ravel(), drawn[:, 1:].ravel())[0, 1]) < 0.01


def test_forecast_beats_the_true_share(spark, data_dir):
    ratings = RatingTables(spark, f"{data_dir}/sf0.01").ratings
    periods = stored(returning.rater_periods(ratings, dt.date(2024, 1, 1)), "periods")
    forecast = returning.predict_returning_raters(periods)
    error = returning.forecast_error(forecast).first()
    assert error.raters >= 500 and error.squared_error < error.squared_error_of_share


def test_later_ratings_do_not_change_the_forecast(spark, small_dir):
    ratings, day = RatingTables(spark, small_dir).ratings, dt.date(2024, 1, 1)
    start = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())

    def forecast(rows):
        return {r.user_id: (r.returned, r.probability) for r in returning.predict_returning_raters(stored(returning.rater_periods(rows, day), "periods")).collect()}

    whole, before = forecast(ratings), forecast(ratings.where(f"ts < {start}"))
    assert whole.keys() == before.keys() and not any(r for r, _ in before.values())
    assert all(abs(whole[u][1] - before[u][1]) < 1e-9 for u in whole)
    valid = [r for r in ratings.dropna().collect() if abs(r.rating) < float("inf")]
    back = {r.user_id for r in valid if start <= r.ts < start + 90 * 86400}
    assert whole.keys() == {r.user_id for r in valid if r.ts < start}
    assert {u for u, (r, _) in whole.items() if r} == back & whole.keys()


def test_forecast_without_anything_to_learn(spark):
    start = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = fixtures.ratings(spark, [(1, 1, 4.0, start - 1), (2, 1, 4.0, start), (3, 1, 4.0, None)])
    periods = stored(returning.rater_periods(rows, dt.date(2024, 1, 1)), "periods")
    assert [tuple(r) for r in returning.predict_returning_raters(periods).collect()] == [(1, False, 0.5)]
