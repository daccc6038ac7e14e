"""Approximate and sampled summaries checked against exact brute-force answers."""

from __future__ import annotations

from collections import Counter, defaultdict

from reelstats.operators import joins, sketches, users
from reelstats.sources.tables import RatingTables


def _exploded(spark, folder):
    t = RatingTables(spark, folder)
    return t, joins.exploded_user_ratings(t.movies, t.ratings, t.vocab).collect()


def test_quantiles_within_rank_error(spark, odd_dir):
    t, rows = _exploded(spark, odd_dir)
    values = defaultdict(list)
    for r in rows:
        values[r.genre].append(r.rating)
    result = sketches.approx_genre_quantiles(t.movies, t.ratings, t.vocab).collect()
    assert {r.genre for r in result} == set(values)
    for r in result:
        data = values[r.genre]
        n = len(data)
        assert r.rating_count == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in data
            below = sum(1 for x in data if x < v)
            at_or_below = sum(1 for x in data if x <= v)
            assert below <= (q + 0.01) * n
            assert at_or_below >= (q - 0.01) * n


def test_distinct_raters_within_five_percent(spark, odd_dir):
    t, rows = _exploded(spark, odd_dir)
    exact = defaultdict(set)
    for r in rows:
        exact[r.genre].add(r.user_id)
    approx = {r.genre: r.approx_raters for r in sketches.approx_distinct_raters(t.movies, t.ratings, t.vocab).collect()}
    assert set(approx) == set(exact)
    for g, users_of in exact.items():
        assert abs(approx[g] - len(users_of)) <= 0.05 * len(users_of)
    exact_counts = {r.genre: r.rater_count for r in users.distinct_raters_per_genre(t.movies, t.ratings, t.vocab).collect()}
    assert exact_counts == {g: len(u) for g, u in exact.items()}


def test_heavy_hitters(spark, odd_dir):
    t = RatingTables(spark, odd_dir)
    valid = joins.valid_ratings(t.ratings).select("movie_id").collect()
    counts = Counter(r.movie_id for r in valid)
    n = sum(counts.values())
    got = {r.movie_id: r.approx_count for r in sketches.approx_heavy_hitter_movies(t.ratings).collect()}
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - counts[m]) <= 0.001 * n


def test_stratified_sample(spark, odd_dir):
    t, rows = _exploded(spark, odd_dir)
    population = Counter((r.genre, r.user_id, r.movie_id, r.rating) for r in rows)
    per_genre = Counter(r.genre for r in rows)
    means = defaultdict(float)
    for r in rows:
        means[r.genre] += r.rating / per_genre[r.genre]
    sample = sketches.stratified_rating_sample(t.movies, t.ratings, t.vocab).collect()
    drawn = Counter((r.genre, r.user_id, r.movie_id, r.rating) for r in sample)
    assert all(drawn[k] <= population[k] for k in drawn)
    sizes = Counter(r.genre for r in sample)
    assert sizes == {g: min(1000, n) for g, n in per_genre.items()}
    for g, n in per_genre.items():
        if n >= 1000:
            mean = sum(r.rating for r in sample if r.genre == g) / 1000
            assert abs(mean - means[g]) <= 0.15
