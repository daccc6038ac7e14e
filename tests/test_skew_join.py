"""The hot-key-splitting join equals a plain join, also when one key holds most rows."""

from __future__ import annotations

import re
from collections import Counter

from reelstats.operators import joins, movies, users
from reelstats.operators.joins import heavy_keys, split_hot_key_join
from tests import fixtures as fx


def _big(spark):
    # Key 1 holds most rows, including many identical copies; key 3 has no
    # partner on the small side; a null key never matches.
    rows = [(1, i % 7) for i in range(3000)] + [(1, 0)] * 500 + [(2, i) for i in range(40)] + [(3, 1), (None, 5)]
    return spark.createDataFrame(rows, "k bigint, v bigint")


def _small(spark):
    return spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k bigint, s string")


def test_heavy_keys_bounded_and_split(spark):
    hot = {r.k: r._splits for r in heavy_keys(_big(spark), "k", split_rows=100, max_hot_keys=10).collect()}
    assert hot == {1: 35}


def test_split_join_equals_plain_join(spark):
    big, small = _big(spark), _small(spark)
    for how in ("inner", "left"):
        split = Counter(tuple(r) for r in split_hot_key_join(big, small, "k", how, split_rows=100).select("k", "v", "s").collect())
        plain = Counter(tuple(r) for r in big.join(small, "k", how).select("k", "v", "s").collect())
        assert split == plain


def test_split_join_spreads_the_hot_key(spark):
    """With a shuffle join, the hot key's rows land in several join partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        big, small = _big(spark), _small(spark)
        joined = split_hot_key_join(big, small, "k", split_rows=100).where("k = 1")
        sizes = [n for n in joined.rdd.glom().map(len).collect() if n]
        assert len(sizes) > 1
        assert max(sizes) < joined.count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_ratings_per_join_task_are_limited(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    popular = fx.ratings(spark, [(user, movie, 4.0, user) for user in range(200) for movie in (1, 99)])
    tasks = joins.task_count(popular)
    assert tasks == 40
    for found in (users.distinct_raters_per_genre(fx.movies(spark), popular, fx.vocab(spark)), movies.orphan_ratings(popular, fx.movies(spark))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"hashpartitioning\(movie_id#\d+L, _salt#\d+L, {tasks}\), REPARTITION_BY_NUM", plan)
    assert [tuple(r) for r in found.collect()] == [(99, 200, 200, 0, 199)]


def test_exploded_queries_do_not_depend_on_splitting(spark):
    m, r, v = fx.movies(spark), fx.ratings(spark), fx.vocab(spark)
    plain = Counter(tuple(x) for x in joins.explode_rating_genres(m, r, v).collect())
    split = Counter(tuple(x) for x in joins.explode_rating_genres(m, r, v, split_rows=1, max_hot_keys=1000).collect())
    assert plain == split
    a = sorted(tuple(x) for x in users.user_genre_profile(m, r, v).collect())
    b = sorted(tuple(x) for x in users.user_genre_profile(m, r, v, split_rows=1, max_hot_keys=1000).collect())
    assert a == b


def test_results_survive_repartitioning(spark, small_dir):
    from reelstats.operators import genre_stats
    from reelstats.sources.tables import RatingTables

    t = RatingTables(spark, small_dir)
    base = sorted(tuple(x) for x in genre_stats.genre_rating_stats(t.movies, t.ratings, t.vocab).collect())
    shuffled = genre_stats.genre_rating_stats(t.movies.repartition(5), t.ratings.repartition(13), t.vocab)
    assert sorted(tuple(x) for x in shuffled.collect()) == base
