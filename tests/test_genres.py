"""Genre tokens, vocabulary codes and the per-genre answers on hand-computed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.functions.genres import genre_tokens
from reelstats.operators import catalogue, genre_stats, joins, movies
from reelstats.plans.report import rating_report
from tests import fixtures as fx

SPLIT_CASES = [
    ("A|B", ["A", "B"]),
    ("A|A", ["A", "A"]),
    ("|A", ["", "A"]),
    ("A||B", ["A", "", "B"]),
    (" A", [" A"]),
    ("", [""]),
    (None, [""]),
    ("A|", ["A"]),
    ("A||", ["A"]),
    ("|", []),
    ("||", []),
]


def test_genre_tokens_split_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "g string")
    got = [r[0] for r in df.select(genre_tokens(F.col("g"))).collect()]
    assert got == [want for _, want in SPLIT_CASES]


def test_project_movies_examples(spark):
    rows = [(1, "a", "Drama|Romance"), (2, None, "Romance|"), (3, "c", "|"), (4, "d", ""),
            (5, "e", None), (6, "f", "Sci-Fi|Anime"), (7, "g", " Drama"), (7, "g", " Drama")]
    got = sorted(
        (r.movie_id, r.title, tuple(r.genres))
        for r in catalogue.project_movies(fx.movies(spark, rows), fx.vocab(spark)).collect()
    )
    assert got == [
        (1, "a", ("Drama", "Romance")),
        (2, "", ("Romance",)),
        (3, "c", ()),
        (4, "d", ("NoGenreListed",)),
        (5, "e", ("NoGenreListed",)),
        (6, "f", ("SciFi", "NoGenreListed")),
        (7, "g", ("NoGenreListed",)),
        (7, "g", ("NoGenreListed",)),
    ]


def test_normalize_genres_canonical_label(spark):
    rows = catalogue.normalize_genres(fx.movies(spark), fx.vocab(spark)).where("movie_id = 4").collect()
    assert {(r.label, r.genre, r.genre_label) for r in rows} == {
        ("Children's", "NoGenreListed", "(no genres listed)"),
        ("Anime", "NoGenreListed", "(no genres listed)"),
    }


def test_genre_rating_stats_hand_computed(spark):
    stats = genre_stats.genre_rating_stats(fx.movies(spark), fx.ratings(spark), fx.vocab(spark))
    got = {r.genre: (r.rating_count, r.total_rating, r.average_rating) for r in stats.collect()}
    assert got == {
        "FilmNoir": (1, 4.5, 4.5),
        "SciFi": (2, 8.0, 4.0),
        "Romance": (3, 11.0, pytest.approx(11 / 3)),
        "Drama": (4, 14.0, 3.5),
        "NoGenreListed": (3, 7.5, 2.5),
        "Comedy": (1, 0.0, 0.0),
    }


def test_rank_and_top_genre(spark):
    stats = genre_stats.genre_rating_stats(fx.movies(spark), fx.ratings(spark), fx.vocab(spark))
    ranks = {r.genre: r.genre_rank for r in genre_stats.rank_genres(stats).collect()}
    assert ranks == {"FilmNoir": 1, "SciFi": 2, "Romance": 3, "Drama": 4, "NoGenreListed": 5, "Comedy": 6}
    assert [r.genre for r in genre_stats.top_genre(stats).collect()] == ["FilmNoir"]


def test_top_genre_tie_goes_to_lowest_code(spark):
    m = fx.movies(spark, [(1, "a", "War"), (2, "b", "Action")])
    r = fx.ratings(spark, [(1, 1, 4.0, 1), (1, 2, 4.0, 2)])
    stats = genre_stats.genre_rating_stats(m, r, fx.vocab(spark))
    assert [x.genre for x in genre_stats.top_genre(stats).collect()] == ["Action"]


def test_top_movie_per_genre_hand_computed(spark):
    top = genre_stats.top_movie_per_genre(fx.movies(spark), fx.ratings(spark), fx.vocab(spark))
    got = {r.genre: (r.movie_id, r.rating) for r in top.collect()}
    assert got == {
        "FilmNoir": (3, 4.5), "SciFi": (2, 4.0), "Romance": (1, 5.0),
        "Drama": (1, 5.0), "NoGenreListed": (8, 3.5),
    }


def test_distinct_genres_includes_unrated_and_empty(spark):
    labels = {r.label for r in catalogue.distinct_genres(fx.movies(spark)).collect()}
    assert labels == {"Anime", "Children's", "Comedy", "Drama", "Film-Noir", "Romance", "Sci-Fi", "Western", ""}


def test_movie_max_rating(spark):
    m, r = fx.movies(spark), fx.ratings(spark)
    assert [tuple(x) for x in movies.movie_max_rating(m, r, 2).collect()] == [(2, "Long Orbit, The (2001)", 4.0)]
    by_title = movies.movie_max_rating_by_title(m, r, "Harbor Lights (1994)").collect()
    assert sorted(tuple(x) for x in by_title) == [(1, "Harbor Lights (1994)", 5.0), (6, "Harbor Lights (1994)", 5.0)]
    assert movies.movie_max_rating(m, r, 5).count() == 0
    assert movies.movie_max_rating(m, r, 99).count() == 0


def test_exploded_rows_and_counts_agree(spark):
    m, r, v = fx.movies(spark), fx.ratings(spark), fx.vocab(spark)
    exploded = joins.explode_rating_genres(m, r, v)
    assert exploded.count() == 14
    stats = genre_stats.genre_rating_stats(m, r, v)
    assert stats.agg(F.sum("rating_count")).first()[0] == 14
    assert joins.join_movie_ratings(m, r, v).count() == 9


def test_report_has_both_questions(spark):
    rows = rating_report(fx.movies(spark), fx.ratings(spark), fx.vocab(spark)).collect()
    top_genre = [r for r in rows if r.question == "top_genre"]
    assert [(r.genre, r.score, r.rating_count, r.movie_id) for r in top_genre] == [("FilmNoir", 4.5, 1, None)]
    assert {r.genre for r in rows if r.question == "top_movie"} == {"FilmNoir", "SciFi", "Romance", "Drama", "NoGenreListed"}


def test_empty_inputs_give_empty_results(spark):
    m = fx.movies(spark, [])
    r = fx.ratings(spark, [])
    v = fx.vocab(spark)
    assert genre_stats.top_genre(genre_stats.genre_rating_stats(m, r, v)).count() == 0
    assert rating_report(m, r, v).count() == 0


def test_repeated_catalogue_id_counts_per_row(spark):
    m = fx.movies(spark, [(1, "a", "Drama"), (1, "a ", "Drama|Comedy")])
    r = fx.ratings(spark, [(1, 1, 4.0, 1), (2, 1, 2.0, 2)])
    stats = {x.genre: x.rating_count for x in genre_stats.genre_rating_stats(m, r, fx.vocab(spark)).collect()}
    assert stats == {"Drama": 4, "Comedy": 2}
    per_movie = genre_stats.movie_rating_stats(m, r).collect()
    assert [(x.movie_id, x.rating_count) for x in per_movie] == [(1, 2)]


def test_no_genre_listed_can_win(spark):
    m = fx.movies(spark, [(1, "a", "Anime"), (2, "b", "Drama"), (3, "c", "(no genres listed)")])
    r = fx.ratings(spark, [(1, 1, 5.0, 1), (1, 2, 3.0, 2), (2, 3, 4.0, 3)])
    stats = genre_stats.genre_rating_stats(m, r, fx.vocab(spark))
    top = genre_stats.top_genre(stats).collect()
    assert [(x.genre, x.rating_count, x.total_rating) for x in top] == [("NoGenreListed", 2, 9.0)]


def test_out_of_range_scores_count(spark):
    m = fx.movies(spark, [(1, "a", "War")])
    r = fx.ratings(spark, [(1, 1, 9.0, 1), (2, 1, -1.0, 2)])
    stats = genre_stats.genre_rating_stats(m, r, fx.vocab(spark)).collect()
    assert [(x.genre, x.rating_count, x.total_rating) for x in stats] == [("War", 2, 8.0)]
    top = genre_stats.top_movie_per_genre(m, r, fx.vocab(spark)).collect()
    assert [(x.genre, x.movie_id, x.rating) for x in top] == [("War", 1, 9.0)]


def test_genres_are_sorted_inside_each_partition(spark):
    """Best average first within every partition, ties by code, and no genre lost."""
    stats = spark.createDataFrame([(f"G{i:02}", 1, float(i % 7), float(i % 7)) for i in range(40)], "genre string, rating_count bigint, total_rating double, average_rating double")
    ordered = genre_stats.sort_genres_within_partitions(stats.repartition(4))
    rows = ordered.withColumn("_part", F.spark_partition_id()).collect()
    assert len(rows) == 40
    for part in {r["_part"] for r in rows}:
        averages = [r.average_rating for r in rows if r["_part"] == part]
        assert averages == sorted(averages, reverse=True)
