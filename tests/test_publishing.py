"""The published rating files: who is in them, what they hold and how they are ordered (made-up tables)."""

from __future__ import annotations

import csv
from pathlib import Path

from reelstats.plans.publish import anonymous_ids, publish_rating_dataset
from tests import fixtures


def read_files(folder: str, header: list[str]) -> list[list[str]]:
    """All rows of the part files in order; each file must start with the header."""
    rows = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            first, *rest = csv.reader(file)
        assert first == header
        rows += rest
    return rows


def test_files_match_each_other(spark, scratch):
    movies = fixtures.movies(spark, [
        (1, " Harbor, The (1994) ", "Drama"), (1, None, "Action"), (2, None, None), (3, 'Say "When"\n(1999)', ""), (4, "Unrated", "War"), (5, "B", None), (5, "B", "War"),
    ])
    ratings = fixtures.ratings(spark, [
        (70, 1, 4.0, 10), (70, 1, 2.0, 11), (70, 1, 3.0, 11), (70, 2, 5.0, 10),  # two movies, the latest and higher rating of one
        (80, 1, 0.5, 10), (80, 5, 1.0, 10),
        (90, 1, 1.0, 10), (90, 99, 1.0, 10), (90, 2, 0.0, 10), (90, 3, 4.2, 10), (90, 5, 5.0, None),  # one usable movie
        (None, 1, 1.0, 10),
    ])
    tags = spark.createDataFrame(
        [(70, 3, " slow, sad ", 12), (70, 3, " slow, sad ", 12), (70, 3, "  ", 12), (70, 3, None, 12), (70, 99, "lost", 12), (90, 4, "hidden", 12)],
        "user_id bigint, movie_id bigint, tag string, ts bigint",
    )
    links = spark.createDataFrame([(1, 501, 601), (3, None, 603), (4, 504, 604)], "movie_id bigint, imdb_id bigint, tmdb_id bigint")
    published = sorted(tuple(r) for r in publish_rating_dataset(movies, ratings, tags, links, scratch, min_movies=2).collect())
    assert published == [
        (1, " Harbor, The (1994) ", "Drama", 501, 601, 2, 1.75, 0),
        (2, "", "", None, None, 1, 5.0, 0),
        (3, 'Say "When"\n(1999)', "", None, 603, 0, None, 2),
        (5, "B", "War", None, None, 1, 1.0, 0),
    ]
    rated = read_files(f"{scratch}/ratings", ["userId", "movieId", "rating", "timestamp"])
    first = [["1", "3.0", "11"], ["2", "5.0", "10"]]
    second = [["1", "0.5", "10"], ["5", "1.0", "10"]]
    user = "1" if rated[0][1:] == first[0] else "2"
    other = "2" if user == "1" else "1"
    assert rated == sorted([[user, *r] for r in first] + [[other, *r] for r in second])
    assert read_files(f"{scratch}/tags", ["userId", "movieId", "tag", "timestamp"]) == [[user, "3", " slow, sad ", "12"]] * 2
    assert read_files(f"{scratch}/movies", ["movieId", "title", "genres"]) == [[str(r[0]), *r[1:3]] for r in published]
    assert read_files(f"{scratch}/links", ["movieId", "imdbId", "tmdbId"]) == [["1", "501", "601"], ["2", "", ""], ["3", "", "603"], ["5", "", ""]]


def test_new_ids_are_dense_and_differ_between_calls(spark):
    users = spark.range(1, 501).withColumnRenamed("id", "user_id")
    runs = [{r.user_id: r.new_id for r in anonymous_ids(users).collect()} for _ in range(2)]
    for ids in runs:
        assert sorted(ids) == sorted(ids.values()) == list(range(1, 501))
        assert sum(old == new for old, new in ids.items()) < 25
    assert runs[0] != runs[1]
