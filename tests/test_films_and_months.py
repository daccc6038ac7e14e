"""Duplicate films, monthly charts, rater retention and the nightly refresh on hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from reelstats.operators import films, monthly
from reelstats.plans.refresh import refresh_genre_ranking
from reelstats.sources import versions
from reelstats.sources.versions import VersionedTables
from reelstats.sources.workspace import stored
from tests import fixtures


def seconds(text: str) -> int:
    return int(dt.datetime.fromisoformat(f"{text}T12:00+00:00").timestamp())


def test_films_are_connected_through_any_key(spark, scratch):
    movies = fixtures.movies(spark, [
        (1, "Harbor (1994)", None), (2, " Harbor (1994)\t", None), (3, "Harbour", None), (4, "harbor (1994)", None),
        (5, "Untitled", None), (6, "Untitled", None), (7, "Saga (1994-1999)", None), (8, "Saga (1994-1999)", None), (9, None, None), (10, None, None), (1, "Old Harbor (1990)", None), (11, "Old Harbor (1990)", None),
    ])
    # 2 and 3 share an id at one database, 3 and 5 at the other. Id 99 is not in the catalogue and joins nothing.
    links = spark.createDataFrame([(2, 70, None), (3, 70, 800), (5, None, 800), (99, 71, 801), (9, 71, None), (10, None, 801)], "movie_id bigint, imdb_id bigint, tmdb_id bigint")
    ratings = fixtures.ratings(spark, [(1, 1, 4.0, 1), (1, 1, 4.0, 1), (2, 5, 1.0, None), (3, 8, 2.0, 1), (4, 99, 5.0, 1), (5, 2, float("nan"), 1)])
    found = {r.movie_id: tuple(r)[1:] for r in films.combine_duplicate_films(movies, links, ratings, f"{scratch}/films").collect()}
    harbor = (1, 3, 3.0)
    assert found == {1: harbor, 2: harbor, 3: harbor, 5: harbor, 11: harbor, 4: (4, 0, None), 6: (6, 0, None), 7: (7, 1, 2.0), 8: (7, 1, 2.0), 9: (9, 0, None), 10: (10, 0, None)}
    assert {(r.movie_id, r.film_id) for r in spark.read.parquet(f"{scratch}/films").collect()} == {(m, f[0]) for m, f in found.items()}


def test_a_key_of_very_many_ids_is_split(spark):
    movies = fixtures.movies(spark, [(i, "Same (2000)", None) for i in range(1, 301)])
    no_links = spark.createDataFrame([], "movie_id bigint, imdb_id bigint, tmdb_id bigint")
    assert {r.film_id for r in films.film_ids(movies, no_links, split_rows=20).collect()} == {1}


def test_previous_ranks_go_beyond_the_chart(spark):
    movies = fixtures.movies(spark, [(i, "x", None) for i in range(1, 31)])
    january, february = seconds("2020-01-15"), seconds("2020-02-29")
    # In January movie i has 31 - i ratings for i up to 20 and one beyond, in February only 17, 25 and 30 are rated.
    rows = [(u, i, 3.0, january) for i in range(1, 31) for u in range(31 - i if i <= 20 else 1)]
    rows += [(1, 30, 3.0, february), (2, 30, 1.0, february), (1, 25, 3.0, february), (1, 17, 3.0, february), (1, 999, 3.0, february), (1, 1, 3.0, None)]
    counts = stored(monthly.monthly_rating_counts(movies, fixtures.ratings(spark, rows)), "counts")
    chart = sorted(tuple(r) for r in monthly.monthly_movie_chart(counts).collect())
    first, second = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert chart == [(first, i, i, 31 - i, None) for i in range(1, 11)] + [(second, 1, 30, 2, 30), (second, 2, 17, 1, 17), (second, 3, 25, 1, 25)]


def test_retention_of_two_cohorts(spark):
    rows = [(1, "2019-12-31"), (1, "2020-02-01"), (1, "2020-02-02"), (2, "2019-12-01"), (3, "2020-01-01"), (3, "2021-01-31")]
    rows = [(u, 1, 3.0, seconds(day)) for u, day in rows] + [(2, 1, 3.0, None), (4, 1, None, seconds("2020-01-01"))]
    found = sorted(tuple(r) for r in monthly.rater_retention(fixtures.ratings(spark, rows)).collect())
    december, january = dt.date(2019, 12, 1), dt.date(2020, 1, 1)
    assert found == [(december, 0, 2, 2, 1.0), (december, 2, 1, 2, 0.5), (january, 0, 1, 1, 1.0), (january, 12, 1, 1, 1.0)]


class Stopped(Exception):
    """Stands for a run that is killed."""


def lines(spark, *texts):
    return spark.createDataFrame([(i, "drop.csv", i, t) for i, t in enumerate(["header", *texts])], "line_id bigint, file_name string, line_no bigint, line string")


@pytest.fixture
def drop(spark):
    movie_lines = lines(spark, "1,Harbor Lights (1994),Western", "20,New (2020),Comedy", "x,Bad (1990),Drama")
    rating_lines = lines(spark, "1,1,0.5,2000", "2,1,5.0,900", "7,20,5.0,1", "7,20,oops,1")
    return fixtures.movies(spark), fixtures.ratings(spark), movie_lines, rating_lines, fixtures.vocab(spark)


def test_refresh_moves_the_ranking_and_repeats_without_change(spark, scratch, drop):
    tables = VersionedTables(spark, scratch + "/store")
    found = {r.genre: tuple(r)[1:] for r in refresh_genre_ranking(tables, "monday", *drop).collect()}
    # Movie 1 turns from Drama and Romance into a Western; its rating by user 1 is replaced, that by user 2 is newer.
    assert found["Western"] == (0, None, None, 2, 0.75, 7) and found["Romance"] == (3, 11 / 3, 3, 1, 5.0, 1)
    assert found["Comedy"] == (1, 0.0, 6, 2, 2.5, 5)
    assert tables.table("monday", "rejected_movie_lines").count() == tables.table("monday", "rejected_rating_lines").count() == 1
    again = refresh_genre_ranking(tables, "tuesday", *drop).collect()
    assert tables.current_run() == "tuesday"
    assert all(tuple(r)[1:4] == tuple(r)[4:] for r in again) and {r.genre: r.new_count for r in again} == {g: f[3] for g, f in found.items() if f[3]}
    assert {r.genre: tuple(r)[1:] for r in refresh_genre_ranking(tables, "monday", *drop).collect()} == found


def test_refresh_goes_on_after_a_stop(spark, scratch, drop, monkeypatch):
    expected = sorted(refresh_genre_ranking(VersionedTables(spark, scratch + "/whole"), "run", *drop).collect())
    tables = VersionedTables(spark, scratch + "/store")
    enter, left = VersionedTables._enter, 0

    def stop_before(self, *entry):
        nonlocal left
        if left == 0:
            raise Stopped
        left -= 1
        enter(self, *entry)

    monkeypatch.setattr(versions.VersionedTables, "_enter", stop_before)
    stops = 0
    while True:  # every call finishes one more step and is stopped after the next table is written
        left = 1
        try:
            found = refresh_genre_ranking(tables, "run", *drop)
            break
        except Stopped:
            stops += 1
            assert tables.current_run() is None
    assert stops == 9 and sorted(found.collect()) == expected and tables.current_run() == "run"


def test_links_between_ids_are_found_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(films, "connected_components", lambda nodes, edges, find=films.connected_components: seen.extend((nodes, edges)) or find(nodes, edges))
    movies = fixtures.movies(spark, [(1, "A (1990)", None), (2, "A (1990)", None), (3, "B (1990)", None)])
    links = spark.createDataFrame([(2, 7, None), (3, 7, None)], "movie_id bigint, imdb_id bigint, tmdb_id bigint")
    assert {(r.movie_id, r.film_id) for r in films.film_ids(movies, links).collect()} == {(1, 1), (2, 1), (3, 1)}
    assert all(table.inputFiles() for table in seen)  # read from storage, not worked out again for each use
