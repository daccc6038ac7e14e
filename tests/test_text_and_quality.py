"""Title years, tag normalisation and the rating quality report on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.functions.text import clean_title, normalize_tag, release_year
from reelstats.operators import catalogue, tags
from tests import fixtures as fx


def test_release_year_rules(spark):
    cases = [
        ("Quiet Harbor, The (1987)", "Quiet Harbor, The", 1987),
        ("  Padded (2001)  ", "Padded", 2001),
        ("Range (1999-2003)", "Range", 1999),
        ("Inner (Other) Title (2010)", "Inner (Other) Title", 2010),
        ("No Year", "No Year", None),
        ("Short Year (99)", "Short Year (99)", None),
        ("Year Not Last (2001) Extra", "Year Not Last (2001) Extra", None),
        ("(2005)", "", 2005),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "title string")
    got = df.select(clean_title(F.col("title")), release_year(F.col("title"))).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in cases]


def test_release_year_from_title_keeps_rows(spark):
    rows = catalogue.release_year_from_title(fx.movies(spark)).collect()
    assert len(rows) == len(fx.MOVIE_ROWS)


def test_tag_normalisation(spark):
    cases = [("  Cult   Classic ", "cult classic"), ("VISUALLY STUNNING", "visually stunning"),
             ("\tÉté Noir", "été noir"), ("   ", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "tag string")
    assert [r[0] for r in df.select(normalize_tag(F.col("tag"))).collect()] == [c[1] for c in cases]


def test_tag_counts(spark):
    rows = [(1, 10, "Cult  classic", 1), (2, 10, "cult classic ", 2), (1, 10, "CULT CLASSIC", 3), (1, 10, " ", 4)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, tag string, ts bigint")
    got = [tuple(r) for r in tags.tag_counts_per_movie(df).collect()]
    assert got == [(10, "cult classic", 3, 2)]
