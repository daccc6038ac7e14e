"""Small hand-built tables with edge cases, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOCAB_ROWS = [
    ("Action", "Action"), ("Adventure", "Adventure"), ("Animation", "Animation"), ("Children", "Children"),
    ("Comedy", "Comedy"), ("Crime", "Crime"), ("Documentary", "Documentary"), ("Drama", "Drama"),
    ("Fantasy", "Fantasy"), ("Film-Noir", "FilmNoir"), ("Horror", "Horror"), ("IMAX", "IMAX"),
    ("Musical", "Musical"), ("Mystery", "Mystery"), ("Romance", "Romance"), ("Sci-Fi", "SciFi"),
    ("Thriller", "Thriller"), ("War", "War"), ("Western", "Western"), ("(no genres listed)", "NoGenreListed"),
]

# Catalogue rows: a quoted comma, a code that differs from its label, unknown
# labels, a trailing pipe, an empty genre field and doubled quotes.
MOVIE_ROWS = [
    (1, "Harbor Lights (1994)", "Drama|Romance"),
    (2, "Long Orbit, The (2001)", "Sci-Fi|Drama"),
    (3, "Été noir (1958)", "Film-Noir"),
    (4, "Paper Kite (2010)", "Children's|Anime"),
    (5, "Unseen (2015)", "Western"),
    (6, "Harbor Lights (1994)", "Romance|"),
    (7, 'Say "When", Now (1999)', "Comedy"),
    (8, "Blank Reel (2003)", ""),
]

# Ratings: an orphan (movie 99), a zero score, repeated identical rows and
# invalid rows (null ids, null, NaN and infinite scores).
RATING_ROWS = [
    (1, 1, 5.0, 1000), (2, 1, 1.0, 1001), (1, 2, 4.0, 1002), (2, 2, 4.0, 1003),
    (1, 3, 4.5, None), (1, 4, 2.0, 1005), (3, 6, 5.0, 1006), (3, 7, 0.0, 1007),
    (3, 8, 3.5, 1008), (3, 99, 5.0, 1009),
    (None, 2, 0.5, 1010), (4, None, 0.5, 1011), (4, 2, None, 1012),
    (4, 2, float("nan"), 1013), (4, 2, float("inf"), 1014), (4, 2, float("-inf"), 1015),
]


def vocab(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VOCAB_ROWS, "label string, code string")


def movies(spark: SparkSession, rows=MOVIE_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, "movie_id bigint, title string, genres string")


def ratings(spark: SparkSession, rows=RATING_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
