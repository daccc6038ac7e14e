"""The rating report from CSV files on disk, with answers worked out by hand."""

from __future__ import annotations

from reelstats.plans.report import write_rating_report_from_files


def test_report_from_a_file_and_a_folder(spark, tmp_path):
    movies = tmp_path / "movies.csv"
    movies.write_text('movieId,title,genres\n1,"Rain, The (1999)",Drama|War\n2,Sun (2001),Drama\nx,Bad,War\n3,"Open,War\n')
    ratings = tmp_path / "ratings"
    ratings.mkdir()
    (ratings / "a.csv").write_text("userId,movieId,rating,timestamp\n1,1,4.0,10\n1,2,5.0,never\n")
    (ratings / "b.csv").write_text("userId,movieId,rating,timestamp\n2,2,1.0,11\n2,1,NaN,12\n3,1,5.0\n2,3,5.0,9\n")
    vocab = spark.createDataFrame([("Drama", "Drama"), ("War", "War")], "label string, code string")
    report = write_rating_report_from_files(spark, str(movies), str(ratings), vocab, str(tmp_path / "out"))
    assert {tuple(r) for r in report.collect()} == {
        ("top_genre", "War", None, None, 4.0, 1),
        ("top_movie", "Drama", 2, "Sun (2001)", 5.0, None),
        ("top_movie", "War", 1, "Rain, The (1999)", 4.0, None),
    }
