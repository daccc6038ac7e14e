"""Raw CSV line parsing: fields, quoting, validation and quarantine reasons.

All lines below are made up for the tests.
"""

from __future__ import annotations

from reelstats.plans.ingest import ingest_movie_csv, ingest_rating_csv, merge_rating_rows, upsert_movie_rows
from reelstats.sources.csv_lines import parse_movie_lines, parse_rating_lines
from reelstats.sources.csv_files import read_movie_csv_files, read_rating_csv_files

RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "1,10,4.5,1000",
    "2,10,\"4.0\",1001",
    "3,10,4.5,notatime",
    "4,10,4.5,",
    "5,10,45,2022-01-01",
    "-6,0010,1e0,12",
    "",
    "userId,movieId,rating,timestamp",
    "x7,10,4.0,1",
    "8,,4.0,1",
    "9,10,NaN,1",
    "10,10,Infinity,1",
    "11,10,four,1",
    "12,10,\"4,5\",1",
    "13,10,4.0",
    "14,10,4.0,1,extra",
    "15,10, 4.0,1",
    "16,99999999999999999999,4.0,1",
    "17,10,4.0d,1",
    "1,10,4.5,1000",
]


def _lines(spark, rows, name):
    data = [(i, name, i, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no bigint, line string")


def test_rating_lines_valid_rows(spark):
    parsed = parse_rating_lines(_lines(spark, RATING_LINES, "r.csv"))
    valid = sorted(
        (r.line_id, r.user_id, r.movie_id, r.rating, r.ts) for r in parsed.where("reason is null").collect()
    )
    assert valid == [
        (1, 1, 10, 4.5, 1000),
        (2, 2, 10, 4.0, 1001),
        (3, 3, 10, 4.5, None),
        (4, 4, 10, 4.5, None),
        (5, 5, 10, 45.0, None),
        (6, -6, 10, 1.0, 12),
        (20, 1, 10, 4.5, 1000),
    ]


def test_rating_lines_reasons(spark):
    parsed = parse_rating_lines(_lines(spark, RATING_LINES, "r.csv"))
    reasons = {r.line_id: r.reason for r in parsed.where("reason is not null").collect()}
    assert reasons == {
        7: "field_count", 8: "bad_user_id", 9: "bad_user_id", 10: "bad_movie_id", 11: "bad_rating",
        12: "bad_rating", 13: "bad_rating", 14: "bad_rating", 15: "field_count", 16: "field_count",
        17: "bad_rating", 18: "bad_movie_id", 19: "bad_rating",
    }
    assert parsed.where("line_no = 0").count() == 0


MOVIE_LINES = [
    "movieId,title,genres",
    '1,"Say ""When"", Now (1999)",Comedy',
    "2,Plain (2000),Drama|",
    "3,,",
    '4,"Open quote (2001),Drama',
    "5,Too,Many,Fields",
    "x6,Bad id,Drama",
    "",
    "7,Short",
    "8, Spaced title ,Drama| Romance",
]


def test_movie_lines(spark):
    parsed = parse_movie_lines(_lines(spark, MOVIE_LINES, "m.csv"))
    valid = sorted((r.movie_id, r.title, r.genres) for r in parsed.where("reason is null").collect())
    assert valid == [
        (1, 'Say "When", Now (1999)', "Comedy"),
        (2, "Plain (2000)", "Drama|"),
        (3, "", ""),
        (8, " Spaced title ", "Drama| Romance"),
    ]
    reasons = {r.line_id: r.reason for r in parsed.where("reason is not null").collect()}
    assert reasons == {4: "unclosed_quote", 5: "field_count", 6: "bad_movie_id", 7: "field_count", 8: "field_count"}


def test_ingest_covers_every_line_once(spark, scratch):
    lines = _lines(spark, RATING_LINES, "r.csv")
    result = ingest_rating_csv(lines, f"{scratch}/rows", f"{scratch}/quarantine")
    ids = [r.line_id for r in result.rows.collect()] + [r.line_id for r in result.quarantine.collect()]
    assert sorted(ids) == list(range(1, len(RATING_LINES)))
    movies = ingest_movie_csv(_lines(spark, MOVIE_LINES, "m.csv"), f"{scratch}/m", f"{scratch}/mq")
    assert movies.rows.count() + movies.quarantine.count() == len(MOVIE_LINES) - 1


def test_csv_files_match_line_parser(spark, scratch):
    for name, rows, reader, parse, cols in [
        ("ratings.csv", RATING_LINES, read_rating_csv_files, parse_rating_lines, ["user_id", "movie_id", "rating"]),
        ("movies.csv", MOVIE_LINES, read_movie_csv_files, parse_movie_lines, ["movie_id", "title", "genres"]),
    ]:
        path = f"{scratch}/{name}"
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
        from_files = sorted(tuple(r) for r in reader(spark, path).select(*cols).collect())
        from_lines = sorted(
            tuple(r) for r in parse(_lines(spark, rows, name)).where("reason is null").select(*cols).collect()
        )
        assert from_files == from_lines


def test_merge_rating_rows_order_and_idempotence(spark):
    stored = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 2, 2.0, None), (2, 1, 5.0, 30), (3, 3, float("nan"), 50)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    drop = spark.createDataFrame(
        [(1, 1, 1.0, 10), (1, 2, 1.0, None), (2, 1, 1.0, 20), (3, 3, 2.0, None)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    merged = merge_rating_rows(stored, drop)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, 1, 1.0, 10), (1, 2, 1.0, None), (2, 1, 5.0, 30), (3, 3, 2.0, None)]
    again = sorted(tuple(r) for r in merge_rating_rows(merged, drop).collect())
    assert again == got


def test_upsert_movie_rows(spark):
    catalogue = spark.createDataFrame(
        [(1, "B", "Drama"), (1, "A", None), (1, "A", "Comedy"), (2, None, "War"), (2, "Z", None), (3, "x", "y")],
        "movie_id bigint, title string, genres string",
    )
    drop = spark.createDataFrame(
        [(3, "new", "War", "f1.csv", 5), (3, "newer", "War", "f2.csv", 1), (4, "four", "", "f1.csv", 2)],
        "movie_id bigint, title string, genres string, file_name string, line_no bigint",
    )
    got = sorted(tuple(r) for r in upsert_movie_rows(catalogue, drop).collect())
    assert got == [
        (1, "A", "Comedy", "catalogue"),
        (2, "Z", None, "catalogue"),
        (3, "newer", "War", "drop"),
        (4, "four", "", "drop"),
    ]


def test_csv_file_counts_do_not_depend_on_projection(spark, scratch):
    path = f"{scratch}/ratings.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(RATING_LINES) + "\n")
    df = read_rating_csv_files(spark, path)
    counts = {df.count(), df.select("user_id").count(), df.select("rating").count(), len(df.collect())}
    assert counts == {7}


def test_very_long_quoted_title_and_control_characters(spark):
    title = "x" * 50_000 + '""' * 20_000
    lines = [(1, "f", 1, f'7,"{title}",War'), (2, "f", 2, "8\r,Foo,War"), (3, "f", 3, "9\n,Foo,War")]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no bigint, line string")
    parsed = {r.line_id: (r.movie_id, r.title, r.reason) for r in parse_movie_lines(df).collect()}
    assert parsed[1] == (7, title.replace('""', '"'), None)
    assert parsed[2][2] == parsed[3][2] == "bad_movie_id"
