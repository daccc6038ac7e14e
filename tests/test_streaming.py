"""Streaming pipelines: the final tables equal the batch answers, also across a restart.

The rating log is split into several files that land in a watched folder in
two waves; the second run reuses the first run's checkpoint.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.operators import genre_stats
from reelstats.plans import jobs
from reelstats.sources.csv_lines import parse_rating_lines, valid_rating_rows
from reelstats.sources.tables import RatingTables
from reelstats.sources.versions import VersionedTables
from reelstats.streaming import ratings as streams
from tests import fixtures


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder`` (one sub-write per part)."""
    split = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        split.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _two_waves(spark, t, scratch):
    ratings = t.ratings
    source = f"{scratch}/landing"
    first, second = ratings.randomSplit([0.5, 0.5], seed=3)
    _land(first, source, 2)
    return source, second


def _counter(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_genre_stats_and_top_movie_across_restart(spark, small_dir, scratch):
    t = RatingTables(spark, small_dir)
    source, second = _two_waves(spark, t, scratch)
    out = {name: (f"{scratch}/{name}/table", f"{scratch}/{name}/checkpoint") for name in ("stats", "top", "win")}

    def run():
        s = streams.streaming_genre_stats(streams.read_rating_stream(spark, source, files_per_trigger=1), t.movies, t.vocab, *out["stats"])
        b = streams.streaming_top_movie_per_genre(streams.read_rating_stream(spark, source), t.movies, t.vocab, *out["top"])
        w = streams.windowed_genre_counts(streams.read_rating_stream(spark, source), t.movies, t.vocab, *out["win"])
        return s, b, w

    run()
    _land(second, source, 2)
    stats, top, windows = run()
    cols = ["genre", "rating_count", "total_rating"]
    expected = genre_stats.genre_rating_stats(t.movies, t.ratings, t.vocab)
    got = {r.genre: (r.rating_count, round(r.total_rating, 6)) for r in stats.collect()}
    want = {r.genre: (r.rating_count, round(r.total_rating, 6)) for r in expected.select(*cols).collect()}
    assert got == want
    assert _counter(top, ["genre", "movie_id", "title", "rating"]) == _counter(
        genre_stats.top_movie_per_genre(t.movies, t.ratings, t.vocab), ["genre", "movie_id", "title", "rating"]
    )
    assert windows.agg(F.sum("rating_count")).first()[0] == expected.agg(F.sum("rating_count")).first()[0] - (
        genre_stats.genre_bucket_totals(t.movies, t.ratings.where("ts is null"), t.vocab).agg(F.sum("n")).first()[0] or 0
    )


def test_dedup_compares_with_its_table_and_not_with_a_state_store(spark, scratch):
    source, place = f"{scratch}/landing", (f"{scratch}/table", f"{scratch}/checkpoint")
    rows = [(1, 1, 4.0, None), (1, 1, 4.0, None), (1, 1, 4.0, 5), (2, 1, float("nan"), 5)]
    for more in ([], [(3, 1, 4.0, None), (1, 1, 4.5, None)]):
        fixtures.ratings(spark, rows + more).write.mode("append").parquet(source)
        found = streams.streaming_rating_dedup(streams.read_rating_stream(spark, source), *place)
        assert _counter(found, ["user_id", "movie_id", "rating", "ts"]) == Counter({(1, 1, 4.0, None): 1, (1, 1, 4.0, 5): 1} | {r: 1 for r in more})
    assert not os.path.exists(f"{place[1]}/state")


def test_restartable_ingest_writes_each_line_once(spark, small_dir, scratch):
    t = RatingTables(spark, small_dir)
    lines = t.rating_lines
    source = f"{scratch}/drops"
    files = [r.file_name for r in lines.select("file_name").distinct().collect()]
    half = len(files) // 2 or 1
    for name in files[:half]:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(source)
    dirs = (f"{scratch}/ingest/table", f"{scratch}/ingest/quarantine", f"{scratch}/ingest/checkpoint")
    streams.restartable_rating_ingest(streams.read_line_stream(spark, source), *dirs)
    for name in files[half:]:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(source)
    result = streams.restartable_rating_ingest(streams.read_line_stream(spark, source, files_per_trigger=1), *dirs)
    cols = ["line_id", "user_id", "movie_id", "rating", "ts"]
    assert _counter(result, cols) == _counter(valid_rating_rows(parse_rating_lines(lines)), cols)
    assert result.count() == result.select("line_id").distinct().count()
    assert os.path.isdir(dirs[1])


@pytest.mark.parametrize("in_parts", [False, True])
def test_jobs_stream_a_table_that_is_a_file_or_a_folder(spark, small_dir, scratch, in_parts):
    folder = scratch if in_parts else small_dir
    for name in ("ratings", "movies", "genre_vocab") if in_parts else ():
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    streamed, whole = jobs.streaming_rating_dedup_job(spark, folder), jobs.drop_invalid_ratings_job(spark, folder)
    assert streamed.count() == whole.distinct().count() > 0
    assert jobs.streaming_genre_stats_job(spark, folder).count() == jobs.genre_rating_stats_job(spark, folder).count() > 0


def test_windows_leave_out_timestamps_beyond_the_calendar(spark, scratch):
    rows = [(1, 1, 4.0, 86_400), (2, 1, 2.0, 172_799), (3, 1, 5.0, 1_700_000_000_000_000), (4, 1, 5.0, -(2**63)), (5, 1, 5.0, None)]
    fixtures.ratings(spark, rows).write.parquet(f"{scratch}/landing")
    stream = streams.read_rating_stream(spark, f"{scratch}/landing")
    found = streams.windowed_genre_counts(stream, fixtures.movies(spark), fixtures.vocab(spark), f"{scratch}/table", f"{scratch}/checkpoint")
    assert {(r.genre, r.window_start.isoformat(), r.rating_count, r.average_rating) for r in found.collect()} == {
        (genre, "1970-01-02T00:00:00", 2, 3.0) for genre in ("Drama", "Romance")
    }


@pytest.mark.parametrize("entered", [False, True])
def test_a_stop_inside_a_batch_changes_nothing(spark, scratch, monkeypatch, entered):
    """The first run stops in its second batch, before or after the batch's table is entered in the log."""
    waves = [[(1, 1, 4.0, 10), (2, 1, 2.0, 10)], [(1, 1, 1.0, 20), (3, 1, 5.0, 5)], [(2, 1, 3.0, 9)]]
    for rows in waves:
        fixtures.ratings(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    enter = VersionedTables._enter

    def stopping(self, run, step, *rest):
        if run.endswith("1"):
            if entered:
                enter(self, run, step, *rest)
            raise RuntimeError("stopped")
        enter(self, run, step, *rest)

    def run():
        source = lambda: streams.read_rating_stream(spark, f"{scratch}/landing", files_per_trigger=1)
        stats = lambda: streams.streaming_genre_stats(source(), fixtures.movies(spark), fixtures.vocab(spark), f"{scratch}/s", f"{scratch}/sc")
        latest = lambda: streams.streaming_latest_rating(source(), f"{scratch}/l", f"{scratch}/lc", parts=3)
        return stats, latest

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "_enter", stopping)
        for job in run():
            with pytest.raises(Exception, match="stopped"):
                job()
    stats, latest = (job() for job in run())
    assert {tuple(r) for r in stats.collect()} == {(genre, 5, 15.0, 3.0) for genre in ("Drama", "Romance")}
    assert {tuple(r) for r in latest.collect()} == {(1, 1, 1.0, 20), (2, 1, 2.0, 10), (3, 1, 5.0, 5)}


def test_few_changes_leave_most_parts_where_they_are(spark, scratch):
    fixtures.ratings(spark, [(user, 1, 3.0, 10) for user in range(200)]).write.parquet(f"{scratch}/landing")
    run = lambda: streams.streaming_latest_rating(streams.read_rating_stream(spark, f"{scratch}/landing"), f"{scratch}/table", f"{scratch}/checkpoint", parts=8)
    before = set(run().inputFiles())
    assert set(run().inputFiles()) == before
    fixtures.ratings(spark, [(7, 1, 5.0, 11)]).write.mode("append").parquet(f"{scratch}/landing")
    after = run()
    assert len(before) == 8 and len(before - set(after.inputFiles())) == 1
    assert after.count() == 200 and after.where("user_id = 7").first()["rating"] == 5.0
