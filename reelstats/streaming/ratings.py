"""Structured Streaming pipelines over the rating log.

Ratings are read as a stream of Parquet files; the catalogue and vocabulary
are static tables. Every pipeline keeps its progress in a checkpoint folder, so
a stopped query restarted with the same folders continues where it stopped.

The genre pipelines reduce each micro-batch to one row per movie before they
join the catalogue, and merge the outcome with the totals of the batch before.
The totals of a batch are written under its number and never changed: a batch
that runs again after a stop starts from the same totals as the first time, so
nothing is lost or counted twice. A table and its checkpoint belong together;
to start anew, take a new folder for both.

Nothing is dropped for lateness: no pipeline sets a watermark. Totals are
bounded by genres (and days), not by ratings; what deduplication compares with
grows with distinct rows, which exact answers require.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.functions.ratings import recency_key
from reelstats.operators.catalogue import movie_code_rows
from reelstats.operators.joins import task_count, valid_ratings
from reelstats.sources.csv_lines import parse_rating_lines, rejected_lines, valid_rating_rows
from reelstats.sources.tables import SCHEMAS
from reelstats.sources.versions import VersionedTables

# Timestamps hold microseconds in 64 bits; a day's window must end within them.
LAST_SECOND = 2**63 // 1_000_000 - 86_400
RATING_KEY = ("user_id", "movie_id", "rating", "ts")


def _file_stream(
    spark: SparkSession, schema: str, source_dir: str, file_glob: str | None, files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(source_dir)


def read_rating_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Ratings (user_id, movie_id, rating, ts) from Parquet files landing in ``source_dir``.

    ``file_glob`` limits the stream to matching file names in that folder.
    """
    return _file_stream(spark, SCHEMAS["ratings"], source_dir, file_glob, files_per_trigger)


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` if no batch wrote it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _batch_name(batch_id: int) -> str:
    """Names of batches sort like their numbers."""
    return f"batch-{batch_id:012d}"


def _keep_totals(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    codes: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``stream`` and return its totals after all available input.

    ``reduce`` turns a batch of ratings into partial totals, and ``merge``
    joins partial totals of several batches; it gets and returns the same columns.
    """
    spark = stream.sparkSession
    tables = VersionedTables(spark, table_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        def merged() -> DataFrame:
            before = tables.last("totals", before=_batch_name(batch_id))
            found = reduce(batch)
            return merge(found if before is None else found.unionByName(before))

        tables.step_path(_batch_name(batch_id), "totals", merged)

    _run(stream.writeStream.foreachBatch(add), checkpoint_dir, codes)
    totals = tables.last("totals")
    if totals is None:
        totals = merge(reduce(spark.createDataFrame([], SCHEMAS["ratings"])))
    return totals


def _run(writer, checkpoint_dir: str, static: DataFrame | None = None) -> None:
    """Run a query over all available input; ``static`` is kept cached meanwhile.

    The static side of a stream-static join is otherwise recomputed in every
    micro-batch; caching it computes the catalogue's code rows once per run.
    A lost cached partition is recomputed from its lineage.
    """
    if static is not None:
        static.persist()
    try:
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    finally:
        if static is not None:
            static.unpersist()


def _codes(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    return movie_code_rows(movies, vocab).select("movie_id", "title", "genre")


def streaming_genre_stats(
    stream: DataFrame, movies: DataFrame, vocab: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Keep per-genre count, sum and mean up to date as ratings stream in.

    Returns the statistics after all available input has been processed.
    """
    codes = _codes(movies, vocab)

    def reduce(batch: DataFrame) -> DataFrame:
        per_movie = valid_ratings(batch).groupBy("movie_id").agg(F.count("*").alias("rating_count"), F.sum("rating").alias("total_rating"))
        return per_movie.join(codes, "movie_id").select("genre", "rating_count", "total_rating")

    def merge(totals: DataFrame) -> DataFrame:
        return totals.groupBy("genre").agg(F.sum("rating_count").alias("rating_count"), F.sum("total_rating").alias("total_rating"))

    totals = _keep_totals(stream, table_dir, checkpoint_dir, codes, reduce, merge)
    return totals.select("genre", "rating_count", "total_rating", (F.col("total_rating") / F.col("rating_count")).alias("average_rating"))


def windowed_genre_counts(
    stream: DataFrame, movies: DataFrame, vocab: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Per genre and UTC day window of ts: count and mean, late ratings included.

    A ts so far off that no timestamp exists for it is left out like a missing one.
    """
    codes = _codes(movies, vocab)
    in_time = F.col("ts").between(-LAST_SECOND, LAST_SECOND)

    def reduce(batch: DataFrame) -> DataFrame:
        timed = valid_ratings(batch).withColumn("event_time", F.when(in_time, F.timestamp_seconds("ts"))).where("event_time is not null")
        per_movie = timed.groupBy("movie_id", F.window("event_time", "1 day")).agg(F.count("*").alias("rating_count"), F.sum("rating").alias("total_rating"))
        return per_movie.join(codes, "movie_id").select("genre", F.col("window.start").alias("window_start"), "rating_count", "total_rating")

    def merge(totals: DataFrame) -> DataFrame:
        return totals.groupBy("genre", "window_start").agg(F.sum("rating_count").alias("rating_count"), F.sum("total_rating").alias("total_rating"))

    totals = _keep_totals(stream, table_dir, checkpoint_dir, codes, reduce, merge)
    return totals.select("genre", "window_start", "rating_count", (F.col("total_rating") / F.col("rating_count")).alias("average_rating"))


def streaming_top_movie_per_genre(
    stream: DataFrame, movies: DataFrame, vocab: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Maintain the best single-rated movie per genre (ties: lowest movie_id, then title)."""
    codes = _codes(movies, vocab)

    def reduce(batch: DataFrame) -> DataFrame:
        per_movie = valid_ratings(batch).where("rating > 0").groupBy("movie_id").agg(F.max("rating").alias("rating"))
        return per_movie.join(codes, "movie_id").select("genre", "movie_id", "title", "rating")

    def merge(totals: DataFrame) -> DataFrame:
        best = F.min(F.struct((-F.col("rating")).alias("neg"), "movie_id", "title")).alias("_w")
        return totals.groupBy("genre").agg(best).select("genre", "_w.movie_id", "_w.title", (-F.col("_w.neg")).alias("rating"))

    return _keep_totals(stream, table_dir, checkpoint_dir, codes, reduce, merge)


def streaming_rating_dedup(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append each distinct valid rating row once, across restarts.

    The state is the table itself: each batch writes the rows that no earlier
    batch has written, under its number, and a batch that runs again after a stop
    finds the same earlier rows. So the rows seen so far are compared by a join
    and need not be held in the memory of the stream's tasks.
    """
    spark = stream.sparkSession
    tables = VersionedTables(spark, table_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)

        def unseen() -> DataFrame:
            # Dealt first, so that a task looks for copies among a limited number of rows.
            rows = valid_ratings(batch).select(*RATING_KEY).repartition(task_count(batch), *RATING_KEY).distinct()
            earlier = [path for run, path in tables.runs("ratings").items() if run < name]
            if not earlier:
                return rows
            seen = spark.read.parquet(*earlier)
            return rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in RATING_KEY], "left_anti")

        tables.step_path(name, "ratings", unseen)

    _run(stream.writeStream.foreachBatch(add), checkpoint_dir)
    written, schema = tables.runs("ratings").values(), StructType.fromDDL(SCHEMAS["ratings"])
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)


def _latest_per_pair(rows: DataFrame, *also: str) -> DataFrame:
    """The newest rating of each pair; ``also`` names columns that depend on the pair and are kept."""
    key = recency_key(F.col("ts"), F.col("rating"))
    return (
        rows.groupBy(*also, "user_id", "movie_id")
        .agg(F.max(F.struct(key.alias("k"), "rating", "ts")).alias("_l"))
        .select(*also, "user_id", "movie_id", "_l.rating", "_l.ts")
    )


def streaming_latest_rating(stream: DataFrame, table_dir: str, checkpoint_dir: str, parts: int = 64) -> DataFrame:
    """Upsert the current rating of each (user, movie) as ratings stream in.

    Each micro-batch writes the newest version of the pairs it holds. At the end
    of the run these changes are merged into the table, which is split into
    ``parts`` by a hash of the pair: only parts with changes are read and written
    anew, the others stay where they are. Choose ``parts`` so that one has a few
    gigabytes, and keep it for the life of the table. "Newest" is a maximum over
    (ts, rating), so an old late row never replaces a newer one, and merging a
    change twice changes nothing.
    """
    spark = stream.sparkSession
    tables = VersionedTables(spark, table_dir)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        tables.step_path(_batch_name(batch_id), "changes", lambda: _latest_per_pair(valid_ratings(batch).select(*RATING_KEY)))

    _run(stream.writeStream.foreachBatch(write_changes), checkpoint_dir)
    places = tables.last("places")
    merged_to = max(tables.runs("places"), default="")
    changes = {run: path for run, path in tables.runs("changes").items() if run > merged_to}
    if changes:
        places = _merge_changes(tables, max(changes), spark.read.parquet(*changes.values()), places, parts)
    # One row per part, whatever the table's size.
    folders = [f"{r['path']}/part={r['part']}" for r in places.collect()] if places else []
    schema = StructType.fromDDL(SCHEMAS["ratings"])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _merge_changes(tables: VersionedTables, run: str, changes: DataFrame, places: DataFrame | None, parts: int) -> DataFrame:
    """Write the parts that ``changes`` touch anew and return where every part now lies: part, path."""
    changes = changes.withColumn("part", F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(parts)).cast("int"))
    touched = [r["part"] for r in changes.select("part").distinct().collect()]

    def merged() -> DataFrame:
        rows = changes
        for old in places.where(F.col("part").isin(touched)).groupBy("path").agg(F.collect_list("part").alias("parts")).collect() if places else ():
            kept = tables.spark.read.parquet(old["path"]).where(F.col("part").isin(old["parts"]))
            rows = rows.unionByName(kept)
        # Dealt by part, so that each is grouped and written by one task.
        return _latest_per_pair(rows.repartition("part"), "part")

    path = tables.step_path(run, "ratings", merged, split_by="part")
    moved = tables.spark.createDataFrame([(part, path) for part in touched], "part int, path string")
    if places is not None:
        moved = moved.unionByName(places.where(~F.col("part").isin(touched)))
    return tables.step(run, "places", lambda: moved.coalesce(1))


def read_line_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Raw CSV lines (line_id, file_name, line_no, line) from Parquet files landing in ``source_dir``."""
    return _file_stream(spark, SCHEMAS["rating_lines"], source_dir, file_glob, files_per_trigger)


def restartable_rating_ingest(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str) -> DataFrame:
    """Ingest landing rating lines as a restartable stream, each valid line exactly once.

    Each micro-batch is parsed once and written to ``batch=N`` sub-folders of
    the rating table and the quarantine table. A batch that runs again after
    a restart replaces its own folders, so no line is written twice or lost.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch).persist()
        try:
            valid_rating_rows(parsed).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
            rejected_lines(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        finally:
            parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch), checkpoint_dir)
    schema = StructType.fromDDL("line_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint")
    return _read_table(lines.sparkSession, table_dir, schema).select(*schema.fieldNames())
