"""Catalogue operators: genre tokens, vocabulary codes and catalogue checks.

The catalogue is small next to the rating log, so genre parsing happens here,
once per catalogue row, before anything is joined to ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.genres import GENRE_CODES, NO_GENRE_CODE, NO_GENRE_LABEL, genre_tokens
from reelstats.functions.text import clean_title, release_year, trim_ws


def _label_to_code(vocab: DataFrame) -> DataFrame:
    return vocab.select(F.col("label"), F.col("code").alias("genre"))


def _conform(labelled: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``genre``: the code whose vocabulary label equals ``label`` exactly.

    Unknown labels become ``NoGenreListed``. The vocabulary side is tiny, so
    Catalyst broadcasts it by its measured size and no rating row moves.
    """
    return labelled.join(_label_to_code(vocab), "label", "left").withColumn(
        "genre", F.coalesce(F.col("genre"), F.lit(NO_GENRE_CODE))
    )


def split_genre_labels(movies: DataFrame) -> DataFrame:
    """One row per catalogue row and raw genre token: movie_id, pos (0-based), label."""
    return movies.select("movie_id", F.posexplode(genre_tokens(F.col("genres"))).alias("pos", "label"))


def normalize_genres(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """Tokens of :func:`split_genre_labels` with their code and the code's canonical label."""
    canonical = vocab.select(F.col("code").alias("genre"), F.col("label").alias("genre_label"))
    coded = _conform(split_genre_labels(movies), vocab)
    return coded.join(canonical, "genre", "left").select(
        "movie_id",
        "pos",
        "label",
        "genre",
        F.coalesce(
            F.col("genre_label"), F.when(F.col("genre") == NO_GENRE_CODE, F.lit(NO_GENRE_LABEL))
        ).alias("genre_label"),
    )


def movie_code_rows(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per catalogue row and genre code occurrence: movie_id, title, pos, genre.

    A null title reads as ''. Repeated catalogue rows and repeated labels all
    give rows, so joining ratings to this table yields the exploded ratings.
    """
    labelled = movies.select(
        "movie_id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.posexplode(genre_tokens(F.col("genres"))).alias("pos", "label"),
    )
    return _conform(labelled, vocab).select("movie_id", "title", "pos", "genre")


def project_movies(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """The typed catalogue: movie_id, title ('' for null), genres as an ordered code array.

    Each catalogue row keeps its identity through a row id while its tokens
    are conformed, then its codes are gathered back in label order. Only the
    catalogue is shuffled.
    """
    rows = movies.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row",
        "movie_id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.posexplode_outer(genre_tokens(F.col("genres"))).alias("pos", "label"),
    )
    coded = _conform(rows, vocab)
    gathered = coded.groupBy("_row", "movie_id", "title").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "genre")))
        ).alias("_codes")
    )
    return gathered.select(
        "movie_id", "title", F.transform("_codes", lambda c: c["genre"]).alias("genres")
    )


def movie_code_sets(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per movie_id and distinct code over all of its catalogue rows."""
    return movie_code_rows(movies, vocab).select("movie_id", "genre").distinct()


def distinct_genres(movies: DataFrame) -> DataFrame:
    """Distinct raw genre labels of the whole catalogue, rated or not."""
    return split_genre_labels(movies).select("label").distinct()


def unknown_genre_labels(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """Raw labels the vocabulary does not know: occurrences and distinct movies."""
    labels = split_genre_labels(movies)
    unknown = labels.join(vocab.select("label"), "label", "left_anti")
    return unknown.groupBy("label").agg(
        F.count("*").alias("occurrences"), F.countDistinct("movie_id").alias("movie_count")
    )


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Catalogue ids on two or more rows, with the number of distinct (title, genres)."""
    versions = movies.groupBy("movie_id", "title", "genres").agg(F.count("*").alias("_n"))
    return (
        versions.groupBy("movie_id")
        .agg(F.sum("_n").alias("row_count"), F.count("*").alias("versions"))
        .where(F.col("row_count") >= 2)
    )


def shared_titles(movies: DataFrame) -> DataFrame:
    """Trimmed titles held by two or more movie ids, with the ids in ascending order."""
    pairs = (
        movies.where(F.col("title").isNotNull())
        .select(trim_ws(F.col("title")).alias("title"), "movie_id")
        .distinct()
    )
    return (
        pairs.groupBy("title")
        .agg(F.count("*").alias("movie_count"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("movie_count") >= 2)
    )


def release_year_from_title(movies: DataFrame) -> DataFrame:
    """Each catalogue row with its title split into a clean title and release year."""
    return movies.select(
        "movie_id",
        "title",
        clean_title(F.col("title")).alias("clean_title"),
        release_year(F.col("title")).alias("release_year"),
    )


def movie_genre_matrix(movies: DataFrame, vocab: DataFrame, codes: tuple[str, ...] = GENRE_CODES) -> DataFrame:
    """Wide indicator table: one row per movie_id, one 0/1 int column per code.

    The columns are fixed by ``codes``, so no job runs to discover pivot values.
    """
    sets = movie_code_rows(movies, vocab).select("movie_id", "genre")
    indicators = [F.max(F.when(F.col("genre") == c, 1).otherwise(0)).cast("int").alias(c) for c in codes]
    with_codes = sets.groupBy("movie_id").agg(*indicators)
    # Movies whose genres give no code ('|') still get a row of zeros.
    ids = movies.select("movie_id").distinct()
    return ids.join(with_codes, "movie_id", "left").select(
        "movie_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in codes]
    )


def genre_pairs_per_movie(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """Unordered pairs of different codes per movie_id: movie_id, genre_a < genre_b.

    A movie's code set is bounded by the vocabulary size, so the pairs of one
    movie stay small; no pair is formed across movies.
    """
    sets = movie_code_sets(movies, vocab).groupBy("movie_id").agg(F.collect_set("genre").alias("_codes"))
    pairs = F.flatten(
        F.transform(
            "_codes",
            lambda a: F.transform(
                F.filter("_codes", lambda b: a < b), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
            ),
        )
    )
    return sets.select("movie_id", F.explode(pairs).alias("_p")).select("movie_id", "_p.genre_a", "_p.genre_b")


def genre_cooccurrence(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """Number of movie ids whose code set holds both genres of each pair."""
    return genre_pairs_per_movie(movies, vocab).groupBy("genre_a", "genre_b").agg(
        F.count("*").alias("movie_count")
    )


def movie_links_check(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Per catalogue movie: whether a links row exists, its ids, and shared tmdb ids."""
    shared = (
        links.where(F.col("tmdb_id").isNotNull())
        .groupBy("tmdb_id")
        .agg(F.countDistinct("movie_id").alias("_holders"))
        .where(F.col("_holders") > 1)
        .select("tmdb_id", F.lit(True).alias("_shared"))
    )
    ids = movies.select("movie_id").distinct()
    linked = ids.join(links.select("movie_id", "imdb_id", "tmdb_id", F.lit(True).alias("_has")), "movie_id", "left")
    return linked.join(shared, "tmdb_id", "left").select(
        "movie_id",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_link"),
        "imdb_id",
        "tmdb_id",
        F.coalesce(F.col("_shared"), F.lit(False)).alias("tmdb_shared"),
    )
