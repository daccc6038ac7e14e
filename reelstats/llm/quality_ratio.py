"""Quality filter by the log-likelihood ratio of hashed n-grams.

Two multinomials over hashed one- and two-word grams are counted: one over
trusted documents, one over the whole corpus. A document's score is the mean
over its grams of ``log p_trusted - log p_corpus``; text unlike the trusted
documents scores low. Every document is decided by the same fixed threshold,
so a rerun or another partitioning gives the same verdicts.

The weights fit one array of ``buckets`` numbers whatever the corpus size, so
scoring is a plain expression on the text: no join, no shuffle of texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import WHITE_SPACE, whole_text, words

# Number of hash buckets of the two multinomials; also the length of the weight array.
BUCKETS = 1 << 16
# At most this many trusted documents are used for the trusted multinomial. They
# are the ones with the lowest hashed ids, so the choice is the same in every run.
TRUSTED_DOCS = 50_000
# Grams added to the trusted and to the expected count of every bucket.
PRIOR_COUNT = 5.0
# Documents with a mean log ratio below this are rejected.
MIN_SCORE = -0.17
# Words in a window whose repetition counts as repeated text.
WINDOW = 8


def word_hashes(tokens: Column) -> Column:
    """A 64-bit hash per word."""
    return F.transform(tokens, lambda w: F.xxhash64(w))


def joined_hashes(hashes: Column, gap: int) -> Column:
    """Hash of each element with the one ``gap`` places on.

    From hashes of n words with a gap of n this gives hashes of 2n words, so
    an eight-word window takes three short passes instead of eight reads a word.
    """
    rest = F.greatest(F.size(hashes) - gap, F.lit(0))
    return F.zip_with(
        F.slice(hashes, F.lit(1), rest), F.slice(hashes, F.lit(1 + gap), rest), lambda a, b: F.xxhash64(a, b)
    )


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of up to ``limit`` documents labelled good (``quality`` 1), each once."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def gram_weights(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, limit: int = TRUSTED_DOCS) -> list[float]:
    """Log ratio of trusted to corpus probability for every bucket.

    Counts cover every document. A bucket's trusted count is set against the
    count expected if trusted text were like the corpus, both raised by
    ``PRIOR_COUNT``, so buckets with little text weigh nearly 0 and a small
    corpus is judged mildly. Without any trusted text all weights are 0.
    """
    trusted = F.broadcast(trusted_ids(labels, limit).withColumn("_trusted", F.lit(1)))
    hashed = docs.select("doc_id", word_hashes(words(F.col("text"))).alias("_one"))
    counts = (
        hashed.select("doc_id", F.concat("_one", joined_hashes(F.col("_one"), 1)).alias("_grams"))
        .join(trusted, "doc_id", "left")
        # The outer form: a plain explode adds a filter that works the arrays out a second time.
        .select("_trusted", F.explode_outer("_grams").alias("_gram"))
        .groupBy(F.pmod("_gram", F.lit(buckets)).cast("int").alias("bucket"))
        .agg(F.count("*").alias("corpus"), F.count("_trusted").alias("trusted"))
    )
    rows = counts.where(F.col("bucket").isNotNull()).collect()  # at most one row per bucket
    all_grams, good_grams = sum(r.corpus for r in rows), sum(r.trusted for r in rows)
    if not good_grams:
        return [0.0] * buckets
    weights = [0.0] * buckets
    for r in rows:
        expected = r.corpus * good_grams / all_grams
        weights[r.bucket] = math.log((r.trusted + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return weights


def mean_log_ratio(one: Column, two: Column, weights: list[float]) -> Column:
    """Mean weight over the hashed words ``one`` and word pairs ``two``; 0 without words."""
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")

    def total(grams: Column) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda acc, h: acc + F.get(table, F.pmod(h, F.lit(len(weights))).cast("int")))

    return F.when(F.size(one) > 0, (total(one) + total(two)) / (F.size(one) + F.size(two))).otherwise(F.lit(0.0))


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(whole_text(text), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_places(ordered: Column) -> Column:
    """Places of the hashes that occur more than once, in text order.

    ``ordered`` holds (hash, place) structs in order, so equal hashes are neighbours.
    """
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered)
    same = F.zip_with(before, ordered, lambda a, b: F.coalesce(a.h == b.h, F.lit(False)))
    flagged = F.zip_with(same, ordered, lambda s, x: F.struct(s.alias("s"), x.alias("x")))
    after = F.slice(same, F.lit(2), F.size(same))
    return F.sort_array(
        F.array_compact(F.zip_with(flagged, after, lambda a, b: F.when(a.s | F.coalesce(b, F.lit(False)), a.x.i)))
    )


def covered_words(places: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows that start at the sorted ``places``; 0 for none or null."""
    steps = F.zip_with(
        places,
        F.slice(places, F.lit(2), F.size(places)),
        lambda a, b: F.least(F.lit(window), F.coalesce(b - a, F.lit(window))),
    )
    return F.coalesce(F.aggregate(steps, F.lit(0), lambda acc, n: acc + n), F.lit(0)).cast("long")


def quality_verdicts(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``quality``: a struct of the text measures, the score and the verdict.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality``. Fields: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score, kept. A null or empty text has no
    words and fails the base rules (under 20 words). Every input row gives
    one row, repeated rows and null ids included. A column of ``docs`` that is
    itself called ``quality`` is replaced.
    """
    text = whole_text(F.col("text"))
    arrays = (
        docs.drop("quality")
        .withColumn("_words", words(F.col("text")))
        .withColumn("_one", word_hashes(F.col("_words")))
        .withColumn("_two", joined_hashes(F.col("_one"), 1))
        .withColumn("_four", joined_hashes(F.col("_two"), 2))
        .withColumn("_eight", joined_hashes(F.col("_four"), 4))
        .withColumn("_distinct", F.size(F.array_distinct("_eight")))
        .withColumn(
            "_ordered",
            F.when(
                F.col("_distinct") < F.size("_eight"),
                F.sort_array(F.transform("_eight", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn("_places", repeated_places(F.col("_ordered")))
    )
    flat = arrays.withColumns(
        {
            "_score": mean_log_ratio(F.col("_one"), F.col("_two"), gram_weights(docs, labels)),
            "_n": F.size("_words").cast("long"),
            "_repeated": covered_words(F.col("_places")),
        }
    )
    failed = (F.col("_n") < 20) | (100 * F.col("_repeated") > 30 * F.col("_n"))
    verdict = F.struct(
        F.col("_n").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.col("_score").alias("score"),
        (~failed & (F.col("_score") >= min_score)).alias("kept"),
    )
    # A one-element generator keeps a filter on the verdict above this step, so nothing is worked out twice.
    columns = [c for c in docs.columns if c != "quality"]
    return flat.select(*columns, F.explode(F.array(verdict)).alias("quality"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    named = docs.withColumnRenamed("quality", "_quality")
    kept = quality_verdicts(named, labels, min_score).where(F.col("quality.kept")).drop("quality")
    return kept.withColumnRenamed("_quality", "quality").select(*docs.columns)
