"""Removal of passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
somewhere else. Such strings are found without sorting all suffixes: places
chosen by content (the smallest hash within reach) are anchors, and equal
strings hold equal anchors at equal offsets. Around an anchor, the strings
that contain it are tested in blocks of neighbouring offsets by two hashes:

* the text that all strings of a block share (its core): if nobody else has
  it, no string of the block is repeated;
* the text that they cover together (its span): if somebody else has it, all
  of them are repeated.

Only blocks that neither test settles are split and tested again, down to
single strings, so the answer is exact while few hashes are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.text import whole_text
from reelstats.sources.workspace import new_output_dir

# Bytes of a repeated string.
LENGTH = 400
# Offsets per block in each round; the first is the reach of an anchor.
BLOCKS = (256, 32, 4, 1)
# Bytes that are hashed to choose anchors: what all strings around an anchor share.
GRAM = LENGTH - BLOCKS[0] + 1

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, size=256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as any text needed them."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up, cls.down


class TextHashes:
    """Hashes of any substrings of one text in constant time each."""

    def __init__(self, data: bytes):
        self.size = len(data)
        up, self.down = _Powers.upto(self.size)
        codes = _BYTES[np.frombuffer(data, dtype=np.uint8)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[: self.size])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(hashes: TextHashes) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every string of ``LENGTH`` bytes: (places, offsets).

    A string's anchor is its first gram of the smallest hash, so equal strings
    have it at equal offsets. ``offsets`` holds the lowest and the highest
    offset of the strings that an anchor has, as ``low * BLOCKS[0] + high``.
    """
    if hashes.size < LENGTH:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts = np.arange(hashes.size - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    lowest = sliding(grams, BLOCKS[0], np.minimum)
    edge = np.zeros(BLOCKS[0] - 1, dtype=np.uint64)
    places = np.flatnonzero(sliding(np.concatenate((edge, lowest, edge)), BLOCKS[0], np.maximum) == grams)
    # The anchor can only change where the smallest hash does or where the string leaves the last anchor behind.
    begins = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(lowest)) + 1, places + 1)))
    begins = begins[begins < len(lowest)]
    values, rank = np.unique(grams[places], return_inverse=True)
    keys = rank * hashes.size + places
    order = np.argsort(keys)
    owner = places[order][np.searchsorted(keys[order], np.searchsorted(values, lowest[begins]) * hashes.size + begins)]
    new = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    first, last = begins[new], np.append(begins[new][1:], len(lowest)) - 1
    return owner[new], (owner[new] - last) * BLOCKS[0] + owner[new] - first


def block_tests(hashes: TextHashes, row_id: int, anchor: np.ndarray, offsets: np.ndarray, first: np.ndarray, width: int):
    """anchor, its offsets, first offset, core hash and span hash of the blocks that hold one of the anchor's strings.

    A span that leaves the text gets a hash of its own, as nothing can equal it.
    """
    last = first + width - 1
    held = (first <= offsets % BLOCKS[0]) & (last >= offsets // BLOCKS[0])
    anchor, offsets, first, last = anchor[held], offsets[held], first[held], last[held]
    place = first.astype(np.uint64) * np.uint64(_BASE)
    core = hashes.of(anchor - first, anchor - last + LENGTH) ^ place
    low, high = anchor - last, anchor - first + LENGTH
    whole = (low >= 0) & (high <= hashes.size)
    own = np.uint64(row_id * _BASE & (1 << 64) - 1)
    alone = ((anchor * BLOCKS[0] + first).astype(np.uint64) ^ own) * np.uint64(0xD6E8FEB86659FD93)
    span = np.where(whole, hashes.of(np.maximum(low, 0), np.minimum(high, hashes.size)) ^ place, alone)
    return anchor, offsets, first, core.view(np.int64), span.view(np.int64)


_TESTS = "row_id bigint, anchor bigint, offsets int, first int, core bigint, span bigint"


def _tests_batch(row_ids: list, found: list) -> pa.RecordBatch:
    sizes = [len(f[0]) for f in found]
    ids = pa.array(row_ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
    columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(5)]
    return pa.RecordBatch.from_arrays(
        [ids, *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))]],
        ["row_id", "anchor", "offsets", "first", "core", "span"],
    )


def first_tests(docs: DataFrame) -> DataFrame:
    """The tests of every anchor's widest block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, found = batch["row_id"].to_pylist(), []
            for row_id, text in zip(row_ids, batch["text"]):
                hashes = TextHashes((text.as_py() or "").encode())
                places, offsets = anchors(hashes)
                found.append(block_tests(hashes, row_id, places, offsets, np.zeros(len(places), np.int64), BLOCKS[0]))
            yield _tests_batch(row_ids, found)

    return docs.select("row_id", "text").mapInArrow(run, _TESTS)


def next_tests(texts: DataFrame, open_blocks: DataFrame, parent: int, width: int) -> DataFrame:
    """The tests of the blocks of ``width`` offsets inside open blocks of ``parent`` offsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inner = np.arange(0, parent, width)
        for batch in batches:
            row_ids, found = batch["row_id"].to_pylist(), []
            for row_id, text, blocks in zip(row_ids, batch["text"], batch["blocks"]):
                fields = blocks.values
                anchor, offsets, first = (fields.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
                hashes = TextHashes(text.as_py().encode())
                anchor, offsets = np.repeat(anchor, len(inner)), np.repeat(offsets, len(inner))
                found.append(block_tests(hashes, row_id, anchor, offsets, (first[:, None] + inner).ravel(), width))
            yield _tests_batch(row_ids, found)

    listed = open_blocks.groupBy("row_id").agg(F.collect_list(F.struct("anchor", "offsets", "first")).alias("blocks"))
    return texts.join(listed, "row_id").select("row_id", "text", "blocks").mapInArrow(run, _TESTS)


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read back."""
    path = new_output_dir(table.sparkSession, "repeated-strings")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def settle(tests: DataFrame) -> DataFrame:
    """Tests with ``repeated`` (the span occurs again) or ``open`` (to be split, as only the core does).

    Of equal spans one is split as well if others share only their core, so
    that those find it in the next round. Most cores occur once; their tests
    leave before anything else about them is dealt out.
    """
    cores = tests.groupBy("core").agg(F.count("*").alias("sharing")).where("sharing > 1")
    # One number stands for the place, so that the smallest one can be found by hash aggregation.
    place = F.xxhash64("row_id", "anchor")
    near = stored(tests.join(cores, "core").select("row_id", "anchor", "offsets", "first", "span", "sharing"))
    spans = near.groupBy("span").agg(F.count("*").alias("same"), F.min(place).alias("one"))
    return near.join(spans, "span").select(
        "row_id", "anchor", "offsets", "first", (F.col("same") > 1).alias("repeated"),
        ((F.col("sharing") > F.col("same")) & (place == F.col("one"))).alias("open"),
    ).where("repeated or open")


def cut_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without its repeated passages: row (its other columns), text, n_bytes, n_removed, n_spans, kept_sha256."""
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    # Stored, so that a row keeps its number in all rounds.
    docs = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), row, F.col("text").cast("string").alias("text")))
    settled = stored(settle(first_tests(docs)))
    path = new_output_dir(spark, "repeated-texts")
    found = settled.select("row_id").distinct().withColumn("found", F.lit(True))
    docs.join(found, "row_id", "left").withColumn("found", F.coalesce("found", F.lit(False))).write.partitionBy("found").parquet(path)
    parted = spark.read.schema(docs.schema.add("found", "boolean")).parquet(path)
    texts, untouched = parted.where("found").drop("found"), parted.where("not found")

    def covered(tests: DataFrame, width: int) -> DataFrame:
        begin = F.col("anchor") - F.col("first") - (width - 1)
        return tests.where("repeated").select("row_id", begin.alias("begin"), (begin + width - 1 + LENGTH).alias("end"))

    removed = covered(settled, BLOCKS[0])
    for parent, width in zip(BLOCKS, BLOCKS[1:]):
        settled = stored(settle(next_tests(texts, settled.where("open"), parent, width)))
        removed = removed.unionByName(covered(settled, width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, kept, at, runs = text.as_py().encode(), [], 0, 0
                places = np.zeros((0, 2), np.int64)
                if spans.is_valid:
                    places = np.stack([spans.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)
                for begin, end in places[np.argsort(places[:, 0], kind="stable")].tolist():
                    if begin > at or not runs:
                        kept.append(data[at:begin])
                        runs += 1
                    at = max(at, end)
                left = b"".join([*kept, data[at:]])
                # A cut inside a character leaves bytes that are no text.
                rows.append((left.decode(errors="ignore"), len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, columns, types)], ["row", *names])

    names = ("text", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    listed = removed.groupBy("row_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    schema = StructType([docs.schema["row"]])
    for name, kind in zip(names, ("string", "long", "long", "long", "string")):
        schema = schema.add(name, kind)
    changed = texts.join(listed, "row_id", "left").select("row", "text", "spans").mapInArrow(cut, schema)
    whole, none = whole_text(F.col("text")), F.lit(0).cast("bigint")
    measures = (F.octet_length(whole).cast("bigint"), none, none, F.sha2(whole, 256))
    return changed.unionByName(untouched.select("row", "text", *[m.alias(name) for name, m in zip(names[1:], measures)]))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, text.

    ``n_spans`` counts the maximal removed runs, ``kept_sha256`` is the digest
    of the remaining UTF-8 bytes and ``text`` is what they spell; of a character
    that a cut divides, nothing stays there. Repeats are judged on the input, not
    on what is left. A null text counts as the empty one and stays null. Rows may
    share an id or lack one: each is a document of its own.
    """
    cut = cut_passages(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the same rows and columns, and ``text`` without the passages that occur more than once."""
    return cut_passages(docs).select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
