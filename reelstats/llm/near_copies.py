"""Near-duplicate documents by MinHash signatures and an inverted join.

Every distinct set of word shingles gets a signature of ``COORDINATES``
minimum hashes and is posted under each (coordinate, value). Two similar sets
agree in most coordinates, so they also meet under one of the rarest postings
of either: only that prefix is joined, and postings that no other set has are
skipped. Sets that meet are compared inside tasks, first by the coordinates
they agree in, then by their whole shingle sets (see
:mod:`reelstats.llm.linking`); what leaves a task are links that join groups,
never all pairs of a family. Confirmed links form components.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.exact_copies import without_rows
from reelstats.llm.linking import Comparison, similar_groups
from reelstats.llm.text import whole_text
from reelstats.operators.joins import split_hot_key_join
from reelstats.sources.workspace import stored

# Words per shingle and the share of common shingles, in hundredths, that makes a link.
SHINGLE_WORDS = 5
SIMILARITY = 80
# Length of a signature and the agreeing coordinates a pair needs. At a similarity
# of 0.8 fewer than 35 of 64 agree in about one pair in a million.
COORDINATES = 64
MIN_MATCHES = 35

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.random.default_rng(7).integers(0, 1 << 63, size=(2, COORDINATES + 8), dtype=np.uint64) * 2 + 1


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """64-bit hashes of words met before; starts anew when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_hashes = _WordHashes()


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` lower-cased words.

    A text with fewer words has one shingle, all of them; without words it has none.
    """
    words = _WORD.findall((text or "").encode().translate(_LOWER))
    hashed = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if len(hashed) == 0:
        return hashed
    span = min(width, len(hashed))
    total = np.full(len(hashed) - span + 1, np.uint64(span), dtype=np.uint64)
    for k in range(span):
        total = _scramble(total + hashed[k : len(hashed) - span + 1 + k])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of every coordinate's hash over the shingles, tagged with the coordinate."""
    low = np.empty(COORDINATES, dtype=np.uint64)
    for i in range(COORDINATES):
        x = (shingles ^ _MIX[1, i]) * _MIX[0, i]
        low[i] = (x ^ (x >> np.uint64(32))).min() if i % 2 else (x >> np.uint64(8)).min()
    return _scramble(low + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles, digest_size=16).digest()


def shingle_sets(docs: DataFrame, width: int = SHINGLE_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, null for none), signature, sketch (a byte of each coordinate) and the ``carry`` columns of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures, sketches = [], [], [], []
            for text in batch["text"]:
                found = shingle_hashes(text.as_py(), width)
                sizes.append(len(found))
                keys.append(set_key(found) if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
                sketches.append(signatures[-1].view(np.uint8)[::8].copy().view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *[pa.array(x, pa.list_(pa.int64())) for x in (signatures, sketches)], *[batch[c] for c in carry]],
                ["doc_id", "n_shingles", "set_key", "signature", "sketch", *carry],
            )

    carried = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carry).schema)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *carry).mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>, sketch array<bigint>" + carried
    )


def meeting_points(sets: DataFrame) -> DataFrame:
    """The rarest postings of every set, where it meets all sets of a similar signature: group, node, hub.

    ``sets`` has node and signature with one row per distinct set. The hub is
    the member of the posting that shares most of its own postings.
    """
    postings = sets.select("node", F.explode_outer("signature").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    own = (
        postings.join(shared, "posting")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("members", "posting"))).alias("own"))  # at most one per coordinate
        .where(F.size("own") >= MIN_MATCHES)
    )
    # Coordinates that no other set shares come first in order of rarity, so they shorten the prefix.
    prefix = stored(
        own.select(
            "node", F.size("own").alias("typical"), F.explode(F.slice("own", F.lit(1), F.size("own") - MIN_MATCHES + 1)).alias("p")
        ).select("node", "typical", F.col("p.posting").alias("group")),
        "postings",
    )
    hubs = prefix.groupBy("group").agg(F.max_by("node", F.struct("typical", "node")).alias("hub"), F.count("*").alias("_n")).where("_n > 1")
    return split_hot_key_join(prefix.select("group", "node"), hubs.select("group", "hub"), "group")


def similar_signatures(similarity: int) -> Comparison:
    """Compares sizes and single bytes of the signatures: a byte agrees wherever its coordinate does."""

    def prepare(values: np.ndarray, starts: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        rows = values.reshape(len(starts) - 1, -1)
        sizes, marks = rows[:, 0], np.ascontiguousarray(rows[:, 1:]).view(np.uint8)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
            return (100 * small >= similarity * large) & ((marks[others] == marks[i]).sum(axis=1) >= MIN_MATCHES)

        return similar

    return prepare


def with_shingles(docs: DataFrame, sets: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with the whole shingle set of their ``node`` as ``values``, made from the text again.

    ``sets`` (node, doc_id, set_key) names a document that has the set.
    """
    kept = rows.columns

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(t.as_py(), width) for t in batch["text"]]
            # Another text may have the same id.
            own = pa.array([set_key(f) == k.as_py() for f, k in zip(found, batch["set_key"])], pa.bool_())
            shingles = pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], shingles], [*kept, "values"]).filter(own)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    named = rows.join(sets.select("node", "doc_id", "set_key"), "node")
    # A document may be repeated.
    found = texts.join(named, "doc_id").distinct().select(*kept, "set_key", "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return found.mapInArrow(whole, schema + ", values array<bigint>")


def near_copy_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and the ``carry`` columns.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    document with that id is kept. Documents without words link with nothing.
    Rows that repeat an id and text share one verdict; different texts of one
    id are judged apart. Rows with a null id stand alone and are kept.
    """
    described = stored(shingle_sets(docs, width, carry), "signatures")
    sets = stored(distinct_sets(described, "signature", "sketch").withColumn("node", F.monotonically_increasing_id()), "sets")  # fixed by being stored
    members = stored(meeting_points(sets), "members")
    components = components_of(docs, sets, members, similar_signatures(similarity), width, similarity)
    return document_groups(described, sets, components, carry)


def components_of(docs: DataFrame, sets: DataFrame, members: DataFrame, compare_sketches: Comparison, width: int, similarity: int) -> DataFrame:
    """Components of ``sets`` (node, doc_id, set_key, n_shingles, sketch) that meet in ``members`` (group, node, hub): node, component."""
    sketches = sets.select("node", F.concat(F.array("n_shingles"), "sketch").alias("values"))
    sizes = sets.select("node", F.col("n_shingles").alias("size"))
    return similar_groups(members, sketches, compare_sketches, sizes, lambda rows: with_shingles(docs, sets, rows, width), similarity)


def distinct_sets(described: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct shingle set of the documents with an id: set_key, doc_id (the smallest), n_shingles and ``columns``."""
    return (
        described.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", *columns)])
    )


def document_groups(described: DataFrame, sets: DataFrame, components: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The verdict on every document from the components (node, component) of the distinct sets: see :func:`near_copy_groups`."""
    linked = sets.select("node", "doc_id", "set_key").join(components, "node")
    firsts = linked.groupBy("component").agg(F.min(F.struct("doc_id", "set_key")).alias("_first"))
    groups = linked.join(firsts, "component").select("set_key", "_first")
    alone = sets.select("set_key", F.struct("doc_id", "set_key").alias("_alone"))
    verdicts = alone.join(groups, "set_key", "left").select("set_key", F.coalesce("_first", "_alone").alias("_first"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_first.doc_id", "doc_id"))
    first = F.col("doc_id").isNull() | F.col("_first").isNull() | (F.struct("doc_id", "set_key") == F.col("_first"))
    return described.join(verdicts, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), first.alias("kept"), *carry
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near copies."""
    digest = F.sha2(whole_text(F.col("text")), 256)
    judged = near_copy_groups(docs.select("doc_id", "text", digest.alias("_digest")), carry=("_digest",))
    return without_rows(docs, digest, judged.where(~F.col("kept")))
