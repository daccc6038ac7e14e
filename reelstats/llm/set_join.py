"""Exact similarity join of word shingle sets by partitions of the shingle domain.

Two sets of sizes a and b whose common part is a given share of their union
differ in a bounded number of shingles. Sets are put into bands of similar
size, and each band deals all possible shingles over so many groups of three
parts that, of any two similar sets, some group differs in one shingle at most.
Without the part that holds it, the other two are equal. So a set is posted
under the content of every two parts of every group, and similar sets are sure
to meet (the PartEnum scheme of Arasu, Ganti and Kaushik).

Two parts without any shingle say nothing and are not posted. Some groups more
than needed make up for that; the few sets to which it happens in more groups
than these meet under a posting of their band.

Sets that meet are compared inside tasks, see :mod:`reelstats.llm.linking`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.linking import Comparison
from reelstats.llm.near_copies import components_of, distinct_sets, document_groups, set_key, shingle_hashes
from reelstats.sources.workspace import stored

SHINGLE_WORDS = 4
SIMILARITY = 85
# Sizes in a band grow by this factor. Wider bands need more groups, narrower ones
# put more sets next to a band whose postings they need too.
BAND_GROWTH = 1.25
# Bits of a sketch, each the parity of the shingles that fall on it.
SKETCH_BITS = 1024

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def most_differing(sizes: int | np.ndarray, similarity: int) -> int | np.ndarray:
    """The most shingles in which two similar sets can differ whose sizes add up to ``sizes``."""
    return sizes * (100 - similarity) // (100 + similarity)


def spare_groups(differing: int) -> int:
    """Groups beyond those that the pigeonhole principle needs. Up to one in a hundred has two parts without shingles."""
    return 2 + differing // 64


@lru_cache
def band_starts(growth: float = BAND_GROWTH) -> np.ndarray:
    """The smallest size of every band; the last is beyond any text."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(int(starts[-1] * growth) + 1)
    return np.array(starts)


def postings(shingles: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """What a set is posted under: any two different, similar sets have one posting in common."""
    starts = band_starts()
    band = int(np.searchsorted(starts, len(shingles), "right")) - 1
    # A set near the next band meets the small sets of that band there.
    bands = [band, band + 1] if 100 * len(shingles) >= similarity * starts[band + 1] else [band]
    spread, found = _mixed(shingles), []
    low, high = (shingles & np.uint64(0xFFFFFFFF)).astype(float), (shingles >> np.uint64(32)).astype(float)
    for b in bands:
        differing = int(most_differing(2 * (starts[b + 1] - 1), similarity))
        if not differing:  # only equal sets are similar
            continue
        spare = spare_groups(differing)
        groups = differing // 2 + 1 + spare
        part = (spread % np.uint64(3 * groups)).astype(np.int64)
        count = np.bincount(part, minlength=3 * groups).reshape(groups, 3)
        # Sums of 32-bit halves are exact as floating-point numbers.
        total = [np.bincount(part, weights=half, minlength=3 * groups).astype(np.uint64) for half in (low, high)]
        content = (total[0] + (total[1] << np.uint64(32))).reshape(groups, 3)
        place = np.arange(groups, dtype=np.uint64) + (np.uint64(b) << np.uint64(40))
        empty_pairs = np.zeros(groups, dtype=bool)
        for left_out in range(3):
            a, c = (left_out + 1) % 3, (left_out + 2) % 3
            said = count[:, a] + count[:, c] > 0
            key = _mixed(content[:, a] * _FACTORS[a] + content[:, c] * _FACTORS[c]) + place * _FACTORS[left_out]
            found.append(_mixed(key[said]))
            empty_pairs |= ~said
        if empty_pairs.sum() > spare:
            found.append(np.array([b], dtype=np.uint64))
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, dtype=np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles that fall on each bit. Two sketches differ in no more bits than their sets in shingles."""
    spread = _mixed(shingles ^ _FACTORS[0]) % np.uint64(SKETCH_BITS)
    odd = np.bincount(spread.astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def similar_sketches(similarity: int) -> Comparison:
    """Rules out sets whose sizes or sketches differ too much."""

    def prepare(values: np.ndarray, starts: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        rows = values.reshape(len(starts) - 1, -1)
        sizes, marks = rows[:, 0], np.ascontiguousarray(rows[:, 1:]).view(np.uint64)  # bits are counted without a sign

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
            differing = np.bitwise_count(marks[others] ^ marks[i]).sum(axis=1, dtype=np.int64)
            return (100 * small >= similarity * large) & (differing <= most_differing(small + large, similarity))

        return similar

    return prepare


def _node(key: bytes) -> int:
    """The number a set is known by: half of its key."""
    return int.from_bytes(key[:8], "little", signed=True)


def _described(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (null without words), node and sketch of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), width) for t in batch["text"]]
            keys = [set_key(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                    pa.array([_node(k) if k else None for k in keys], pa.int64()),
                    pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "node", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_key binary, node bigint, sketch array<bigint>"
    )


def _posted(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """group, node: every posting of every document with an id."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, groups = [], []
            for text in batch["text"]:
                found = shingle_hashes(text.as_py(), width)
                if len(found):
                    groups.append(postings(found, similarity))
                    nodes.append(np.full(len(groups[-1]), _node(set_key(found))))
            if groups:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(groups)), pa.array(np.concatenate(nodes))], ["group", "node"])

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("text").cast("string")).mapInArrow(post, "group bigint, node bigint")


def similar_set_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when the shingles they share are ``similarity``
    hundredths of all shingles of both; ``component_id`` is the smallest
    ``doc_id`` that links lead to. No link between different sets is missed.
    Documents without words link with nothing, rows with a null id neither, and
    rows that repeat an id and text share one group; different texts of one id
    are judged apart.
    """
    described = stored(_described(docs, width), "sets")
    sets = stored(distinct_sets(described, "node", "sketch"), "sets")
    # Only postings with two different sets matter. Copies of a set are one member.
    meeting = Window.partitionBy("group")
    members = (
        _posted(docs, width, similarity)
        .select("group", "node", F.min("node").over(meeting).alias("hub"), F.max("node").over(meeting).alias("_last"))
        .where("hub < _last").select("group", "node", "hub").distinct()
    )
    components = components_of(docs, sets, stored(members, "members"), similar_sketches(similarity), width, similarity)
    return document_groups(described.drop("node"), sets, components).drop("kept")
