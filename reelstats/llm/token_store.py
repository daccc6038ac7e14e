"""Token files compressed by pair grammars, with random access to documents.

Documents are ordered by id and dealt into shards, each shard into blocks.
Within a block the most frequent pairs of neighbouring symbols are replaced by
new symbols until none is frequent or the 16-bit symbols run out; the rules, the
length of each rule's expansion and the shortened symbols are stored. No pair
spans two documents, so one document can be decoded without its neighbours.

File format, one Parquet row per block: ``shard``, ``block``, ``first_token``
(tokens of the shard before the block), ``n_tokens``, ``first_id`` and
``last_id`` (the range of its documents' ids), ``doc_ids`` and
``doc_symbols`` (symbols per document, in order), ``rules`` (pairs of
little-endian unsigned 16-bit symbols), ``rule_lengths`` (unsigned 32-bit) and
``symbols`` (unsigned 16-bit). Symbols from ``first_rule`` on stand for rules.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.word_ids import shared_encoder

# Token id that closes each document.
END_ID = 2
# Tokens after which a block is closed. A longer document has a block of its own.
BLOCK_TOKENS = 1 << 20
# A pair becomes a rule if it occurs at least this often in the block.
MIN_PAIR_COUNT = 16

BLOCK_SCHEMA = (
    "shard int, block int, first_token bigint, n_tokens bigint, first_rule int, first_id bigint, last_id bigint, "
    "doc_ids array<bigint>, doc_symbols array<bigint>, rules binary, rule_lengths binary, symbols binary"
)
_BLOCK_TYPES = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
        ("first_rule", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int64())),
        ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary()),
    ]
)


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs round by round: (symbols, symbols per document, rules).

    ``ids`` are the block's tokens and ``ends`` the places after each document's last one.
    """
    symbols = ids.astype(np.uint16)
    last = np.zeros(len(ids), dtype=bool)
    last[ends - 1] = True
    rules: list[np.ndarray] = []
    free, fresh = first_rule, 0
    while free < 1 << 16:
        # A round leaves none of its frequent pairs, so later ones hold a symbol that it made.
        new = symbols >= fresh
        places = np.flatnonzero((new[:-1] | new[1:]) & ~last[:-1])
        pairs = symbols[places].astype(np.uint32) << 16 | symbols[places + 1]
        # Counts of hashed pairs rule out most rare ones before the exact count.
        bucket = pairs * np.uint32(0x9E3779B1) >> 12
        likely = (np.bincount(bucket, minlength=1 << 20) >= MIN_PAIR_COUNT)[bucket]
        places, pairs, bucket = places[likely], pairs[likely], bucket[likely]
        chosen, counts = np.unique(pairs, return_counts=True)
        frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
        if not len(frequent):
            break
        if len(frequent) > (1 << 16) - free:
            frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[: (1 << 16) - free]])
        chosen = chosen[frequent]
        # The rule of each place by its bucket; where several share one, by search.
        rule_of = np.zeros(1 << 20, dtype=np.uint16)
        rule_of[chosen * np.uint32(0x9E3779B1) >> 12] = np.arange(len(chosen))
        at = rule_of[bucket]
        unsure = np.flatnonzero(chosen[at] != pairs)
        at[unsure] = np.minimum(np.searchsorted(chosen, pairs[unsure]), len(chosen) - 1)
        exact = chosen[at] == pairs
        places, at = places[exact], at[exact]
        # Of overlapping hits every other one is taken, from the left.
        run_start = np.concatenate(([True], np.diff(places) > 1))
        within = np.arange(len(places)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
        places, at = places[within % 2 == 0], at[within % 2 == 0]
        symbols[places] = at + np.uint16(free)
        last[places] = last[places + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[places + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> 16, chosen & 0xFFFF], axis=1).astype("<u2"))
        fresh, free = free, free + len(chosen)
    per_document = np.diff(np.concatenate(([0], np.flatnonzero(last) + 1)))
    return symbols.astype("<u2"), per_document, np.concatenate(rules) if rules else np.zeros((0, 2), "<u2")


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of tokens that each rule expands to."""
    lengths = np.ones(first_rule + len(rules), dtype=np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[first_rule + i] = lengths[a] + lengths[b]
    return lengths[first_rule:].astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The tokens behind ``symbols``; any slice of a block's symbols can be expanded by itself."""
    while len(rules) and (is_rule := symbols >= first_rule).any():
        place = np.arange(len(symbols)) + np.cumsum(is_rule) - is_rule
        longer = np.empty(len(symbols) + np.count_nonzero(is_rule), dtype="<u2")
        longer[place[~is_rule]] = symbols[~is_rule]
        pair = rules[symbols[is_rule].astype(np.int64) - first_rule]
        longer[place[is_rule]], longer[place[is_rule] + 1] = pair[:, 0], pair[:, 1]
        symbols = longer
    return symbols


def expand_block(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a block and the number of tokens before each symbol and after the last.

    Every rule is expanded once, then each symbol's tokens are copied from there.
    """
    plain = np.arange(first_rule, dtype="<u2")
    table = np.concatenate([plain, expand(np.arange(first_rule, first_rule + len(rules)).astype("<u2"), rules, first_rule)])
    per_symbol = np.concatenate([np.ones(first_rule, np.int32), lengths.astype(np.int32)])
    places = (np.cumsum(per_symbol) - per_symbol)[symbols]
    counts = per_symbol[symbols]
    before = np.concatenate(([0], np.cumsum(counts)))
    return table[np.arange(before[-1]) + np.repeat(places - before[:-1], counts)], before


def write_token_store(docs: DataFrame, path: str, folder: str | None = None, end_id: int = END_ID) -> None:
    """Encode all texts and write them to ``path`` in ascending ``doc_id`` order.

    A null text has the end id alone; rows that repeat an id are all written.
    """
    encoder = shared_encoder(docs.sparkSession, folder)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first_rule = encoder().encode, max(encoder().size, end_id + 1)
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        texts: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            symbols, per_document, rules = compress(np.concatenate(texts), np.cumsum([len(x) for x in texts]), first_rule)
            known = [i for i in doc_ids if i is not None]
            row = {
                "shard": shard, "block": block, "first_token": before, "n_tokens": size, "first_rule": first_rule,
                "first_id": min(known, default=None), "last_id": max(known, default=None),
                "doc_ids": doc_ids, "doc_symbols": per_document.tolist(), "rules": rules.tobytes(),
                "rule_lengths": rule_lengths(rules, first_rule).tobytes(), "symbols": symbols.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_TYPES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                texts.append(encode(text.as_py(), end_id))
                doc_ids.append(doc_id)
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield close()
                    block, before = block + 1, before + size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield close()

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids, ids_crc32; ``ids`` only if asked for.

    ``start`` counts the tokens of all documents before it, ``ids`` are
    unsigned 16-bit integers and ``ids_crc32`` is the checksum of the same ids
    as unsigned 32-bit integers.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    asked = ["ids"] if with_ids else []

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One block at a time, as a batch may hold hundreds.
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                rules = np.frombuffer(row["rules"], dtype="<u2").reshape(-1, 2)
                symbols = np.frombuffer(row["symbols"], dtype="<u2")
                lengths = np.frombuffer(row["rule_lengths"], dtype="<u4")
                tokens, before = expand_block(symbols, rules, lengths, row["first_rule"])
                ends = before[np.cumsum([0, *row["doc_symbols"]])]
                ids = [tokens[a:b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ids), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first_token"] + ends[:-1], pa.int64()),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64()),
                        *([pa.array([x.tobytes() for x in ids], pa.binary())] if with_ids else []),
                    ],
                    ["shard", "doc_id", "_start", "n_tokens", "ids_crc32", *asked],
                )

    decoded = stored.mapInArrow(
        documents, ", ".join(["shard int, doc_id bigint, _start bigint, n_tokens bigint, ids_crc32 bigint", *[f"{c} binary" for c in asked]])
    )
    # One row per shard, so at most as many as the writer had partitions.
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return decoded.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", *asked, "ids_crc32"
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The tokens of one document: doc_id, ids; one row for each stored row of that id.

    Only blocks whose range of ids holds it are read, and of those only its own symbols are expanded.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], dtype="<u2").reshape(-1, 2)
                symbols = np.frombuffer(row["symbols"], dtype="<u2")
                ends = np.cumsum([0, *row["doc_symbols"]])
                for i in np.flatnonzero(np.array(row["doc_ids"]) == doc_id):
                    found.append(expand(symbols[ends[i] : ends[i + 1]], rules, row["first_rule"]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(found), pa.int64()), pa.array(found, pa.binary())], ["doc_id", "ids"])

    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path).where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    return stored.mapInArrow(tokens, "doc_id bigint, ids binary")
