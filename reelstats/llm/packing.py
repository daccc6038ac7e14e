"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two
that make up n, longest first, with as many pieces of the longest length as
needed. Every piece is a sequence of its own, so no sequence crosses documents
and none needs padding. Pieces of equal length form a bucket, from which
batches of one shape are drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.word_ids import shared_encoder

# Longest sequence, a power of two.
MAX_TOKENS = 2048
# Token id that closes each document.
END_ID = 1
# Bytes of ids that one output batch gathers before it is passed on.
BATCH_BYTES = 16 << 20


def piece_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """The powers of two that add up to ``tokens``, none above ``longest``, longest first."""
    lengths = [longest] * (tokens // longest)
    rest = tokens % longest
    return lengths + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, folder: str | None = None, longest: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: doc_id, start, length, doc_tokens, sequence_id, offset, ids, ids_crc32.

    ``ids`` holds the piece's token ids as little-endian unsigned 16-bit
    integers and ``ids_crc32`` the checksum of the same ids as 32-bit integers.
    ``length`` is the bucket. ``offset`` is always 0, as a sequence is one
    piece. ``sequence_id`` is unique within one result. A null or empty text
    gives one sequence with the end id alone; repeated rows are packed each.
    """
    encoder = shared_encoder(docs.sparkSession, folder)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode
        columns: list[list] = [[] for _ in range(6)]
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py(), end_id)
                start = 0
                for length in piece_lengths(len(ids), longest):
                    piece = ids[start : start + length]
                    row = (doc_id, start, length, len(ids), piece.tobytes(), zlib.crc32(piece.astype("<u4")))
                    for column, value in zip(columns, row):
                        column.append(value)
                    start += length
                held += 2 * len(ids)
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                    columns, held = [[] for _ in range(6)], 0
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, ids_crc32 bigint"
    pieces = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, schema)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        "ids",
        "ids_crc32",
    )


def write_length_buckets(packed: DataFrame, folder: str) -> None:
    """Write the sequences to ``folder``, one subfolder per length."""
    packed.write.partitionBy("length").parquet(folder)
