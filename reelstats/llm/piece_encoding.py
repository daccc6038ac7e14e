"""Encoding texts with a byte-pair piece vocabulary in one pass per chunk.

Byte-pair encoding gives every prefix of a text a unique last token. That
token is found from the tokens that end there (an automaton reports them) as
the one that is compatible with the last token of the shorter prefix before
it: two neighbours are compatible if merging their joined text gives the same
two tokens again. Stored per prefix, these tokens give the whole encoding when
followed backwards from the end, so the work is linear in the text.

Pieces never span a blank that follows other text, so a text is encoded chunk
by chunk, and chunks met before are looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
# The character that stands for a blank in the vocabulary.
BLANK = "▁"
# Chunks a worker remembers; the memory starts anew when it is full.
REMEMBERED_CHUNKS = 500_000
# Marks, in the prefix table, a character that the vocabulary does not have.
UNKNOWN = -1


class PieceEncoder(dict):
    """Maps a chunk (without its first blank) to its ids as unsigned 16-bit integers."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = p = SentencePieceProcessor(model_proto=model)
        plain = [
            i for i in range(p.vocab_size())
            if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))
        ]
        self.pieces = {i: p.id_to_piece(i) for i in plain}
        self.ids = {text: i for i, text in self.pieces.items()}
        self.scores = {i: p.get_score(i) for i in plain}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = p.bos_id(), p.eos_id()
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Plain merging of a short text: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not scored:
                break
            k = min(scored)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (UNKNOWN: a text's start or a character without a piece)."""
        key = (before, token)
        if key not in self.compatible:
            parts = [self.pieces[token]] if before == UNKNOWN else [self.pieces[before], self.pieces[token]]
            self.compatible[key] = self.merged("".join(parts)) == parts
        return self.compatible[key]

    def __missing__(self, rest: str) -> bytes:
        chunk = BLANK + rest
        last = [UNKNOWN] * (len(chunk) + 1)
        found = [False] * (len(chunk) + 1)
        for at, (token, length) in self.automaton.iter(chunk):
            if not found[at + 1] and self.fits(last[at + 1 - length], token):
                last[at + 1], found[at + 1] = token, True
        ids: list[int] = []
        at = len(chunk)
        while at:
            if found[at]:
                ids.append(last[at])
                at -= len(self.pieces[last[at]])
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(chunk[at].encode()))
        coded = np.array(ids[::-1], dtype="<u2").tobytes()
        if len(rest) < 64:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[rest] = coded
        return coded

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text with begin and end ids; null reads as the empty text."""
        if not text:
            return np.array([self.begin, self.end], dtype="<u2")
        if BLANK in text or "  " in text or text[0] == " ":
            chunks = [c[1:] for c in re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + text.replace(" ", BLANK))]
        else:
            chunks = text.split(" ")
        data = b"".join(map(self.__getitem__, chunks))
        return np.frombuffer(self.begin.to_bytes(2, "little") + data + self.end.to_bytes(2, "little"), dtype="<u2")


@lru_cache(maxsize=1)
def _worker_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256, ids.

    ``ids`` are unsigned 16-bit integers with begin and end ids; ``ids_sha256``
    is the digest of the same ids as unsigned 32-bit integers and
    ``decoded_sha256`` that of the text decoded from them. A null text reads as
    the empty one; repeated rows give repeated results.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # half a megabyte

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch["text"]]
            decoded = (encoder.library.decode(x.tolist()).encode() for x in ids)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, schema)
