"""Token ids of whole texts from a word-level byte-pair vocabulary.

The vocabulary drops white space and never merges beyond a unit (a word, a digit
or a run of signs), so a text's ids are the ids of its units in a row. Each
Python worker keeps the ids of units it has met, and the tokenizer itself only
sees new ones. Texts beyond Latin-1 are split at blanks first, as letters there
may need composing before they can be split into units.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

VOCABULARY_FILE = "word_bpe_49k.json"
_LETTERS, _DIGITS = (
    re.escape("".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)) for kind in "LN"
)
# White space as the tokenizer has it, without the separators 1C to 1F that Python counts too.
_BLANKS = r"\t-\r \x85\xa0"
# The vocabulary's own rule for splitting lower-cased text into the units it merges in, for Latin-1 text.
UNITS = rf"[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{_DIGITS}]|[^{_BLANKS}{_LETTERS}{_DIGITS}]+"
# Entries of each of the two memories of a worker; a full memory starts anew.
REMEMBERED_PIECES = 300_000
REMEMBERED_UNITS = 900_000


def is_plain(text: str) -> bool:
    """Whether ``text`` can be split into units as it is: Latin-1 without special tokens.

    Such text lower-cases letter by letter and is composed already.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return "<|" not in text


class _Units(dict):
    """Ids of units, worked out by the tokenizer when first asked for."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.split = re.compile(UNITS).findall

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED_UNITS:
            self.clear()
        self[unit] = coded = self.whole(unit)
        return coded

    def whole(self, text: str) -> bytes:
        """The ids that the tokenizer itself gives ``text``."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u2").tobytes()

    def of(self, text: str) -> bytes:
        """The ids of a plain text."""
        return b"".join(map(self.__getitem__, self.split(text.lower())))


class _Pieces(dict):
    """Ids of blank-separated pieces of texts that are not plain."""

    def __init__(self, units: _Units):
        self.units = units

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = coded = self.units.of(piece) if is_plain(piece) else self.units.whole(piece)
        return coded


class WordEncoder:
    """Encodes texts to unsigned 16-bit ids; the vocabulary has at most 65,536 entries, ``size``."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        if self.size > 1 << 16:
            raise ValueError("the vocabulary needs ids beyond 16 bits")
        self.units = _Units(tokenizer)
        self.pieces = _Pieces(self.units)

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """The ids of ``text`` (null: none) followed by ``end_id``."""
        text = text or ""
        if is_plain(text):
            data = self.units.of(text)
        else:
            data = b"".join(map(self.pieces.__getitem__, text.replace("\n", " ").split(" ")))
        return np.frombuffer(data + end_id.to_bytes(2, "little"), dtype="<u2")


def vocabulary_text(folder: str | None = None) -> str:
    """The tokenizer definition, read where the job is started; it has a fixed size of under 2 MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def shared_encoder(spark: SparkSession, folder: str | None = None):
    """A function for use inside tasks that returns the worker's one encoder."""
    definition = spark.sparkContext.broadcast(vocabulary_text(folder))

    return lambda: _worker_encoder(definition.value)
