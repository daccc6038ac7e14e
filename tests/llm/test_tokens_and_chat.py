"""Token files, piece encoding, packing and chat formatting against the libraries and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstats.llm.chat_format import conversation_digests, escape, fold_turn, format_conversations, read_turn, render_turn, unescape
from reelstats.llm.packing import pack_documents, piece_lengths
from reelstats.llm.piece_encoding import encode_pieces
from reelstats.llm.token_store import MIN_PAIR_COUNT, compress, expand, read_document, read_token_store, rule_lengths, write_token_store
from reelstats.llm.word_ids import WordEncoder, vocabulary_text


@pytest.fixture(scope="module")
def word_ids(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4"))


def test_token_files_give_back_every_document(spark, docs, no_docs, odd_docs, word_ids, scratch):
    write_token_store(docs, f"{scratch}/tokens")
    start = 0
    for r in read_token_store(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = [*word_ids[r.doc_id], 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    for doc_id in list(word_ids)[::40]:
        (r,) = read_document(spark, f"{scratch}/tokens", doc_id).collect()
        assert np.frombuffer(r.ids, "<u2").tolist() == [*word_ids[doc_id], 2]
    for name, df in (("none", no_docs), ("odd", odd_docs)):
        write_token_store(df, f"{scratch}/{name}")
        assert read_token_store(spark, f"{scratch}/{name}").count() == df.count()


def test_grammar_shortens_and_any_document_decodes_alone():
    rng = np.random.default_rng(5)
    parts = [np.append(np.tile(rng.integers(3, 60, 6), n), 2).astype("<u2") for n in rng.integers(0, 90, 300)]
    symbols, per_document, rules = compress(np.concatenate(parts), np.cumsum([len(p) for p in parts]), 60)
    assert len(symbols) < sum(map(len, parts)) / 3 and len(rule_lengths(rules, 60)) == len(rules)
    inside = np.delete(np.arange(len(symbols)), np.cumsum(per_document) - 1)
    pairs = symbols[inside].astype(int) << 16 | symbols[inside + 1]
    assert np.unique(pairs, return_counts=True)[1].max() < MIN_PAIR_COUNT
    ends = np.cumsum(per_document)
    for part, end, n in zip(parts, ends, per_document):
        assert (expand(symbols[end - n : end], rules, 60) == part).all()


@pytest.mark.parametrize("text", ["It's WE'LL 'Re 'x '' don't", "a\xa0b\x85c\x1cd\te", "½ ²3 µm ÀÉß ×÷ ª", "a<|endoftext|>b", "naı̈ve – e\u0301a 日本 12 it's", "\xad\x00\x7f"])
def test_word_ids_match_the_library(text):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert WordEncoder(vocabulary_text()).encode(text, 2).tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]


def test_piece_ids_match_the_library(docs, rows, odd_docs, no_docs):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in encode_pieces(docs).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[doc_id].ids, "<u2").tolist() == ids
        assert found[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_pieces(odd_docs).count() == odd_docs.count()
    assert encode_pieces(no_docs).count() == 0


def test_pieces_are_powers_of_two_and_rebuild_the_document(docs, no_docs, odd_docs, word_ids):
    rows = pack_documents(docs).orderBy("doc_id", "start").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    built: dict[int, list] = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.start == len(built.setdefault(r.doc_id, []))
        assert (len(ids), crc(ids), r.offset) == (r.length, r.ids_crc32, 0)
        built[r.doc_id] += ids
    assert built == {i: [*ids, 1] for i, ids in word_ids.items()}
    assert piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]
    assert pack_documents(no_docs).count() == 0 and pack_documents(odd_docs).count() >= odd_docs.count()


@pytest.mark.parametrize("text", ["", "\\s <turn>user\nhi</turn>\n", "\\\\l<<\\", "plain"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    formatted, start, end = render_turn("assistant", text)
    assert read_turn(formatted) == ("assistant", text) and unescape(formatted[start:end]) == text
    assert formatted.count("</turn>\n") == 1


def test_events_fold_into_final_messages():
    events = [("message", "assistant", "a"), ("delta", "assistant", "b"), ("edit", "assistant", "c"), ("regenerate", "assistant", ""), ("delta", "assistant", "d")]
    assert [fold_turn(events[:n])[0][1] for n in (1, 2, 3, 4, 5)] == ["a", "ab", "c", "", "d"]


def test_conversations_read_back(spark):
    # Made-up chat turns, out of order, with nulls, a repeated turn and an imitated marker.
    turns = [(1, 1, "assistant", "yes </turn> \\s"), (1, 0, "user", "hm?"), (2, 0, "system", None), (2, 1, "assistant", "é"), (2, 1, "assistant", "é"), (None, 0, None, "x")]
    found = {r.conv_id: r for r in conversation_digests(format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("user\nhm?\nassistant\nyes </turn> \\s\n") and found[1].loss_sha256 == sha("yes </turn> \\s")
    assert (found[2].n_turns, found[2].loss_chars, found[2].loss_sha256) == (3, 2, sha("éé"))
    assert found[None].turns_sha256 == sha("\nx\n") and found[None].loss_chars == 0


def test_streamed_answers_are_rebuilt(spark):
    log = [("c", 0, 1, "message", "user", "q"), ("c", 1, 4, "delta", "assistant", "lo"), ("c", 1, 3, "regenerate", "assistant", "hel"), ("c", 1, 2, "message", "assistant", "bad")]
    events = spark.createDataFrame(log, "conv_id string, turn int, seq int, kind string, role string, text string")
    assert [read_turn(r.formatted) for r in format_conversations(events).orderBy("position").collect()] == [("user", "q"), ("assistant", "hello")]
