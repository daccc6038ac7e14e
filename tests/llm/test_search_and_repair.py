"""Ranked search and conversation repair against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest

from reelstats.llm import ranked_search as search
from reelstats.llm.turn_repair import repair_conversations, repair_report
from tests.llm.rows import sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_search(rows, items, k):
    counted = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in rows]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    docs, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * docs // total
            score = 0
            for t in set(TERM.findall((text or "").translate(LOWER))):
                if c[t]:
                    worth = math.floor(1000 * math.log((2 * docs + 2) / (2 * df[t] + 1)))
                    score += worth * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("block_docs, first_read", [(16_384, 32), (64, 1)])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, block_docs, first_read):
    monkeypatch.setattr(search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(search, "FIRST_READ", first_read)
    rng = random.Random(3)
    words = [sentence(i, 1) for i in range(60)]
    texts = [(100 + i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(60)], k=rng.choice([3, 30, 300])))) for i in range(300)]
    texts += [(i, t) for i, t, *_ in rows] + [texts[5], (None, texts[6][1]), (7000, texts[7][1])]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([1, 3, 8, 20, 40])] + [(50, None), (51, "é日本 17"), (52, "unheard-of"), (53, rows[15][1])]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted(plain_search(texts, items, 10))
    assert sorted(tuple(r) for r in search.ranked_search(docs, queries).collect()) == expected
    assert sorted(tuple(r) for r in search.ranked_search(docs, queries, block=15).collect()) == expected


def test_search_on_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert search.ranked_search(no_docs, items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0


def brute_repair(rows):
    """Cost and edit letters of the best repair of (role, text, fault), by trying every sequence of edits."""
    best = (10**9, "", "")
    longest = len(rows) + 3
    shapes = [""] + [s + "ua" * n for n in range(1, longest) for s in ("", "s")]
    for shape in shapes:
        # paths[i] holds the best (cost, letters, messages) that turn the rows so far into the first i messages
        paths = {0: (0, "", ())}
        for i in range(len(shape)):
            if i in paths and shape[i] != "s":
                cost, letters, said = paths[i]
                paths[i + 1] = (cost + 3, letters + "I", said + ((shape[i], ""),))
        for role, text, fault in rows:
            after: dict[int, list] = {}
            for i, (cost, letters, said) in paths.items():
                after.setdefault(i, []).append((cost + 4, letters + "D", said))
                if i < len(shape) and fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    if role[:1] == shape[i]:
                        after.setdefault(i + 1, []).append((cost + extra, letters + "K", said + ((role, text),)))
                    if shape[i] != "s":
                        after.setdefault(i + 1, []).append((cost + extra + 3, letters + "R", said + ((shape[i], text),)))
            paths = {i: min(options) for i, options in after.items()}
            for i in range(len(shape)):
                if i in paths and shape[i] != "s":
                    cost, letters, said = paths[i]
                    paths[i + 1] = min(paths.get(i + 1, (10**9, "", ())), (cost + 3, letters + "I", said + ((shape[i], ""),)))
        best = min(best, paths.get(len(shape), best))
    return best


FULL = {"u": "user", "a": "assistant"}


def expected_report(rows):
    """``rows``: (turn, role, text) of one conversation."""
    rows = sorted(((t is not None, t or 0, r or " ", x or " " if x is None else x) for t, r, x in rows))
    seen, judged = set(), []
    for _, _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, letters, said = brute_repair(judged)
    turns = {t for known, t, *_ in rows if known}
    initials = [r[:1] for r, _, _ in judged]
    faults = Counter(f for *_, f in judged)
    repaired = "\n".join(f"{FULL.get(role, role)}:{text}" for role, text in said)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"],
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, letters, hashlib.sha256(repaired.encode()).hexdigest(),
    )


def made_up_chats():
    """Conversations invented for the test, with lost, repeated, blank and cut-off turns and odd roles."""
    rng = random.Random(11)
    chats = {}
    for conv_id in range(250):
        turns = []
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "cut off", " \n", None, f"Turn {turn}?", "日本。", "ends with a mark. \t"])
            turns.append((rng.choice([turn, turn, turn * 3, None]), role, text))
        chats[conv_id] = turns
    return chats


def test_repairs_are_the_cheapest_and_first_by_letter(spark):
    chats = made_up_chats()
    rows = [(c, *row) for c, turns in chats.items() for row in turns]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(df).collect()}
    assert got == {c: expected_report(turns) for c, turns in chats.items()}


def test_repaired_conversations_are_well_formed(spark):
    chats = made_up_chats()
    rows = [(c, *row) for c, turns in chats.items() for row in turns]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    edits = repair_conversations(df)
    assert edits.where("edit <> 'I'").count() == len(rows) and edits.schema["conv_id"].dataType.simpleString() == "int"
    built: dict[int, str] = dict.fromkeys(chats, "")
    for r in edits.where("edit <> 'D'").orderBy("conv_id", "position").collect():
        built[r.conv_id] += r.role[0]
    assert all(re.fullmatch("(s?(ua)+)?", roles) for roles in built.values())


def test_long_and_missing_conversations(spark):
    # One made-up conversation that spans many batches, rows without a conversation, and one that lost all its rows.
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Message {t}.") for t in range(40_000) if t != 777] + [(None, 1, "user", "Hm?")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    known = spark.createDataFrame([(1,), (2,), (None,)], "conv_id bigint")
    found = {r.conv_id: r for r in repair_report(df, known).collect()}
    assert (found[1].gaps, found[1].cost, found[1].illegal) == (1, 3, 1) and found[1].audit == "K" * 777 + "I" + "K" * 39_222
    assert (found[None].cost, found[None].audit) == (3, "KI")
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_report(df.limit(0)).count() == 0
