"""Quality, exact copies, near copies, repeated passages and line templates against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from reelstats.llm import line_templates
from reelstats.llm.exact_copies import copy_groups, drop_copies
from reelstats.llm.near_copies import drop_near_copies, near_copy_groups
from reelstats.llm.quality_ratio import keep_good_documents, quality_verdicts
from reelstats.llm.repeated_passages import LENGTH, drop_repeated_passages, repeated_passages
from tests.llm.rows import SCHEMA, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)


def test_text_measures_match_a_plain_count(spark, docs, rows):
    judged = {r.doc_id: r.quality for r in quality_verdicts(docs, labels(spark, [(1, 1, 0), (None, 1, 0), (2, None, 0)])).collect()}
    for doc_id, text, *_ in rows:
        q = judged[doc_id]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == measures(text), doc_id


def test_junk_is_told_from_trusted_text(spark):
    good = [(i, sentence(i % 40, 80) + " " + sentence(100 + i % 7, 60), None, None, None) for i in range(400)]
    junk = [(i, " ".join(w + "&&&" for w in sentence(i % 5, 90).split()), None, None, None) for i in range(400, 500)]
    df = spark.createDataFrame(good + junk, SCHEMA)
    trusted = labels(spark, [(i, 1, 0) for i in range(200)])  # every sentence occurs among them
    assert {r.doc_id for r in keep_good_documents(df, trusted).collect()} == set(range(400))


def test_quality_without_labels_or_rows(spark, docs, no_docs, odd_docs):
    none = labels(spark, [])
    assert all(r.quality.score == 0 for r in quality_verdicts(docs, none).collect())
    assert keep_good_documents(no_docs, none).count() == 0
    assert quality_verdicts(odd_docs, none).count() == odd_docs.count()
    assert keep_good_documents(docs, none).columns == docs.columns


def test_exact_copies(spark, docs, rows, odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in copy_groups(docs).collect()} == expected
    # A single bit for all keys hashes every text and changes nothing.
    assert {tuple(r) for r in copy_groups(docs, bits=64).collect()} == expected
    assert {r.doc_id for r in drop_copies(docs).collect()} == {max(g) for g in groups.values()}
    assert drop_copies(docs).columns == docs.columns
    odd = copy_groups(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("kept and keep_id = 2").count() == 1
    assert drop_copies(no_docs).count() == 0


def test_dropping_copies_tells_rows_of_one_id_apart(spark):
    text, other = sentence(31, 150), sentence(32, 150)
    near = text + " more"
    rows = [(None, text), (None, "loose"), (1, text), (1, other), (9, text), (None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in drop_copies(df).collect()} == {(None, "loose"), (1, other), (9, text), (None, None)}
    rows = [(None, "loose"), (None, None), (1, text), (5, near), (5, other)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in drop_near_copies(df).collect()} == {*rows} - {(5, near)}


def test_near_copies_match_all_pairs(docs, rows, odd_docs, no_docs):
    lower = {i: i + 32 for i in range(65, 91)}
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copy_groups(docs, width=4).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert drop_near_copies(docs).columns == docs.columns
    assert near_copy_groups(odd_docs).count() == odd_docs.count()
    assert near_copy_groups(no_docs).count() == 0


def test_repeated_passages_match_every_window(docs, rows, no_docs):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    counts = Counter(t[s : s + LENGTH] for t in data.values() for s in range(len(t) - LENGTH + 1))
    for r in repeated_passages(docs).collect():
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for s in range(len(text) - LENGTH + 1):
            if counts[text[s : s + LENGTH]] > 1:
                gone[s : s + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(gone), runs), r.doc_id
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert (r.text or "") == kept.decode(errors="ignore")
    assert repeated_passages(no_docs).count() == 0
    assert drop_repeated_passages(no_docs).count() == 0


def test_documents_keep_their_other_columns_without_repeated_passages(spark):
    shared, first, second = "é" + sentence(43, 100), sentence(44, 30), sentence(45, 30)
    docs = spark.createDataFrame(
        [(1, "a", f"{first}{shared}", [1]), (2, None, f"{shared}{second}", None), (3, "c", None, [3])], "doc_id int, `row` string, text string, `row.id` array<int>"
    )
    cleaned = drop_repeated_passages(docs)
    assert cleaned.schema == docs.schema
    assert sorted(tuple(r) for r in cleaned.collect()) == [(1, "a", first, [1]), (2, None, second, None), (3, "c", None, [3])]


def test_repeated_passages_of_rows_that_share_or_lack_an_id(spark):
    text, alone = sentence(41, 130), sentence(42, 130)
    rows = [(7, text), (7, text), (7, alone), (None, text), (None, None)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    size = len(text)
    expected = [(7, size, size, 1)] * 2 + [(7, len(alone), 0, 0), (None, size, size, 1), (None, 0, 0, 0)]
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(expected, key=str)


def test_lines_that_differ_in_numbers_share_a_template(spark, docs, odd_docs, no_docs):
    texts = [f"{sentence(i, 12)}\nPage {i} of 9 printed\n" for i in range(6)] + [None, "Page x of 9 printed"]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    out = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(df).collect()}
    assert out == {i: (f"{sentence(i, 12)}\n", 1) for i in range(6)} | {6: (None, 0), 7: ("Page x of 9 printed", 0)}
    # Copies of one text do not make its lines boilerplate.
    copies = spark.createDataFrame([(i, "same line here", None, None, None) for i in range(20)], SCHEMA)
    assert line_templates.drop_recurring_lines(copies).where("dropped_lines > 0").count() == 0
    assert line_templates.drop_recurring_lines(odd_docs).count() == odd_docs.count()
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_line_template_matches_a_word_by_word_version(spark):
    lines = ["a b", " a  b ", "a\tb 1", "x1y 22\x0b3", "7", " 7x", "a\r", "é1 日本", "a" * 200_000, "1" * 200_000, "b 1 2 3 c", "b\xa01"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.t for r in df.select("line", line_templates.line_template(df.line).alias("t")).collect()}
    assert got == {x: " ".join(re.sub("[0-9]+", "<*>", w) for w in WORD.findall(x)) for x in lines}


def dropped_lines(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.dropped_lines for r in line_templates.drop_recurring_lines(df).orderBy("doc_id").collect()]


def test_lines_with_numbers_but_other_text_stay(spark):
    rows = [f"{i},{i * 7},x{sentence(i, 1)}{i}\n{i} {i + 1} {i + 2}\n{i},{i}.5\n昨日は{'雨雪風雲霧晴'[i]}で{i}度でした。" for i in range(6)]
    assert dropped_lines(spark, rows) == [0] * 6


def test_fields_without_digits_are_generalised(spark):
    names, days = ["Anna", "Ben", "Cleo", "Dev", "Eve", "Finn"], ["Monday", "Friday"]
    posts = [f"{sentence(i, 12)}\nPosted by {n} on {days[i % 2]}" for i, n in enumerate(names)]
    prose = [f"It was {sentence(50 + i, 3)}" for i in range(8)]  # begins alike, but is not one template
    assert dropped_lines(spark, posts + prose) == [1] * 6 + [0] * 8


def test_code_markup_and_other_texts_of_an_id_keep_their_lines(spark):
    code = [f"```\n{sentence(i, 5)} {{\n}}\n---\n```" for i in range(8)]
    assert dropped_lines(spark, code) == [0] * 8
    rows = [(i, f"{sentence(60 + i, 9)}\nAll rights reserved") for i in range(6)] + [(0, f"{sentence(80, 9)}\n{sentence(81, 9)}")]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == sorted((i, t.replace("\nAll rights reserved", "")) for i, t in rows)
