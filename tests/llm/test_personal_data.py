from __future__ import annotations

import re

from pyspark.sql import functions as F

from reelstats.llm.personal_data import labeler_model, personal_spans, redact

# Plain forms of the checked kinds.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        total = sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text: str | None) -> list[tuple]:
    return [
        (kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(kind, m[0])
    ]


def test_checked_spans_match_the_plain_patterns(docs, rows, odd_docs, no_docs):
    found = {r.doc_id: [tuple(s)[:3] for s in r.personal if s.checked] for r in personal_spans(docs).collect()}
    assert found == {i: expected(t) for i, t, *_ in rows}
    assert sum(map(len, found.values())) >= 7
    assert personal_spans(odd_docs).count() == odd_docs.count()
    assert personal_spans(no_docs).count() == 0


def test_redaction_replaces_every_span_and_nothing_else(docs, rows):
    out = redact(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    for doc_id, text, *_ in rows:
        if not re.search(r"[0-9@]", text or ""):
            assert texts[doc_id] == text
        assert not any(text[a:b] in texts[doc_id] for _, a, b in expected(text))


def test_reliable_labelers_outvote_an_unreliable_one():
    counts = {"card/1/1/1/2/3/s/s": 500, "card/0/-/0/2/3/w/w": 500, "card/1/-/1/2/3/s/s": 300, "card/0/1/0/2/3/w/s": 20}
    chance = labeler_model(counts)
    assert chance["card/1/-/1/2/3/s/s"] > 0.9 and chance["card/0/1/0/2/3/w/s"] < 0.5


def test_very_many_numbers_in_one_text(spark):
    """Made-up numbers: the work must grow with the text, not with the square of its matches."""
    numbers = [str(10 + i % 90_000) for i in range(60_000)]
    text = "; ".join([*numbers, "me@example.com", *numbers[:999], "you@example.org", "end"])
    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    spans = [s for s in personal_spans(df).first().personal if s.kind == "email"]
    assert [text[s.start : s.end] for s in spans] == ["me@example.com", "you@example.org"]
    assert redact(df).first().text == text.replace("me@example.com", "<EMAIL>").replace("you@example.org", "<EMAIL>")
    many = "; ".join(f"a{i}@example.com" for i in range(3_000))
    assert redact(df.limit(1).withColumn("text", F.lit(many))).first().text == "; ".join(["<EMAIL>"] * 3_000)
