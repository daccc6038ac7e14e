"""Personal data in texts, found by labelers that vote and a classifier they train.

Patterns propose candidate spans. Three labelers vote on each: a format check
(digit counts, checksums), a gazetteer of cue words before the span, and the
characters around it. Expectation-maximisation estimates how reliable each
labeler is without any labelled data, and the resulting probabilities train a
naive Bayes classifier on the span's form and surroundings.

Votes and features are few-valued, so the whole corpus is summed up in one
count per combination; only those counts reach the place where the model is
fitted. Spans that pass the fixed checks are always kept; the classifier adds
others. All work on texts is done by SQL expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import whole_text

# Candidate patterns by kind, in output order. They find the plain forms
# "name@host.domain", four dotted numbers, digits with single blanks or hyphens,
# "+" with digits and phone punctuation, and long runs of hexadecimal digits.
# Possessive repeats and the guard before an address keep the search linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![0-9a-fA-F])[0-9a-fA-F]{32,}+",
}
# Kinds whose checked spans are always kept.
CHECKED = ("email", "ip", "card", "phone")
# A number of at most 255, with any leading zeros.
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Cue words that announce personal data.
GAZETTEER = r"(?i)\b(?:mail|e-mail|email|contact|tel|phone|call|fax|mobile|card|visa|account|iban|ip|host|address|token|key|secret|password|pwd)\W{0,4}$"
# Characters kept before a span for the labelers.
CONTEXT_CHARS = 16
# Rounds of expectation-maximisation.
ROUNDS = 30

# Spans of a text that are gone through at a time. Adding to an array copies it, so long ones grow by blocks.
BLOCK = 256

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string,after:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` looks at it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements."""
    numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))


def running_sums(numbers: Column) -> Column:
    """The sum up to and with every number of an array."""
    def sums(some: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("sums"))
        add = lambda done, x: F.struct((done.at + x).alias("at"), F.concat(done.sums, F.array(done.at + x)).alias("sums"))
        return F.aggregate(some, start, add, lambda done: done.sums)

    def joined(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0))))
        return _with(before, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + F.coalesce(F.get(at, i - 1), F.lit(0))))))

    return _with(numbers, lambda all_: _with(F.transform(_blocks(all_), sums), joined))


def candidates(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern, leftmost first and without overlap, with their places.

    Places count code points from 0; ``end`` is the place after the span. They
    are running sums over the pieces between the matches.
    """
    pattern = PATTERNS[kind]
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("hit"), F.slice(between, F.lit(2), F.size(found)).alias("rest")
    )

    def placed(pieces: Column) -> Column:
        ends = running_sums(F.transform(pieces, lambda x: F.length(x["gap"]) + F.length(x["hit"])))
        return F.zip_with(
            pieces, ends,
            lambda x, end: F.struct(
                F.lit(kind).alias("kind"), (end - F.length(x["hit"])).alias("start"), end.alias("end"), x["hit"].alias("value"),
                F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"), F.substring(x["rest"], 1, 1).alias("after"),
            ),
        ).cast(f"array<{SPAN}>")

    return F.when(text.rlike(pattern), _with(pieces, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def passes_check(span: Column) -> Column:
    """Whether a candidate has the exact format of its kind."""
    digits = F.regexp_replace(span.value, "[^0-9]", "")
    return (
        F.when(span.kind == "ip", span.value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(span.kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(span.kind == "phone", F.length(digits).between(8, 15))
        .when(span.kind == "secret", F.length(digits).between(4, F.length(span.value) - 4))
        .otherwise(F.lit(True))
    )


def span_signature(span: Column) -> Column:
    """Votes and features of a candidate as a short text: kind, three votes, size, digits, neighbours.

    Votes are 1 (personal), 0 (not) or - (no opinion).
    """
    def side(character: Column) -> Column:
        return F.when(character == "", "e").when(character.rlike(r"[\p{L}\p{N}]"), "w").when(character.rlike(r"\s"), "s").otherwise("p")

    left, right = side(F.substring(span.before, -1, 1)), side(span.after)
    digits = F.length(F.regexp_replace(span.value, "[^0-9]", ""))
    return F.concat_ws(
        "/",
        span.kind,
        F.when(passes_check(span), "1").otherwise("0"),
        F.when(span.before.rlike(GAZETTEER), "1").otherwise("-"),
        F.when((left == "w") | (right == "w"), "0").otherwise("1"),
        F.least(F.floor(F.length(span.value) / 6), F.lit(8)).cast("string"),
        F.floor(4 * digits / F.length(span.value)).cast("string"),
        left,
        right,
    )


def labeler_model(counts: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """Probability of being personal data by expectation-maximisation, for every signature.

    Each labeler has a rate of every vote among personal spans and among
    others; each kind has a share of personal spans. The start is the mean vote.
    """
    votes = {s: s.split("/")[1:4] for s in counts}
    chance = {s: (0.5 + sum(v == "1" for v in vs)) / (1 + sum(v != "-" for v in vs)) for s, vs in votes.items()}
    for _ in range(rounds):
        rate = defaultdict(lambda: 1.0)
        for s, n in counts.items():
            for personal, weight in ((1, n * chance[s]), (0, n * (1 - chance[s]))):
                rate[personal, s.split("/")[0]] += weight
                rate[personal] += weight
                for labeler, vote in enumerate(votes[s]):
                    rate[personal, labeler, vote] += weight
        for s in counts:
            likely = [
                rate[p, s.split("/")[0]] * math.prod(rate[p, i, v] / (rate[p] + 3) for i, v in enumerate(votes[s])) for p in (0, 1)
            ]
            chance[s] = likely[1] / (likely[0] + likely[1])
    return chance


def personal_signatures(counts: dict[str, int]) -> list[str]:
    """Signatures that the final classifier, naive Bayes on the features, calls personal data."""
    chance = labeler_model(counts)
    seen = defaultdict(lambda: 1.0)
    for s, n in counts.items():
        kind, *_, size, digits, left, right = s.split("/")
        for personal, weight in ((1, n * chance[s]), (0, n * (1 - chance[s]))):
            seen[personal, kind] += weight
            for place, value in enumerate((size, digits, left, right)):
                seen[personal, kind, place, value] += weight
    chosen = []
    for s in counts:
        kind, *_, size, digits, left, right = s.split("/")
        odds = math.log(seen[1, kind] / seen[0, kind])
        for place, value in enumerate((size, digits, left, right)):
            odds += math.log(seen[1, kind, place, value] / (seen[1, kind] + 9)) - math.log(seen[0, kind, place, value] / (seen[0, kind] + 9))
        if odds > 0:
            chosen.append(s)
    return sorted(chosen)


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_spans``: every candidate of every kind, in output order."""
    text = whole_text(F.col("text"))
    return docs.withColumn("_spans", F.concat(*[candidates(text, kind) for kind in PATTERNS]))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: an array of (kind, start, end, checked) spans by kind and place.

    The model is fitted on the candidates of all rows. ``checked`` marks spans
    that pass the fixed format checks. A null text reads as the empty one and
    has no spans; repeated rows are treated alike. A column of ``docs`` that is
    itself called ``personal`` is replaced.
    """
    found = with_candidates(docs.drop("personal"))
    signatures = found.select(F.explode_outer("_spans").alias("span")).where(F.col("span").isNotNull())
    counts = signatures.groupBy(span_signature(F.col("span")).alias("signature")).count().collect()  # few-valued
    chosen = F.lit(",".join(personal_signatures({r["signature"]: r["count"] for r in counts})))
    judged = F.transform(
        "_spans",
        lambda s: F.struct(
            s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"),
            (s.kind.isin(*CHECKED) & passes_check(s)).alias("checked"),
            (F.call_function("find_in_set", span_signature(s), chosen) > 0).alias("likely"),
        ),
    )
    kept = F.transform(
        F.filter("_judged", lambda s: s.checked | s.likely),
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.checked.alias("checked")),
    )
    return found.withColumn("_judged", judged).withColumn("personal", kept).drop("_spans", "_judged")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the name of the first. A
    null text stays null.
    """
    named = docs.withColumnRenamed("personal", "_personal")
    spans = F.sort_array(F.transform("personal", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    parts = F.array().cast("array<string>").alias("parts")

    def add(done: Column, s: Column) -> Column:
        part = F.concat(done.piece.substr(done.at - done.base + 1, s.start - done.at), F.lit("<"), F.upper(s.kind), F.lit(">"))
        return F.struct(
            F.greatest(done.at, s.end).alias("at"),
            F.when(s.start >= done.at, F.concat(done.parts, F.array(part))).otherwise(done.parts).alias("parts"),
            done.base.alias("base"), done.piece.alias("piece"),
        )

    def add_block(done: Column, block: Column) -> Column:
        # Only the piece of the text before the block's last span is searched for its places.
        last = F.coalesce(F.try_element_at(block, F.lit(-1)).start, done.at)
        begin = F.struct(done.at.alias("at"), parts, done.at.alias("base"), F.col("text").substr(done.at + 1, F.greatest(last - done.at, F.lit(0))).alias("piece"))
        replaced = F.aggregate(block, begin, add, lambda d: F.struct(d.at.alias("at"), F.array_join(d.parts, "").alias("text")))
        return _with(replaced, lambda r: F.struct(r.at.alias("at"), F.concat(done.parts, F.array(r.text)).alias("parts")))

    text = F.aggregate(
        _with(F.col("_ordered"), _blocks), F.struct(F.lit(0).alias("at"), parts), add_block,
        lambda d: F.concat(F.array_join(d.parts, ""), F.col("text").substr(d.at + 1, F.length("text"))),
    )
    found = personal_spans(named).withColumn("_ordered", spans)
    clean = found.withColumn("text", F.when(F.size("_ordered") > 0, text).otherwise(F.col("text")))
    return clean.drop("personal").withColumnRenamed("_personal", "personal").select(*docs.columns)
