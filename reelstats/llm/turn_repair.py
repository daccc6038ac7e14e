"""Repair of damaged conversations by the cheapest edits.

Chat logs lose rows, repeat them, cut texts short and mix up roles. Training
needs conversations in which user and assistant take turns, after at most one
system message. Every row may be kept, given another role or deleted, and
messages with an empty text may be inserted; the cheapest such edits are found
by dynamic programming over the four places a well-formed conversation can be
in.

The rows are partitioned by conversation and read twice in the order of their
turns. Backwards, each row learns what the cheapest edits from it to the end
are, for every place the conversation may be in before it: one small number a
row, which Spark keeps beside the row and spills with it. Forwards, the place is
known and the edits are read off. Both passes remember four costs or one place,
so a conversation of any length needs no memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\f\r"

# Places in a conversation, and where a message of each role leads from them.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
PLACES = range(4)
NEXT = {
    "s": {START: AFTER_SYSTEM},
    "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
    "a": {AFTER_USER: AFTER_ASSISTANT},
}
# The only role that can be written at a place, by another role or a new message, and the place after it.
WRITTEN = [("user", AFTER_USER), ("user", AFTER_USER), ("assistant", AFTER_ASSISTANT), ("user", AFTER_USER)]
# Messages missing at the end of a conversation, by place, and what they cost.
MISSING = (0, 2, 1, 0)
END_COSTS = tuple(INSERT_COST * n for n in MISSING)
# What can happen at a row: up to two new messages before it, then an edit of the row itself.
STEPS = [INSERT * n + edit for n in range(3) for edit in (DELETE, KEEP, REROLE)]


@lru_cache(maxsize=100_000)
def cheapest_steps(fault: str, initial: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], int]:
    """The best step at a row for every place, as one number, and the costs from there to the end.

    ``after`` has the costs behind the row by place, less a common amount; so do
    the returned costs, whose common amount comes last. Equally cheap edits are
    decided for the letter that comes first.
    """
    bare = []
    for place in PLACES:
        options = {DELETE: DELETE_COST + after[place]}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if place in NEXT.get(initial, ()):
                options[KEEP] = extra + after[NEXT[initial][place]]
            options[REROLE] = extra + REROLE_COST + after[WRITTEN[place][1]]
        bare.append(options)
    cost = [min(o.values()) for o in bare]
    for _ in range(2):
        cost = [min(c, INSERT_COST + cost[WRITTEN[p][1]]) for p, c in enumerate(cost)]
    code = 0
    for place in reversed(PLACES):
        step, at = "", place
        while step[-1:] in ("", INSERT):
            possible = [e for e, c in bare[at].items() if c == cost[at]]
            if INSERT_COST + cost[WRITTEN[at][1]] == cost[at]:
                possible.append(INSERT)
            step += min(possible)
            if step[-1] == INSERT:
                at = WRITTEN[at][1]
        code = code * len(STEPS) + STEPS.index(step)
    least = min(cost)
    return code, tuple(c - least for c in cost), least


def _backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, after = object(), END_COSTS
    for batch in batches:
        codes = []
        for key, fault, initial in zip(batch["_conv"].tolist(), batch["fault"].tolist(), batch["_initial"].tolist()):
            if key != conversation:
                conversation, after = key, END_COSTS
            code, after, _ = cheapest_steps(fault, initial, after)
            codes.append(code)
        batch["_steps"] = codes
        yield batch


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """(conversation, edit, role, text, row) of every edit in order; ``row`` is None for new messages.

    After the last edit of each conversation comes (conversation, None, None, None, None).
    """
    conversation, place = None, None
    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            if place is None or row[0] != conversation:
                if place is not None:
                    yield from _ending(conversation, place)
                conversation, place = row[0], START
            _, _, _, role, text, _, initial, steps = row
            for edit in STEPS[steps // len(STEPS) ** place % len(STEPS)]:
                if edit == INSERT:
                    written, place = WRITTEN[place]
                    yield conversation, edit, written, "", None
                elif edit == REROLE:
                    written, place = WRITTEN[place]
                    yield conversation, edit, written, text, row
                else:
                    yield conversation, edit, role, text, row
                    place = NEXT[initial][place] if edit == KEEP else place
    if place is not None:
        yield from _ending(conversation, place)


def _ending(conversation: str | None, place: int) -> Iterator[tuple]:
    for _ in range(MISSING[place]):
        role, place = WRITTEN[place]
        yield conversation, INSERT, role, "", None
    yield conversation, None, None, None, None


def _in_batches(rows: Iterator[tuple], columns: list[str], size: int = 5_000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def row_faults(turns: DataFrame) -> DataFrame:
    """``turns`` partitioned by conversation, with the first fault of every row ('' for none).

    blank: no character but ASCII white space; duplicate: an earlier row of the
    conversation has the same role and text; truncated: the last character that
    is not white space ends no sentence.
    """
    rows = turns.select(
        F.col("conv_id").cast("string").alias("_conv"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"),
        F.col("turn").isNull().alias("no_turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("_conv")
    earlier = F.expr("row_number() over (partition by _conv, role, text order by no_turn desc, turn)") > 1
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (
        F.when(said == "", BLANK)
        .when(earlier, DUPLICATE)
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise("")
    )
    return rows.withColumn("fault", fault).withColumn("_initial", F.substring("role", 1, 1))


def _order(ascending: bool) -> list[Column]:
    keys = [~F.col("no_turn"), *map(F.col, ("turn", "role", "text")), F.col("fault") == DUPLICATE]
    return [F.col("_conv"), *[k.asc() if ascending else k.desc() for k in keys]]


def _planned(turns: DataFrame) -> DataFrame:
    faulty = row_faults(turns)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in faulty.schema) + ", _steps int"
    # Neither pass moves a row to another task; the second sort turns the order round.
    return faulty.sortWithinPartitions(*_order(False)).mapInPandas(_backwards, schema).sortWithinPartitions(*_order(True))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every row of the repaired conversations and every deleted one: conv_id, position, edit, role, text, fault, turn.

    ``turns`` needs conv_id, turn, role and text. Rows are taken by turn, nulls
    first, then role and text; a null role or text reads as one blank, and rows
    without a conv_id form one conversation. ``edit`` is K (kept), R (new role),
    D (deleted) or I (inserted, with an empty text and no turn). Leave out the
    deleted rows to get conversations of the form: system or nothing, then user
    and assistant in turn, or nothing at all.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def numbered() -> Iterator[tuple]:
            position = 0
            for conversation, edit, role, text, row in _edits(batches):
                if edit is None:
                    position = 0
                    continue
                yield conversation, position, edit, role, text, row[5] if row else "", row[1] if row else 0, not row or row[2]
                position += 1

        return _in_batches(numbered(), ["conv_id", "position", "edit", "role", "text", "fault", "turn", "no_turn"])

    schema = "conv_id string, position bigint, edit string, role string, text string, fault string, turn bigint, no_turn boolean"
    return _planned(turns).mapInPandas(rows, schema).select(
        F.col("conv_id").cast(turns.schema["conv_id"].dataType).alias("conv_id"),
        "position", "edit", "role", "text", "fault", F.when(~F.col("no_turn"), F.col("turn")).alias("turn"),
    )


REPORT = {
    "gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
    "cost": "bigint", "audit": "string", "repaired_sha256": "string",
}


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it, their cost and a checksum of the result.

    gaps (turn numbers missing between the first and the last), rows whose
    first fault is blank, duplicate or truncated, illegal (neighbouring rows
    whose roles do not follow each other), cost, audit (letters of the edits in order)
    and repaired_sha256 (``role:text`` of every repaired message, joined by line
    feeds). Every ``conv_id`` of ``conversations`` gets a row, even if no turn is left.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def summaries() -> Iterator[tuple]:
            faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, ""), 0)
            first = last = before = None
            known = illegal = cost = 0
            audit: list[str] = []
            digest = hashlib.sha256()
            messages = 0
            for conversation, edit, role, text, row in _edits(batches):
                if edit is None:
                    gaps = last - first + 1 - known if known else 0
                    counts = [faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)]
                    yield conversation, gaps, *counts, illegal, cost, "".join(audit), digest.hexdigest()
                    faults = dict.fromkeys(faults, 0)
                    first = last = before = None
                    known = illegal = cost = messages = 0
                    audit, digest = [], hashlib.sha256()
                    continue
                audit.append(edit)
                cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
                if edit != DELETE:
                    digest.update(f"{chr(10) if messages else ''}{role}:{text}".encode())
                    messages += 1
                if row:
                    _, turn, no_turn, _, _, fault, initial, _ = row
                    faults[fault] += 1
                    cost += TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if not no_turn and (last is None or turn != last):
                        first, last, known = turn if first is None else first, turn, known + 1

        return _in_batches(summaries(), ["conv_id", *REPORT])

    schema = ", ".join(["conv_id string", *[f"{name} {kind}" for name, kind in REPORT.items()]])
    found = _planned(turns).mapInPandas(report, schema)
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("string").alias("_id")).distinct()
        nothing = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
        found = known.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("_id").alias("conv_id"), *[F.coalesce(c, nothing.get(c, F.lit(0))).alias(c) for c in REPORT]
        )
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
