"""Training text for conversations, rebuilt from their event logs.

A chat service logs events, not final messages: whole messages, streamed
deltas, edits and regenerated answers. The log is partitioned by conversation
and sorted by turn and sequence number; each turn's events are folded into its
final text as they stream by, so a conversation of any length needs the memory
of one turn.

Every turn is rendered as ``<turn>role``, a line feed, the text and
``</turn>`` with a line feed. Inside roles and texts, backslashes and ``<``
are written as ``\\s`` and ``\\l``, so no text can forge a marker and the
original is recovered exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
# The role whose texts are learned from.
LEARNED_ROLE = "assistant"
# Event kinds: a new message; text that continues the turn's last message; a
# replacement of its text; a new attempt at it, to which deltas may add.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
# Rendered turns in one output batch.
BATCH_TURNS = 2_000


def escape(text: str) -> str:
    return text.replace("\\", "\\s").replace("<", "\\l")


def unescape(text: str) -> str:
    return text.replace("\\l", "<").replace("\\s", "\\")


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and the span of its text in it, empty unless the role is learned from."""
    head = OPEN + escape(role).replace("\n", "\\n") + "\n"
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body) * (role == LEARNED_ROLE)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = formatted[len(OPEN) : -len(CLOSE)].split("\n", 1)
    return unescape(role.replace("\\n", "\n")), unescape(text)


def fold_turn(events: list[tuple[str, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) messages of one turn from its (kind, role, text) events in order."""
    messages: list[tuple[str, list[str]]] = []
    for kind, role, text in events:
        if kind == MESSAGE or not messages:
            messages.append((role, [text]))
        elif kind == DELTA:
            messages[-1][1].append(text)
        else:
            messages[-1][1][:] = [text]
    return [(role, "".join(parts)) for role, parts in messages]


def _streamed(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *keys)


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per final turn: conv_id, position, formatted, loss_start, loss_end.

    ``events`` needs conv_id, turn, role and text, and may have ``kind``
    (default: message) and ``seq`` (order within a turn). A null role, text
    or kind reads as '', '' and message. Messages that share a turn are all
    kept, ordered by sequence, role and text; repeated rows too. Rows of a
    conversation lie in one partition in the order of ``position``, and the
    loss span covers the escaped text of learned turns in code points.
    """
    def column(name: str, default: Column) -> Column:
        return F.coalesce(F.col(name), default) if name in events.columns else default

    log = events.select(
        "conv_id",
        "turn",
        column("seq", F.lit(0)).cast("bigint").alias("seq"),
        column("kind", F.lit(MESSAGE)).alias("kind"),
        column("role", F.lit("")).alias("role"),
        column("text", F.lit("")).alias("text"),
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, turn, position = object(), None, 0
        held: list[tuple[str, str, str]] = []

        def finish() -> None:
            nonlocal position
            for role, text in fold_turn(held):
                rows.append((current, position, *render_turn(role, text)))
                position += 1
            held.clear()

        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("conv_id", "turn", "kind", "role", "text")]
            for conv_id, at, *event in zip(*columns):
                if conv_id != current or at != turn:
                    finish()
                    position = position if conv_id == current else 0
                    current, turn = conv_id, at
                held.append(tuple(event))
                if len(rows) >= BATCH_TURNS:
                    yield _batch(rows)
                    rows.clear()
        finish()
        if rows:
            yield _batch(rows)

    schema = f"conv_id {events.schema['conv_id'].dataType.simpleString()}, position bigint, formatted string, loss_start bigint, loss_end bigint"
    conv_type = pa.string() if "conv_id string" in schema else pa.int64()

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
        names = ["conv_id", "position", "formatted", "loss_start", "loss_end"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return _streamed(log, "turn", "seq", "role", "text").mapInArrow(render, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: one row per conversation with counts and checksums.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every
    turn), loss_chars and loss_sha256 (the unescaped text under the loss spans)
    and formatted_chars. Works on the output of :func:`format_conversations`
    or on the same rows stored and read again.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        state = None
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    if state:
                        done.append(state)
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                role, said = read_turn(text)
                learned = unescape(text[row["loss_start"] : row["loss_end"]])
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(text)
            if done:
                yield _summary(done)
                done = []
        if state:
            yield _summary([state])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    conv_type = pa.string() if kind == "string" else pa.int64()

    def _summary(states: list) -> pa.RecordBatch:
        rows = [(a, n, t.hexdigest(), c, s.hexdigest(), f) for a, n, t, c, s, f in states]
        types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return _streamed(formatted, "position").mapInArrow(
        digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
