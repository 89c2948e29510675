"""Chat formatting from an event log.

A chat service logs what happened to each message: streamed deltas, edits and
regenerations.  The log is partitioned by message, sorted by sequence number
and folded into final messages, which are then rendered with a template that
marks turns.  Control strings inside a text are escaped, so a rendered turn
reads back exactly.  Every step streams through its partition: no conversation
is held in memory as a whole, however many messages it has.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an event does to its message: start a complete one, append to it, replace its text, or clear it for a new answer.
ACTIONS = ("message", "delta", "edit", "regenerate")
#: Strings that chat templates give a meaning.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"
_TAILS = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
_PLAIN = re.compile(rf"([<\[])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_TAILS})")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, also of one that has some already."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render_turn(role: str, text: str) -> tuple[str, int]:
    """The formatted turn, and where its text starts."""
    head = f"{_OPEN}{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n"
    return f"{head}{escape(text)}{_CLOSE}", len(head)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a formatted conversation or part of one."""
    line_breaks = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(unescape(line_breaks(role)), unescape(text)) for role, text in _TURN.findall(formatted)]


def turn_events(conversations: DataFrame) -> DataFrame:
    """Events of finished conversations (``conv_id, turn, role, text``): each row is one complete message."""
    return conversations.select("conv_id", F.col("turn").cast("long").alias("seq"),
                                F.col("turn").cast("string").alias("message"), "role", F.lit("message").alias("action"), "text")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final messages from events sorted by conversation, message and sequence."""
    names = ("conv_id", "seq", "message", "role", "parts")
    current: tuple | None = None

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        formatted = [render_turn(role, "".join(parts)) for *_, role, parts in rows]
        loss = [(start, len(text) - len(_CLOSE)) if row[3] == "assistant" else (None, None)
                for row, (text, start) in zip(rows, formatted)]
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.string()), pa.array([text for text, _ in formatted], pa.string()),
            pa.array([x for x, _ in loss], pa.int64()), pa.array([x for _, x in loss], pa.int64()),
        ], ["conv_id", "seq", "message", "formatted", "loss_start", "loss_end"])

    for batch in batches:
        done = []
        for event in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "seq", "message", "role", "action", "text"))):
            conv_id, seq, message, role, action, text = event
            if current is None or action == "message" or current[0] != conv_id or current[2] != message:
                if current is not None:
                    done.append(current)
                current = (*(conv_id, seq, message, role or ""), [])
            if action in ("edit", "regenerate"):
                current[names.index("parts")].clear()
            if action != "regenerate" and text:
                current[names.index("parts")].append(text)
        if done:
            yield finished(done)
    if current is not None:
        yield finished([current])


def format_events(events: DataFrame) -> DataFrame:
    """Fold an event log into formatted turns.

    ``events`` has ``conv_id, seq, message, role, action, text``; see
    :data:`ACTIONS`.  Events of one message apply in order of ``seq``.  Returns
    one row per final message: ``conv_id, seq`` (of its first event),
    ``message, formatted`` and, for assistant messages, the span of the text to
    learn from, ``loss_start`` to ``loss_end`` in code points of ``formatted``.
    A conversation is its turns' ``formatted`` strings in order of ``seq``.
    Null texts and roles count as empty; a regeneration with nothing after it
    leaves an empty message.  Repeated ``message`` events are separate turns.
    """
    columns = ("conv_id", "seq", "message", "role", "action", "text")
    return (
        events.select(*columns).repartition("conv_id", "message")
        .sortWithinPartitions("conv_id", "message", "seq", "role", "text")
        .mapInArrow(_fold, "conv_id long, seq long, message string, formatted string, loss_start long, loss_end long")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    state: list | None = None

    def rows(states: list[list]) -> pa.RecordBatch:
        values = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in states]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*values), types)], list(names))

    for batch in batches:
        done = []
        for conv_id, formatted, start, end in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if state is None or state[0] != conv_id:
                if state is not None:
                    done.append(state)
                state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse_turns(formatted):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = unescape(formatted[start:end])
                state[3] += len(learned)
                state[4].update(learned.encode())
            state[5] += len(formatted)
        if done:
            yield rows(done)
    if state is not None:
        yield rows([state])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted turns read back as, one row per conversation.

    ``n_turns``; ``turns_sha256`` over role, newline, text, newline of each
    turn; ``loss_chars`` and ``loss_sha256`` over the text to learn from; and
    ``formatted_chars``.  Turns with the same ``seq`` follow in order of their
    formatted text.
    """
    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long")
    )
