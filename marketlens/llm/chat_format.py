"""Chat transcripts rebuilt from event logs and rendered with a turn template.

A log row is an event of a conversation: ``message`` opens a message with its text, ``delta``
appends streamed text to the turn's open message, ``edit`` replaces the turn's text, and
``regenerate`` discards the turn and everything after it and starts the turn again. Logs are
partitioned by conversation and ordered by sequence; Spark's (spilling) windows find which events
still count, and one pass over the sorted rows folds them into final messages. The pass holds one
message at a time, so a conversation may be of any length.

Each message becomes one row of formatted text; a conversation's rows lie together and in order,
and their concatenation is the training text. Control strings of this and other common templates
inside roles and texts get a backslash after their first character (one more if there already are
some), which ``unescape`` takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.store import record_batch

OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
_BODY = r"(\|[a-z_]+\|>|/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _BODY)
_ESCAPED = re.compile(r"([<\[])(\\*)\\" + _BODY)
_RENDERED = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(MIDDLE) + "(.*)" + re.escape(CLOSE), re.S)

FORMATTED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
                       ("loss_start", pa.int64()), ("loss_end", pa.int64())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """The text without any control string; ``unescape`` gives the text back."""
    return _PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted message and the part of it that the model learns (an empty one for other roles)."""
    head, body = OPEN + escape(role) + MIDDLE, escape(text)
    return head + body + CLOSE, len(head), len(head) + (len(body) if role == LEARNED_ROLE else 0)


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    role, body = _RENDERED.fullmatch(formatted).groups()
    return unescape(role), unescape(body)


def current_events(events: DataFrame) -> DataFrame:
    """The events that still count, ordered by conversation, turn and sequence in each partition.

    ``events``: conv_id, turn, seq, kind, role, text. An event is void once a later one edits its
    turn or regenerates its turn or an earlier one."""
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq"), F.desc("turn")).rowsBetween(
        Window.unboundedPreceding, -1)
    turn = Window.partitionBy("conv_id", "turn").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    return (events.select("conv_id", "turn", "seq", "kind", "role", "text").repartition("conv_id")
            .withColumn("redone", F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later))
            .withColumn("edited", F.max(F.col("kind") == "edit").over(turn))
            .where("(redone is null or turn < redone) and not coalesce(edited, false)")
            .drop("redone", "edited")
            .sortWithinPartitions("conv_id", "turn", "seq", "role", "text"))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv = turn = role = None
    position, parts = 0, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            follows = parts is not None and (row["conv_id"], row["turn"]) == (conv, turn)
            if follows and row["kind"] == "delta":
                parts.append(row["text"] or "")
                role = role or row["role"]
                continue
            if parts is not None:
                done.append((conv, position, *render(role or "", "".join(parts))))
            position = position + 1 if parts is not None and row["conv_id"] == conv else 0
            conv, turn, role, parts = row["conv_id"], row["turn"], row["role"], [row["text"] or ""]
        if done:
            yield record_batch(done, FORMATTED)
    if parts is not None:
        last = (conv, position, *render(role or "", "".join(parts)))
        yield record_batch([last], FORMATTED)


def format_chats(events: DataFrame) -> DataFrame:
    """Formatted messages: conv_id, position, formatted, loss_start, loss_end (code points).

    A null role or text is empty. Rows with the same conversation, turn and sequence are separate
    messages, ordered by role and text. An empty log gives no rows."""
    return current_events(events).mapInArrow(_fold, from_arrow_schema(FORMATTED))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state, conv = None, None

    def row():
        return (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

    for batch in batches:
        done = []
        for m in batch.to_pylist():
            if state is None or m["conv_id"] != conv:
                if state is not None:
                    done.append(row())
                conv, state = m["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse(m["formatted"])
            learned = unescape(m["formatted"][m["loss_start"]:m["loss_end"]])
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(m["formatted"])
        if done:
            yield record_batch(done, DIGESTS)
    if state is not None:
        yield record_batch([row()], DIGESTS)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted messages: turns, digests and lengths.

    ``formatted`` comes straight from ``format_chats``, with each conversation's rows together."""
    return formatted.mapInArrow(_summarise, from_arrow_schema(DIGESTS))


def turn_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as an event log of whole messages."""
    return conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                                "role", "text")
