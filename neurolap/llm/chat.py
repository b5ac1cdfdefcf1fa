"""Conversations as training text with turn markers, and a mask for what the model learns to say.

A turn is written as

    <|im_start|>role
    text<|im_end|>

with a line feed behind it. A text may hold such markers itself, so every turn is read back as soon as
it is written: a deterministic parser recovers role and text, and where they differ from the source,
the markers inside are escaped with a backslash until they are identical. The parser takes the
backslash off again, so the source comes back exactly, and only conflicting turns are changed. A
written turn is a whole sentence of the grammar, so what holds for each turn holds for their sequence.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_MARK = re.compile(r"<\|im_(?:start|end)\|>")
# A marker, or the sign for a line feed in a role, with any number of backslashes in it.
_MARKLIKE = re.compile(r"<\|(\\*)(im_start|im_end|line_feed)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end|line_feed)\|>")
_LINE_FEED = "<|line_feed|>"


def escape(text: str) -> str:
    """One more backslash in everything that looks like a marker."""
    return _MARKLIKE.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    """One backslash less in everything that looks like an escaped marker."""
    return _ESCAPED.sub(r"<|\1\2|>", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role and text of every turn, and where the text as written starts and ends; None if the whole isn't a
    sequence of turns. No choice is ever open: a start marker, a role up to the line feed, a text up to
    the next marker, which has to be an end marker, and a line feed."""
    turns, at = [], 0
    while at < len(formatted):
        role_at, text_at = at + len(START), formatted.find("\n", at) + 1
        mark = _MARK.search(formatted, role_at)
        if not formatted.startswith(START, at) or not mark or not text_at or mark.start() < text_at:
            return None
        if mark[0] != END or not formatted.startswith("\n", mark.end()):
            return None
        role = unescape(formatted[role_at : text_at - 1].replace(_LINE_FEED, "\n"))
        turns.append((role, unescape(formatted[text_at : mark.start()]), text_at, mark.start()))
        at = mark.end() + 1
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its text starts and ends."""
    written = role, text
    while True:
        formatted = f"{START}{written[0]}\n{written[1]}{END}\n"
        found = parse(formatted)
        if found and len(found) == 1 and found[0][:2] == (role, text):
            return formatted, found[0][2], found[0][3]
        written = escape(role).replace("\n", _LINE_FEED), escape(text)


def format_conversations(
    turns: DataFrame, learned_role: str = "assistant", key: str = "conv_id", most_chars: int = 1 << 20
) -> DataFrame:
    """The turns (``key``, turn, role, text) of every conversation as training text.

    Returns rows (``key``, part, text, n_turns, loss). A conversation's text is that of its parts in order; a
    part ends behind the turn that brings it to ``most_chars`` characters, so nearly every conversation has one.
    ``loss`` lists where the texts of ``learned_role`` start and end in the part, in characters. Turns are
    ordered by turn (null first), equal ones by role and text. A null role or text is written as an
    empty one, repeated rows are turns of their own, and rows with a null key make one conversation.

    Turns are shuffled once, by conversation. A task writes them one after the other, so a
    conversation of any length needs no more memory than a part, and its parts leave the task in order.
    """

    def write(batches):
        kind, current, part, pieces, spans, length, count = None, None, -1, [], [], 0, 0

        def flush():
            loss = pa.array([[{"start": a, "end": b} for a, b in spans]], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            values = [pa.array([current], kind), pa.array([part], pa.int32()), pa.array(["".join(pieces)]), pa.array([count], pa.int32()), loss]
            return pa.RecordBatch.from_arrays(values, names=["key", "part", "text", "n_turns", "loss"])

        for batch in batches:
            kind = batch.column(0).type
            for conversation, role, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                other = part < 0 or conversation != current
                if other or length >= most_chars:
                    if count:
                        yield flush()
                    current, part, pieces, spans, length, count = conversation, 0 if other else part + 1, [], [], 0, 0
                written, start, end = format_turn(role, text)
                if role == learned_role:
                    spans.append((length + start, length + end))
                pieces.append(written)
                length, count = length + len(written), count + 1
        if count:
            yield flush()

    order = F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")
    filled = turns.select(F.col(key).alias("key"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = filled.repartition(F.xxhash64("key")).sortWithinPartitions("key", *order).select("key", "role", "text")
    kind = turns.schema[key].dataType.simpleString()
    columns = f"key {kind}, part int, text string, n_turns int, loss array<struct<start:int,end:int>>"
    return rows.mapInArrow(write, columns).withColumnRenamed("key", key)


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What training texts say once they are read back, one row per conversation.

    Takes the rows of ``format_conversations`` as they come, each conversation's parts one after the
    other. ``turns_sha256`` hashes role, line feed, text and line feed of every turn, ``loss_sha256`` the text
    under the loss mask without escapes, ``loss_chars`` counts its characters and ``formatted_chars`` those of
    the training text. Raises ValueError for a text that the grammar doesn't allow.
    """

    def read(batches):
        kind, current, counts, said, learned = None, None, None, None, None

        def summary():
            n_turns, loss_chars, chars = counts
            values = [n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([pa.array([current], kind), *(pa.array([v]) for v in values)], names=names)

        for batch in batches:
            kind = batch.column(0).type
            for conversation, part, text, loss in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if part == 0:
                    if counts:
                        yield summary()
                    current, counts, said, learned = conversation, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                turns = parse(text)
                if turns is None:
                    raise ValueError(f"conversation {conversation}, part {part}: not a sequence of turns")
                for role, spoken, *_ in turns:
                    said.update(f"{role}\n{spoken}\n".encode())
                counts[0] += len(turns)
                counts[2] += len(text)
                for span in loss:
                    spoken = unescape(text[span["start"] : span["end"]])
                    counts[1] += len(spoken)
                    learned.update(spoken.encode())
        if counts:
            yield summary()

    columns = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}
    names = ["key", *columns]
    kind = formatted.schema[key].dataType.simpleString()
    rows = formatted.select(F.col(key).alias("key"), "part", "text", "loss")
    return rows.mapInArrow(read, f"key {kind}, " + ", ".join(f"{c} {t}" for c, t in columns.items())).withColumnRenamed("key", key)
