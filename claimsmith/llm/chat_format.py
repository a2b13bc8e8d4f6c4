"""Conversations as training text whose turns can be read back exactly.

The text of a conversation is a row of turns, each ``<|im_start|>``, the role, a line feed, the
content, ``<|im_end|>`` and a line feed. A deterministic parser reads it back. Every turn is parsed
right after it is rendered: if what comes back is not its source, because the content holds control
strings or what looks like an escape, the turn is rendered again with that content escaped. The
whole conversation is parsed once more at the end.

An escape puts a backslash between the ``<`` and the ``|`` of everything that may start a control
string; reading takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_ROLE_ESCAPE = re.compile(r"\\([\\n])")


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return _ROLE_ESCAPE.sub(lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, content, and where the content as written starts and
    ends. Raises ``ValueError`` where the text leaves the grammar."""
    turns, at = [], 0
    while at < len(text):
        line = text.find("\n", at)
        if not text.startswith(START, at) or line < 0:
            raise ValueError(f"no turn starts at {at}")
        role, begin = text[at + len(START):line], line + 1
        end = text.find("<|", begin)
        if "<|" in role or end < 0 or not text.startswith(END + "\n", end):
            raise ValueError(f"the turn at {at} has no proper end")
        turns.append((_unescape_role(role), unescape(text[begin:end]), begin, end))
        at = end + len(END) + 1
    return turns


def _turn(role: str, content: str) -> str:
    return f"{START}{role}\n{content}{END}\n"


def _reads_back(written: str, role: str, content: str) -> bool:
    try:
        return [t[:2] for t in parse(written)] == [(role, content)]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans in it that a model should learn to write."""
    parts = []
    for role, content in turns:
        choices = ((role, content), (role, escape(content)), (_escape_role(role), content),
                   (_escape_role(role), escape(content)))
        parts.append(next(w for r, c in choices if _reads_back(w := _turn(r, c), role, content)))
    text = "".join(parts)
    back = parse(text)
    if [t[:2] for t in back] != turns:
        raise AssertionError("a formatted conversation does not read back")
    return text, [(a, b) for role, _, a, b in back if role == LEARNED_ROLE]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Return ``(conv_id, formatted, loss_spans)`` with a row per conversation of ``rows``
    (``conv_id``, ``turn``, ``role``, ``text``). Spans count code points, their end is exclusive.

    Turns stand in the order of ``turn``, nulls first, then of role and text; repeated rows are
    repeated turns. A null role or text is empty. Rows without ``conv_id`` belong to no common
    conversation: only equal ones go together. A conversation is one training text and is put
    together in one task. Other columns are not looked at.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    role = F.coalesce(F.col("role"), F.lit(""))
    turns = rows.select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), text.alias("text")).alias("t")) \
        .groupBy("conv_id", F.when(F.col("conv_id").isNull(), F.xxhash64("t")).alias("alone")) \
        .agg(F.array_sort(F.collect_list("t")).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                done = [render([tuple(t.values()) for t in turns]) for turns in some.column("turns").to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
                yield pa.RecordBatch.from_arrays(
                    [some.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(spans, _SPANS)],
                    ["conv_id", "formatted", "loss_spans"])

    return turns.mapInArrow(write, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: add ``turns`` (role and text) and ``loss_text``, what the
    loss spans cover, unescaped. The result has ``conv_id``, ``formatted`` and these two."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns.append([{"role": t[0], "text": t[1]} for t in parse(text)])
                learned.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, _TURNS), pa.array(learned, pa.string())],
                ["conv_id", "formatted", "turns", "loss_text"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss_text string")
