"""Conversations as one training text each, checked by reading them back.

A turn is written as ``### role: text </turn>`` and a line break.  Texts may
hold these control strings themselves.  So every rendered conversation is
parsed again by a deterministic parser, and the recovered turns are compared
with the source.  Where they differ, control strings inside the texts get a
backslash more than they had, and the comparison is repeated.  Parsing takes
one backslash away from each, so the round trip is exact for any text.

The loss mask lists where the assistant's texts stand in the output, as
character positions.  Null roles and texts count as empty; rows of one turn
number are ordered by role and text.

Every turn ends in a control string of its own, so turns are formatted and read
back one at a time, and a conversation is simply its formatted turns in a row.
However long it is, digests take it turn by turn; only ``format_conversations``
joins it to one text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelwright.llm.common import per_batch, slices
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

#: A control string with the backslashes before it; with none it is structure.
CONTROL = re.compile(r"(\\*)(###|</turn>)")
END = " </turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def render(turns: list[tuple[str, str]], escaped: bool) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and start and end of every text that is learned."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"### {quote(role, safe=' ')}: "
        body = escape(text) if escaped else text
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """Role and text of each turn; None if the text doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        head = re.compile(r"### ([^:\n]*): ").match(formatted, at)
        if not head:
            return None
        end = next((m for m in CONTROL.finditer(formatted, head.end()) if not m[1]), None)
        if not end or end.start() - 1 < head.end() or formatted[end.start() - 1 : end.end() + 1] != END:
            return None
        turns.append((unquote(head[1]), unescape(formatted[head.end() : end.start() - 1])))
        at = end.end() + 1
    return turns


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render, read back, and escape what conflicts until the turns come back unchanged."""
    for escaped in (False, True):
        formatted, spans = render(turns, escaped)
        if parse(formatted) == turns:
            return formatted, spans
    raise ValueError("the formatted conversation can't be read back")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_each_turn(rows: DataFrame) -> DataFrame:
    """One row for each turn: ``conv_id``, ``formatted`` and ``loss_spans`` (start, end).

    The turns of a conversation follow one another in one partition.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def work(batch):
        for part in slices(batch):
            out = [format_turns([turn]) for turn in zip(part.column("role").to_pylist(), part.column("text").to_pylist(), strict=True)]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in out], SPANS)
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), pa.array([f for f, _ in out], pa.string()), spans], ["conv_id", "formatted", "loss_spans"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(per_batch(lambda: work), f"conv_id {kind}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")


def _each_conversation(formatted: DataFrame, read, columns: dict[str, tuple[str, pa.DataType]], at_once: int) -> DataFrame:
    """``conv_id`` and what ``read`` returns for an iterator over the conversation's formatted rows.

    Rows are read one after another, so that no conversation has to fit in memory.
    """
    conversation = formatted.schema["conv_id"].dataType
    kinds = [to_arrow_type(conversation), *(kind for _, kind in columns.values())]

    def run(batches):
        rows = (row for batch in batches for part in slices(batch) for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        found = ((conv_id, *read((text, spans) for _, text, spans in own)) for conv_id, own in groupby(rows, key=itemgetter(0)))
        while held := list(islice(found, at_once)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], ["conv_id", *columns])

    schema = ", ".join([f"conv_id {conversation.simpleString()}", *(f"{name} {kind}" for name, (kind, _) in columns.items())])
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted`` and ``loss_spans`` (start, end)."""

    def join(turns: Iterator[tuple[str, list[dict]]]):
        parts, spans, at = [], [], 0
        for text, learned in turns:
            parts.append(text)
            spans += [{"start": at + s["start"], "end": at + s["end"]} for s in learned]
            at += len(text)
        return "".join(parts), spans

    columns = {"formatted": ("string", pa.string()), "loss_spans": ("array<struct<start:bigint,end:bigint>>", SPANS)}
    return _each_conversation(format_each_turn(rows), join, columns, at_once=100)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, all read back from their text.

    Takes whole conversations, or their turns as ``format_each_turn`` returns them.
    """

    def read(rows: Iterator[tuple[str, list[dict]]]):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = learned_size = size = 0
        for text, spans in rows:
            for role, said in parse(text):
                turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                n_turns += 1
            for span in spans:
                said = unescape(text[span["start"] : span["end"]])
                learned.update(said.encode("utf-8", "replace"))
                learned_size += len(said)
            size += len(text)
        return n_turns, turns.hexdigest(), learned_size, learned.hexdigest(), size

    whole, digest = ("bigint", pa.int64()), ("string", pa.string())
    columns = {"n_turns": whole, "turns_sha256": digest, "loss_chars": whole, "loss_sha256": digest, "formatted_chars": whole}
    return _each_conversation(formatted, read, columns, at_once=5_000)
