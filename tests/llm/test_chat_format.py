"""Exact round trips of made-up conversations, control strings included."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.llm import chat_format as cf

PIECES = ["#", "###", "####", "\\", "\\\\", "</turn>", " </turn>\n", "</turn", ">", "### user: ", ":", " ", "\n", "a", "ñ", "%20"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "### a: b", "x\ny%"]), TEXT), max_size=4))
def test_any_text_comes_back(turns):
    formatted, spans = cf.format_turns(turns)
    assert cf.parse(formatted) == turns
    assert [cf.unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_tables(spark):
    # Made-up turns that imitate the template's own control strings.
    rows = [
        (1, 2, "assistant", r"\### Assistant: </turn> ok", 0), (1, 1, "user", None, 0), (2, 1, None, "### user: hi </turn>\n", 0),
        (3, 1, "assistant", "x" * 200_000, 0), (3, 1, "assistant", "again", 0), (3, 1, "assistant", "again", 0), (None, None, "user", "no id", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted int")
    got = {r.conv_id: r for r in cf.formatted_digests(cf.format_conversations(table)).collect()}
    assert set(got) == {1, 2, 3, None}
    said = r"\### Assistant: </turn> ok"
    assert got[1].n_turns == 2 and got[1].loss_chars == len(said) and got[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n\nassistant\n{said}\n".encode()).hexdigest()
    assert got[3].loss_chars == 200_010 and got[2].loss_chars == 0
    assert cf.format_conversations(table.limit(0)).count() == 0


def test_long_conversations_are_read_turn_by_turn(spark):
    # Made-up turns; every tenth imitates the template's end of a turn.
    said = lambda i: f"{i} </turn>\n###" if i % 10 == 0 else f"turn {i}"
    rows = [(i % 40 and 1 or i, i, "assistant" if i % 2 else "user", said(i)) for i in range(6000)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string").repartition(7)
    turns = cf.format_each_turn(table)
    assert turns.count() == 6000
    by_turn, whole = (sorted(map(tuple, cf.formatted_digests(t).collect())) for t in (turns, cf.format_conversations(table)))
    assert by_turn == whole and len(whole) == 151
    longest = next(r for r in by_turn if r[0] == 1)
    own = [(role, text) for conv_id, _, role, text in rows if conv_id == 1]
    assert longest[1:3] == (len(own), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest())
