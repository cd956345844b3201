"""Licence phrases against a plain search, and notices of other licences."""

from __future__ import annotations

import os
import re

import pytest

from panelwright.llm import licenses as li

TEXTS = [
    None, "", "MIT License", "mit-license MIT  LICENSE, mit licenses", "x " * 50_000 + "Apache License apache\nlicense",
    "the GNU General Public License and the general public license", "license", "mit", "ÀMIT License", "Licensed under CC BY-NC 4.0.",
    "licensed to nc by cc 4", "This is free and unencumbered software released into the public domain.", "general public", "mit license apache license",
]


def plain(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [
        (i, label) for phrase, label in li.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def check(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain(texts[row.doc_id])
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    rows = li.find_licenses(docs).collect()
    check(rows, TEXTS)
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[9] == "cc-by-nc" and labels[10] == "" and labels[11] == "unlicense" and labels[6] == "" and labels[5] == "gpl"
    assert li.find_licenses(docs.limit(0)).count() == 0


def test_own_notices(spark):
    # Notices and texts are made up for the test.
    notices = [("house", "Use of this Widget-Data is granted to partners of Example Works.", "partners of Example Works")]
    texts = ["a use of THIS widget data is granted to partners of example works b", "partners of example works", "use of this widget data is granted to partners", "MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in li.find_licenses(docs, notices).collect()} == {0: "house", 1: "", 2: "", 3: "mit"}
    assert {r.doc_id: r.labels for r in li.find_licenses(docs, []).collect()} == {0: "", 1: "", 2: "", 3: "mit"}
    for notice in (("house", "some words", "other words"), ("house", "this is free", "this is"), ("house", "", "")):
        with pytest.raises(ValueError, match="key phrase"):
            li.find_licenses(docs, [notice])


def test_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    rows = li.document_licenses(spark, data).collect()
    check(rows, texts)
    assert {r.doc_id for r in rows if "cc-by-nc" in r.labels} == {d for d, t in texts.items() if "CC BY-NC 4.0" in t}
