"""Repeated strings against a count of every string of that length."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

from panelwright.llm import repeats as r


def plain(texts, length):
    """Bytes, removed bytes, removed runs and remaining bytes of each text."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        out.append((len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    return out


def check(spark, texts, length):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, anchor int")
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in r.remove_repeats(docs, length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(r, "TOGETHER", 5)
    rng = random.Random(11)
    base = "".join(rng.choice("abcñ ") for _ in range(3000))
    texts = [None, "", "short", base, base, base[500:1200], "x" * 900, "ab" * 600, base[:399], base[2000:2400], "q" + base[2100:2501]]
    for _ in range(25):
        copy = list(base[rng.randrange(1500) :])
        for _ in range(4):
            copy[rng.randrange(len(copy))] = rng.choice("XYZ")
        texts.append("".join(copy))
    check(spark, texts, 400)


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    check(spark, [x.text for x in docs.collect()], 400)
    assert r.remove_repeats(docs.limit(0)).count() == 0


def test_remaining_text(spark, tmp_path):
    passage = "é" * 250
    rows = [(1, "ab" + passage + "c"), (2, "x" + passage), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {x.doc_id: x.text for x in r.document_repeats(spark, str(tmp_path)).collect()} == {1: "abc", 2: "x", 3: ""}


def sorted_strings(texts, groups, polynomials):
    sizes = np.array([len(t) for t in texts])
    return r.SortedStrings(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes, np.array(groups), polynomials)


class Colliding(r.Polynomials):
    """All strings have one hash."""

    def equal(self, sums, left, right, sizes):
        return np.ones(len(left), bool)


def test_strings_sort_by_group_and_bytes():
    rng = random.Random(5)
    for n in (1, 2, 3, 40, 257):
        texts = [b"z", *(bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(n - 1))]
        groups = [rng.randrange(3) for _ in texts]
        want = sorted(zip(groups, texts, strict=True))
        shared = [len(os.path.commonprefix([a[1], b[1]])) if a[0] == b[0] else 0 for a, b in zip(want, want[1:], strict=False)]
        for polynomials in (r.Polynomials(), Colliding()):
            found = sorted_strings(texts, groups, polynomials)
            assert [(groups[i], texts[i]) for i in found.order] == want
            assert found.shared.tolist() == shared


def test_equal_hashes_are_settled_by_bytes():
    # The anchor "bc" stands after one byte, or after two; strings have four bytes.
    texts, before = [b"xabcdq", b"yabcdr", b"zbcde", b"abcee"], np.array([2, 2, 1, 1])
    for polynomials in (r.Polynomials(), Colliding()):
        lowest, highest = r.repeated_places(texts, before, np.zeros(4, np.int64), 4, polynomials)
        assert highest.tolist() == [1, 1, -1, -1] and lowest[:2].tolist() == [1, 1]


def test_many_stretches_of_one_anchor(spark, monkeypatch):
    monkeypatch.setattr(r, "TOGETHER", 3)
    rng = random.Random(3)
    shared = "".join(rng.choice("abcdefgh") for _ in range(420))
    letters = lambda n: "".join(rng.choice("mnop") for _ in range(n))
    check(spark, [letters(rng.randrange(60)) + shared[rng.randrange(40) : 420 - rng.randrange(40)] + letters(200) for _ in range(80)], 400)
