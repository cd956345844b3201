"""Held-out accuracy of the line field, forward-backward by enumeration, odd rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from panelwright.llm import quality as q


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(5)
    m = q.line_measures([""])[0].shape[1]
    field = q.LineField(np.sort(rng.normal(size=(m, q.BINS - 1)), 1), rng.normal(size=3 * m * q.BINS + 2) / 5, rng.normal(size=(2, 2)))
    field.weights[-1] = 0
    lines = np.array([3, 1, 4])
    cells = field.cells(rng.normal(size=(8, m)), lines)
    got, _ = field.marginals(cells, lines)
    emit, at = field.weights[cells].sum(1), 0
    for n in lines:
        total, good = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(emit[at + i] * y for i, y in enumerate(labels)) + sum(field.steps[a, b] for a, b in itertools.pairwise(labels)))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(got[at : at + n], good / total)
        at += n


def test_held_out_documents_are_told_apart(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = q.document_scores(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where("held_out").collect()
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    assert len(good) > 30 and len(bad) > 4
    ordered = np.mean([[(g > b) + 0.5 * (g == b) for b in bad] for g in good])
    assert ordered > 0.95
    assert np.mean([(r.predicted == r.quality) for r in rows]) > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "\n\n\n", "x"), (None, "no id", "x"), (4, "word " * 50_000, "x"), (4, "again\nagain", "x"), (5, "🙂 ñ", None)],
        "doc_id long, text string, score string",
    )
    labels = spark.createDataFrame([(1, 0), (3, 1), (4, 1), (4, 0), (None, 1), (2, None)], "doc_id long, quality int")
    rows = q.score(docs, q.train(docs, labels)).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 for r in rows)
    none = q.train(docs, labels.limit(0))
    assert none is None and {r.score for r in q.score(docs, none).collect()} == {0.5}
    assert q.score(docs.where(F.lit(False)), q.train(docs, labels)).count() == 0
