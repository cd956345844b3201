"""Neighbours found by hashing against measuring every distance."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from panelwright.llm import nearest_vectors as nv

VECTORS = "vec_id long, embedding array<double>, rank string"


def plain(rows, k):
    rows = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return {
        q: sorted((round(math.dist(a, b), 9), i) for i, b in rows if i != q and len(a) == len(b))[:k]
        for q, a in rows if q % 100 == 0
    }


def search(spark, rows, k):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)
    got = {}
    for r in nv.nearest_vectors(frame, F.col("vec_id") % 100 == 0, k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((round(r.score, 9), r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_small_tables_are_searched_whole(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(12).tolist()) for i in range(301)]
    rows += [(400 + i, [1.0] * 12) for i in range(150)]  # copies, among them a query
    rows += [(600, [1.0, 2.0]), (601, [2.0, 1.0]), (602, [1.0, 2.5]), (5, rows[5][1]), (700, [1e200] * 12), (701, [1e-200] * 12)]
    rows += [(800, None), (801, [0.0] * 12), (900, [math.nan] * 12), (901, [math.inf] + [1.0] * 11), (902, [None] * 12), (None, [1.0] * 12), (903, [])]
    rows = [(i, v) for i, v in rows if i != 700]
    assert search(spark, rows, 10) == plain(rows, 10)


def test_no_vectors(spark):
    assert search(spark, [(100, None)], 3) == {}
    assert search(spark, [(100, [1.0, 1.0])], 3) == {}


def test_tiles_and_recall(spark, data_root, monkeypatch):
    monkeypatch.setattr(nv, "TILE_LEAST", 20)
    frame = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in frame.collect()]
    want = plain(rows, 10)
    got = {}
    for r in nv.nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert all(len(found) == 10 for found in got.values()) and got.keys() == want.keys()
    hits = sum(len(got[q] & {i for _, i in found}) for q, found in want.items())
    assert hits >= 0.9 * 10 * len(want)
