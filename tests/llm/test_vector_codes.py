"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from panelwright.llm import vector_codes as vc

VECTORS = "vec_id long, embedding array<float>, label int, error string"


def plain(rows, entries=16, rounds=6):
    kept = [
        (i, label, [math.floor(4096 * x) for x in v]) for i, v, label in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[2]))
    points = np.array([v for *_, v in kept], object).reshape(len(kept), 8, -1)
    books = [[list(x) for x in points[:entries, p]] for p in range(8)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), at) for at, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(8):
            groups = {}
            for x in points[:, p]:
                groups.setdefault(nearest(p, x)[1], []).append(x)
            for at, members in groups.items():
                books[p][at] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    out, by_label = [], {}
    for (i, label, _), x in zip(kept, points, strict=True):
        found = [nearest(p, x[p]) for p in range(8)]
        out.append((i, label, "".join(f"{at:02x}" for _, at in found), sum(d for d, _ in found)))
        by_label[label] = by_label.get(label, 0) + out[-1][3]
    return sorted(((str(i), code, error, by_label[label]) for i, label, code, error in out)), books


def check(spark, rows, **sizes):
    coded, books = vc.compress(spark.createDataFrame([(*r, "x") for r in rows], VECTORS), **sizes)
    got = sorted((str(r.vec_id), r.code, r.error, r.label_error) for r in vc.with_label_error(coded).collect())
    want, want_books = plain(rows, **sizes)
    assert got == want
    assert [b.tolist() for b in books] == want_books


def test_embeddings(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet")).collect()
    check(spark, [(r.vec_id, r.embedding, r.label) for r in rows], rounds=2)


@pytest.mark.parametrize("entries", [16, 11, 1])
def test_odd_rows(spark, entries):
    draw = np.random.default_rng(5)
    vector = lambda spread: (draw.choice([-3.0, 0.0, 2.0], 16) + spread * draw.standard_normal(16)).astype(np.float32).tolist()
    rows = [(i, vector(0.1), i % 3 or None) for i in range(150)]
    rows += [(200 + i, [0.5] * 16, 7) for i in range(100)] + [(3, vector(0.1), 1), (None, vector(1), 2), (300, [0.0] * 16, None)]
    rows += [(301, None, 1), (302, [None] + [1.0] * 15, 1), (303, [float("nan")] * 16, 1), (304, [float("inf")] + [0.0] * 15, 1)]
    check(spark, rows, entries=entries, rounds=3)


def test_few_or_no_vectors(spark):
    check(spark, [(5, [1.0, -0.1] * 8, None), (2, [0.0, 0.3] * 8, 1)])
    nothing = spark.createDataFrame([(1, None, 1, "x"), (2, [math.nan] * 8, 1, "x")], VECTORS)
    coded, books = vc.compress(nothing)
    assert vc.with_label_error(coded).count() == 0 and books == []


def test_whole_nodes_are_assigned():
    draw = np.random.default_rng(1)
    centres = draw.integers(-4000, 4000, (16, 8))
    points = (centres[draw.integers(0, 16, 4096)] + draw.integers(-300, 300, (4096, 8))).astype(np.int64)
    depth = vc.depth_of(len(points), vc.LEAF)
    rows = points[vc.tree_order(points, depth)]
    codes, counts, sums, whole = vc.Codebook(centres).assign(rows, vc.tree_nodes(rows, depth), depth)
    assert (codes == ((rows[:, None] - centres) ** 2).sum(2).argmin(1)).all()
    assert counts.sum() == 4096 and (sums.sum(0) == points.sum(0)).all()
    assert whole > 3000
