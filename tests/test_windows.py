"""Gap filling, lags, differences and chronological splits, checked against
a plain-Python computation over small random panels with gaps."""

from __future__ import annotations

import math
import random

import pytest

from panelwright.operators import features, fill, splits

SCHEMA = "entity string, period int, inflation double, gdp_growth double"


def random_panel(seed: int, entities: int = 6, max_len: int = 40):
    rng = random.Random(seed)
    rows = []
    for e in range(entities):
        years = sorted(rng.sample(range(1960, 2030), rng.randint(0, max_len)))
        for y in years:
            def v():
                return None if rng.random() < 0.3 else round(rng.uniform(-10, 10), 3)
            rows.append((f"E{e}", y, v(), v()))
    rng.shuffle(rows)
    return rows


def by_entity(rows):
    out: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        out.setdefault(r[0], []).append(r)
    return out


def brute_fill(rows, backward: bool):
    out = []
    for series in by_entity(rows).values():
        cols = [list(c) for c in zip(*series)]
        for j in (2, 3):
            last = None
            for i, x in enumerate(cols[j]):
                last = x if x is not None else last
                cols[j][i] = last
            if backward:
                nxt = None
                for i in range(len(cols[j]) - 1, -1, -1):
                    nxt = cols[j][i] if cols[j][i] is not None else nxt
                    cols[j][i] = nxt
        out.extend(zip(*cols))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("backward", [False, True])
def test_fill_gaps_matches_brute_force(spark, seed, backward):
    rows = random_panel(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, fill.fill_gaps(df, ["inflation", "gdp_growth"], backward=backward).collect()))
    assert got == brute_fill(rows, backward)


def test_clean_panel_cuts_before_filling(spark):
    rows = [("A", 1989, 1.0, 1.0), ("A", 1991, None, 2.0), ("A", 1992, 3.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, fill.clean_panel(df, start=1991).collect()))
    # 1989 is outside the range, so it never fills 1991; 1992's value fills backward.
    assert got == [("A", 1991, 3.0, 2.0), ("A", 1992, 3.0, 2.0)]


def brute_lags(rows, lags=3):
    out = []
    for series in by_entity(rows).values():
        for i, r in enumerate(series):
            lag = []
            for k in range(1, lags + 1):
                for j in (2, 3):
                    lag.append(series[i - k][j] if i - k >= 0 else None)
            diffs = []
            for j in (2, 3):
                prev = series[i - 1][j] if i > 0 else None
                diffs.append(None if prev is None or r[j] is None else r[j] - prev)
            out.append((*r, *lag, *diffs))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("seed", [4, 5])
def test_lags_and_diffs_match_brute_force(spark, seed):
    rows = random_panel(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, features.add_lags_and_diffs(df).collect()), key=lambda r: (r[0], r[1]))
    want = sorted(brute_lags(rows), key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) if isinstance(y, float) or y is None else x == y for x, y in zip(g, w))


def test_make_features_keeps_only_complete_rows(spark):
    rows = random_panel(6)
    df = fill.fill_gaps(spark.createDataFrame(rows, SCHEMA), ["inflation", "gdp_growth"])
    out = features.make_features(df)
    assert out.columns[:4] == ["entity", "period", "inflation", "gdp_growth"]
    assert all(v is not None for r in out.collect() for v in r)


def brute_splits(n: int, ratio: float = 0.15, k: int = 5):
    cutoff = math.floor(n * (1.0 - ratio))
    split = ["train" if i < cutoff else "test" for i in range(n)]
    folds = []
    if cutoff >= k + 1:
        size = cutoff // (k + 1)
        for f in range(k):
            start = cutoff - (k - f) * size
            folds += [(f, i, "train") for i in range(start)] + [(f, i, "test") for i in range(start, start + size)]
    return cutoff, split, folds


def test_holdout_and_folds_match_brute_force(spark):
    lengths = {"E0": 0, "E1": 1, "E2": 2, "E3": 3, "E4": 7, "E5": 8, "E6": 20, "E7": 90, "E8": 33}
    rows = [(e, 2000 + i, 0.0, 0.0) for e, n in lengths.items() for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    split_rows = splits.holdout_split(df)
    got_split = {(r.entity, r.pos): r.split for r in split_rows.collect()}
    got_folds = {(r.entity, r.fold, r.pos, r.role) for r in splits.expanding_folds(split_rows).collect()}
    want_split, want_folds = {}, set()
    for e, n in lengths.items():
        cutoff, split, folds = brute_splits(n)
        if cutoff >= 2:
            want_split.update({(e, i): s for i, s in enumerate(split)})
            want_folds |= {(e, f, i, role) for f, i, role in folds}
    assert got_split == want_split
    assert got_folds == want_folds


def test_ninety_rows_at_thirty_percent_train_on_sixty_two(spark):
    df = spark.createDataFrame([("A", 1900 + i, 0.0, 0.0) for i in range(90)], SCHEMA)
    assert splits.holdout_split(df, ratio=0.3).where("split = 'train'").count() == 62
