"""Current panel across runs: latest started run wins, merges are associative."""

from __future__ import annotations

import datetime as dt
import os
import random

from panelwright.operators import vintage
from panelwright.plans.merge import committed_versions, merge_runs_into_panel

PER_RUN = "run_id long, entity string, indicator_code string, period int, value double, obs_id long"
RUNS = "run_id long, started_at timestamp_ntz"


def runs_rows():
    t = dt.datetime(2024, 1, 1)
    # run 3 and run 4 start at the same time: the larger id wins; run 9 is not listed.
    return [(1, t), (2, t + dt.timedelta(days=2)), (3, t + dt.timedelta(days=1)), (4, t + dt.timedelta(days=1))]


def per_run_rows(seed: int):
    # Random records made up for the test.
    rng = random.Random(seed)
    rows, oid = [], 0
    for run in (1, 2, 3, 4, 9):
        for e in ("USA", "DEU"):
            for y in range(2000, 2006):
                if rng.random() < 0.6:
                    oid += 1
                    rows.append((run, e, "A", y, None if rng.random() < 0.2 else rng.uniform(-5, 5), oid))
    return rows


def brute_latest(rows):
    order = {r: (1, s, r) for r, s in runs_rows()}
    best = {}
    for run, e, ind, y, v, _ in rows:
        rank = order.get(run, (0, dt.datetime.min, run))
        key = (e, ind, y)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, v, run)
    return {k: (v, run) for k, (_, v, run) in best.items()}


def test_latest_run_wins_matches_brute_force(spark):
    rows = per_run_rows(1)
    got = vintage.panel_upsert_latest(spark.createDataFrame(rows, PER_RUN), spark.createDataFrame(runs_rows(), RUNS))
    assert {(r.entity, r.indicator_code, r.period): (r.value, r.run_id) for r in got.collect()} == brute_latest(rows)


def test_incremental_merge_equals_one_pass(spark, scratch):
    rows = per_run_rows(2)
    runs = spark.createDataFrame(runs_rows(), RUNS)
    table = os.path.join(scratch, "current_panel_incremental")
    # Merge one run at a time in a scrambled order, and merge one run twice.
    for run in (4, 1, 9, 2, 3, 2):
        batch = spark.createDataFrame([r for r in rows if r[0] == run], PER_RUN)
        out = merge_runs_into_panel(spark, table, batch, runs)
    assert committed_versions(spark, table) == [1, 2, 3, 4, 5, 6]
    got = {(r.entity, r.indicator_code, r.period): (r.value, r.run_id) for r in out.collect()}
    assert got == brute_latest(rows)


def test_revision_history_counts_listed_runs_only(spark):
    rows = [
        (1, "USA", "A", 2000, 1.0, 1), (3, "USA", "A", 2000, 4.0, 2), (2, "USA", "A", 2000, 2.5, 3),
        (9, "USA", "A", 2000, 100.0, 4), (1, "DEU", "A", 2000, None, 5), (2, "DEU", "A", 2000, 3.0, 6),
        (1, "FRA", "A", 2000, 1.0, 7),
    ]
    got = {
        r.entity: (r.n_runs, r.n_values, r.first_value, r.last_value, r.max_revision)
        for r in vintage.revision_history(spark.createDataFrame(rows, PER_RUN), spark.createDataFrame(runs_rows(), RUNS)).collect()
    }
    # USA in start order: run 1 (1.0), run 3 (4.0), run 2 (2.5).
    assert got == {"USA": (3, 3, 1.0, 2.5, 3.0), "DEU": (2, 1, None, 3.0, None)}


def test_raw_candidates_give_the_per_run_first_answer(spark):
    from panelwright.operators.records import dedup_keep_first

    rows = per_run_rows(3)
    # Repeat every record later in its run with another value: the first arrival must still win.
    later = [(run, e, ind, y, 99.0, oid + 1000) for run, e, ind, y, _, oid in rows]
    cands = spark.createDataFrame(rows + later, PER_RUN)
    runs = spark.createDataFrame(runs_rows(), RUNS)
    raw = vintage.panel_upsert_latest(cands, runs)
    first = vintage.panel_upsert_latest(dedup_keep_first(cands), runs)
    assert raw.exceptAll(first).count() == 0 and first.exceptAll(raw).count() == 0
    assert {(r.entity, r.indicator_code, r.period): (r.value, r.run_id) for r in raw.collect()} == brute_latest(rows)
