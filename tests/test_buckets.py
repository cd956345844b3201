"""Tables kept in buckets, the refreshed feature table, and late revisions."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from panelwright.plans import jobs, refresh
from panelwright.plans.buckets import Store
from panelwright.plans.merge import committed_versions
from panelwright.sources.tables import read_table

ROWS = "id int, value string"


@pytest.fixture()
def folder(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_change_rewrites_only_its_buckets(spark, folder):
    store = Store(spark, folder, {"a": ["id"]}, buckets=8)
    rows = spark.createDataFrame([(i, "old") for i in range(40)], ROWS)
    store.replace("a", rows, store.touched("a", rows))
    assert Store(spark, folder, {"a": ["id"]}, 8).read("a", ROWS).isEmpty()  # not yet published
    store.publish()
    before = dict(store.folders)

    change = spark.createDataFrame([(3, "new")], ROWS)
    touched = store.touched("a", change)
    store.replace("a", store.read("a", ROWS, touched).where("id != 3").union(change), touched)
    store.publish()
    again = Store(spark, folder, {"a": ["id"]}, 8)
    assert {r.id: r.value for r in again.read("a", ROWS).collect()} == {i: "new" if i == 3 else "old" for i in range(40)}
    assert {b for (_, b), f in again.folders.items() if before["a", b] != f} == set(touched) and len(touched) == 1

    again.replace("a", change.limit(0), touched)
    again.publish()
    assert len(again.folders) == len(before) - 1 and again.read("a", ROWS, touched).isEmpty()


def test_runs_refresh_the_features_in_any_order(spark, small, folder):
    runs = [r.run_id for r in read_table(spark, small, "observations").select("run_id").distinct().orderBy("run_id").collect()]
    want = refresh.features_of(jobs.current_panel(spark, small)).collect()
    assert want
    for some in (runs[::2], runs[1::2], runs[:1]):
        got = jobs.refresh_features(spark, small, folder, some)
    assert sorted(got.collect()) == sorted(want) == sorted(jobs.refresh_features(spark, small).collect())
    # The last call applied a known run again: no feature bucket was written for it.
    assert len(committed_versions(spark, f"{folder}/features")) == 2


def late_revisions(records, runs):
    """Apply one record after the other to a panel held in memory."""
    started = {r.run_id: r.started_at for r in runs}
    rank = lambda r: (started.get(r.run_id) is not None, started.get(r.run_id) or 0, r.run_id, -r.obs_id)
    panel, counts = {}, {}
    for r in sorted(records, key=lambda r: (r.loaded_at, r.obs_id)):
        key = r.entity, r.indicator_code, r.period
        old = panel.get(key)
        panel[key] = new = r if old is None or rank(r) > rank(old) else old
        if (r.loaded_at - r.fetched_at).total_seconds() > 86400:
            late, added, revised = counts.get(r.run_id, (0, 0, 0))
            counts[r.run_id] = late + 1, added + (old is None), revised + (old is not None and old.value != new.value)
    return counts


@pytest.mark.parametrize("batches", [1, 3])
def test_late_revisions(spark, data_root, folder, batches):
    from panelwright.operators.records import candidate_records

    data = os.path.join(data_root, "sf0.01")
    # A slice of the entities, landed in one or several files in landing order.
    rows = read_table(spark, data, "observations").where("request_code like '%7' or request_code = 'xag'")
    times = rows.approxQuantile("obs_id", [i / batches for i in range(1, batches)], 0.0) if batches > 1 else []
    read_table(spark, data, "fetch_runs").write.parquet(f"{folder}/fetch_runs.parquet")
    by_landing = rows.select(F.percentile_approx("loaded_at", [i / batches for i in range(1, batches)] or [1.0], 10_000)).first()[0] if times else []
    for k in range(batches):
        part = rows
        if k:
            part = part.where(F.col("loaded_at") > F.lit(by_landing[k - 1]))
        if k < batches - 1:
            part = part.where(F.col("loaded_at") <= F.lit(by_landing[k]))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/observations.parquet")
        got = jobs.stream_late_revisions(spark, folder, f"{folder}/out")
    valid = candidate_records(rows).join(rows.select("obs_id", "loaded_at", "fetched_at"), "obs_id").collect()
    want = late_revisions(valid, read_table(spark, data, "fetch_runs").collect())
    assert {r.run_id: (r.n_late, r.n_new, r.n_revised) for r in got.collect()} == want
    assert sum(x[1] + x[2] for x in want.values()) > 0


def test_late_revisions_hold_only_what_both_steps_need(spark, folder, monkeypatch):
    from panelwright.streaming import revisions

    schema = "entity string, indicator_code string, period int, value double, run_id long, obs_id long, loaded_at timestamp_ntz, late boolean"
    hour = lambda h: dt.datetime(2024, 5, 1, h)
    runs = spark.createDataFrame([(1, hour(0)), (2, hour(1))], "run_id long, started_at timestamp_ntz")
    first = [
        ("A", "x", 2000, 1.0, 1, 1, hour(2), False), ("A", "x", 2000, None, 2, 2, hour(3), True), ("A", "x", 2000, 5.0, 2, 3, hour(4), False),
        ("B", "x", 2000, None, 1, 4, hour(2), True), ("B", "x", 2000, None, 2, 5, None, None), ("C", "x", 2000, 1.0, 7, 6, hour(2), False),
    ]
    second = [("C", "x", 2000, 2.0, 1, 7, hour(5), True), ("A", "x", 2000, 9.0, 1, 8, hour(5), True)]
    held, frame = [], type(runs)
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: held.append(self.count()) or persist(self, *level))
    for number, rows in enumerate([first, second, []], 1):
        store = Store(spark, folder, revisions.KEYS)
        revisions.apply_batch(spark.createDataFrame(rows, schema), runs, store, number)
        if number == 1:
            # The last record of each of three keys and one late record before it; then the counts of two runs.
            assert held == [4, 2]
    # A record without landing time comes first, and a run outside the register ranks lowest.
    assert {tuple(r) for r in revisions.read_counts(spark, folder).collect()} == {(1, 3, 0, 1), (2, 1, 0, 1)}
    assert len({r.entity for r in Store(spark, folder, revisions.KEYS).read("winners", "entity string").collect()}) == 3
