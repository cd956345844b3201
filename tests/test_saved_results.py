"""Jobs that continue from what an earlier call saved, and the choice of entities and years."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from panelwright.plans import backtest, jobs
from panelwright.plans import pipelines as P
from panelwright.plans.merge import committed_versions
from panelwright.sources.csv_files import MissingInputError
from panelwright.sources.tables import SCHEMAS, read_table


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def new_folder(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def observations_of(spark, small, folder, runs, even):
    """Land one file of records, split by ``obs_id``, in ``folder``."""
    rows = read_table(spark, small, "observations").where((F.col("obs_id") % 2 == 0) == F.lit(even))
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/observations.parquet")
    if runs:
        read_table(spark, small, "fetch_runs").write.parquet(f"{folder}/fetch_runs.parquet")


def test_second_upsert_merges_into_the_first_calls_table(spark, small, new_folder):
    halves = [f"{new_folder}/{name}" for name in ("one", "two")]
    for folder, even in zip(halves, (True, False)):
        observations_of(spark, small, folder, True, even)
        merged = jobs.panel_upsert_latest(spark, folder, f"{new_folder}/panel")
    assert committed_versions(spark, f"{new_folder}/panel") == [1, 2]
    assert same_rows(merged, jobs.current_panel(spark, small))


@pytest.mark.parametrize("job", [jobs.stream_landing_counts, jobs.stream_first_arrival_dedup, jobs.stream_current_panel])
def test_stopped_stream_resumes_with_the_files_that_landed_since(spark, small, new_folder, job):
    landing, out = f"{new_folder}/landing", f"{new_folder}/out"
    observations_of(spark, small, landing, True, True)
    job(spark, landing, out)
    observations_of(spark, small, landing, False, False)
    resumed = job(spark, landing, out)
    assert committed_versions(spark, f"{out}/table") == [1, 2]
    assert same_rows(resumed, job(spark, small))


def test_watermark_counts_the_rows_of_closed_hours(spark, new_folder):
    def landed(obs_id, when):
        row = dict.fromkeys(SCHEMAS["observations"].fieldNames())
        return tuple((row | {"obs_id": obs_id, "fetched_at": when, "loaded_at": when}).values())

    day = dt.datetime(2024, 5, 1, 10)
    times = [day, day + dt.timedelta(minutes=59), day + dt.timedelta(hours=1), day + dt.timedelta(days=3)]
    rows = [landed(i, t) for i, t in enumerate(times)]
    spark.createDataFrame(rows, SCHEMAS["observations"]).write.parquet(f"{new_folder}/observations.parquet")
    got = {r.hour_start: r.n_rows for r in jobs.stream_hourly_counts_with_watermark(spark, new_folder).collect()}
    assert got == {day: 2, day + dt.timedelta(hours=1): 1}


def test_report_reads_saved_results_and_needs_all_of_them(spark, small, new_folder):
    with pytest.raises(MissingInputError):
        jobs.report_command(spark, small, new_folder)
    names = [r.entity for r in P.partner_features(spark, small).groupBy("entity").count().orderBy(F.desc("count"), "entity").limit(2).collect()]
    jobs.save_benchmark(spark, small, new_folder, names)
    metrics = spark.read.parquet(f"{new_folder}/bench/metrics")
    assert {r.entity for r in metrics.collect()} == set(names)
    text = "\n".join(str(tuple(r)) for r in jobs.report_command(spark, small, new_folder).collect())
    assert all(name in text for name in names)


def test_chosen_entities_and_years(spark, small):
    everything = jobs.clean_panel(spark, small)
    name = everything.agg(F.min("entity")).first()[0]
    chosen = jobs.clean_panel(spark, small, [f" {name.lower()} "], 2000, 2010)
    years = {r.period for r in everything.where((F.col("entity") == name) & F.col("period").between(2000, 2010)).collect()}
    assert {(r.entity, r.period) for r in chosen.collect()} == {(name, year) for year in years}


def test_cross_validation_scans_its_rows_once_and_counts_them(spark, new_folder):
    # A made-up series: growth repeats, so the forest has something to fit.
    rows = [("AAA", 2000 + i, float(i % 5), float(i % 3)) for i in range(23)]
    panel = spark.createDataFrame(rows, "entity string, period int, inflation double, gdp_growth double")
    panel.write.parquet(new_folder)
    split = backtest.splits.holdout_split(backtest.features.make_features(spark.read.parquet(new_folder), P.CORE, 3))
    scored = backtest.cross_validate(split, n_trees=5)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    # 20 feature rows: 17 train, in five folds of two test rows each.
    assert sorted((r.fold, r.n_train, r.n_test) for r in scored.collect()) == [(k, 7 + 2 * k, 2) for k in range(5)]


def test_approximate_summaries_stay_close_to_exact_ones(spark, small):
    values: dict[tuple, list] = {}
    for r in jobs.current_panel(spark, small).where("value is not null").collect():
        values.setdefault((r.indicator_code, r.period), []).append(r.value)
    got = jobs.approx_cross_section_quantiles(spark, small).collect()
    assert {(r.indicator_code, r.period) for r in got} == set(values)
    for r in got:
        exact = sorted(values[r.indicator_code, r.period])
        assert r.n == len(exact)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(v < value for v in exact), sum(v <= value for v in exact)
            assert value in exact and below - 1 <= share * len(exact) * 1.01 and upto + 1 >= share * len(exact) * 0.99

    reporting: dict[str, set] = {}
    for r in P.per_run_first(spark, small).collect():
        reporting.setdefault(r.indicator_code, set()).update([r.entity] if r.value is not None else [])
    found = {r.indicator_code: r.n_entities for r in jobs.approx_reporting_entities(spark, small).collect()}
    assert found.keys() == reporting.keys()
    assert all(abs(found[code] - len(entities)) <= 0.05 * len(entities) for code, entities in reporting.items())
