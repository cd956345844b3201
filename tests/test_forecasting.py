"""Backtests and forecasts that see only the past, and runs cut to their requests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.operators import forest, panel
from panelwright.operators.features import past_features
from panelwright.plans import backtest, jobs
from panelwright.plans import pipelines as P

SCHEMA = "entity string, period int, inflation double, gdp_growth double"


def made_up_series(changed: dict | None = None):
    """26 invented years of one entity; ``changed`` replaces the growth of some years."""
    growth = {2000 + i: float((i * 7) % 11) for i in range(26)} | (changed or {})
    return [("AAA", year, float(year % 5), value) for year, value in growth.items()]


def test_lags_look_back_only_and_a_row_for_the_next_year_follows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("A", 2000, None, 1.0), ("A", 2001, 5.0, nan), ("A", 2003, inf, 3.0), ("B", 1999, None, None)]
    got = past_features(spark.createDataFrame(rows, SCHEMA), lags=2).orderBy("entity", "period").collect()
    assert [tuple(r) for r in got] == [
        ("A", 2000, False, 1.0, None, None, None, None),
        ("A", 2001, False, None, None, 1.0, None, None),
        ("A", 2003, False, 3.0, 5.0, 1.0, None, 1.0),
        ("A", 2004, True, None, 5.0, 3.0, 5.0, 1.0),
        ("B", 1999, False, None, None, None, None, None),
        ("B", 2000, True, None, None, None, None, None),
    ]


def test_a_year_never_changes_its_own_prediction(spark, scratch):
    found = []
    for name, changed in (("as_is", {}), ("changed", {2023: 500.0})):
        out = os.path.join(scratch, f"past_only_{name}")
        past = past_features(spark.createDataFrame(made_up_series(changed), SCHEMA))
        scored = backtest.past_only_bench(spark, past, out, n_trees=20).collect()
        found.append({r.period: r.prediction for r in spark.read.parquet(f"{out}/predictions").collect()})
        assert [(r.entity, r.status, r.n_train, r.n_test) for r in scored] == [("AAA", "ok", 19, 4)]
    test_years = [2022, 2023, 2024, 2025]
    growth = {year: value for _, year, _, value in made_up_series({2023: 500.0})}
    naive = math.sqrt(sum((growth[y] - growth[y - 1]) ** 2 for y in test_years) / 4)
    assert scored[0].rmse_naive == pytest.approx(naive)
    assert sorted(found[0]) == test_years
    assert all(found[0][y] == found[1][y] for y in (2022, 2023))


def test_next_year_is_forecast_from_all_complete_rows(spark):
    short = [("B", 2000 + i, 1.0, 2.0) for i in range(8)]
    past = past_features(spark.createDataFrame(made_up_series() + short + [("C", 2010, None, None)], SCHEMA))
    got = {r.entity: tuple(r)[1:] for r in backtest.next_forecasts(past, n_trees=30).collect()}
    values = {year: (inflation, growth) for _, year, inflation, growth in made_up_series()}
    lags = {y: [v for k in (1, 2, 3) for v in values[y - k]] for y in range(2003, 2027)}
    train = np.array([lags[y] for y in range(2003, 2026)])
    alone = forest.fit_forest(train, np.array([values[y][1] for y in range(2003, 2026)]), 30, 42)
    assert got["AAA"] == (2026, 23, pytest.approx(forest.predict(alone, np.array([lags[2026]]))[0]))
    assert got["B"] == (2008, 5, None) and got["C"] == (2011, 0, None)


def test_accuracy_table_equals_forests_fitted_outside_spark(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    table = {r.entity: r for r in jobs.forest_holdout_r2(spark, small).collect()}
    rows = backtest.model_rows(P.partner_splits(spark, small)).orderBy("entity", "period").toPandas()
    assert set(table) == set(rows[rows.split == "test"].entity)
    for entity in sorted(table)[:3]:
        own = rows[rows.entity == entity]
        train, test = own[own.split == "train"], own[own.split == "test"]
        fitted = forest.fit_forest(np.stack(train.features), train.label.to_numpy(), 300, 42)
        errors = test.label.to_numpy() - forest.predict(fitted, np.stack(test.features))
        assert table[entity].n_test == len(test)
        assert table[entity].rmse_test == pytest.approx(math.sqrt((errors**2).mean()))
        spread = ((test.label - test.label.mean()) ** 2).sum()
        if len(test) > 1 and spread > 0:
            assert table[entity].r2_test == pytest.approx(1 - (errors**2).sum() / spread)


def test_runs_keep_what_they_asked_for(spark):
    runs = spark.createDataFrame(
        [(1, "bulk", [" aaa", "AAA", None, ""], 2001, None), (2, "api", ["bbb"], None, 2001), (3, "api", ["AAA"], None, None)],
        "run_id long, mode string, requested_codes array<string>, start_period int, end_period int",
    )
    rows = [(run, mode, e, y) for run, mode in ((1, "bulk"), (2, "api"), (3, "bulk"), (4, "api")) for e in ("AAA", "BBB") for y in (2000, 2001, 2002)]
    got = panel.as_requested(spark.createDataFrame(rows, "run_id long, mode string, entity string, period int"), runs)
    assert sorted((r.run_id, r.entity, r.period) for r in got.collect()) == [
        (1, "AAA", 2001), (1, "AAA", 2002), (2, "BBB", 2000), (2, "BBB", 2001),
    ]


def test_feature_table_of_requested_runs(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    got = jobs.fetch_as_requested(spark, small)
    assert got.columns[:5] == ["run_id", "entity", "period", "inflation", "gdp_growth"]
    assert got.count() == got.select("run_id", "entity", "period").distinct().count() > 0
    one = got.agg(F.min("entity")).first()[0]
    narrowed = jobs.fetch_as_requested(spark, small, [one.lower()], 2000, 2010)
    assert {r.entity for r in narrowed.select("entity").distinct().collect()} == {one}
