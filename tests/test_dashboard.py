"""Dashboard pages from saved results, members of aggregates, and the pooled forest."""

from __future__ import annotations

import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from panelwright.operators import regions
from panelwright.plans import backtest, jobs, pooled
from panelwright.plans import pipelines as P
from panelwright.sources.csv_files import MissingInputError


@pytest.fixture()
def folder(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def made_up_panel(spark, entities, years=range(1991, 2025)):
    """A made-up panel in which growth follows last year's inflation."""
    rows = [(e, y, float((y * 7 + len(e)) % 11), 0.5 * ((y - 1) * 7 % 11) + len(e) / 10) for e in entities for y in years]
    return spark.createDataFrame(rows, "entity string, period int, inflation double, gdp_growth double")


def test_pages_hold_what_was_saved(spark, data_root, folder):
    small = os.path.join(data_root, "sf0.001")
    with pytest.raises(MissingInputError):
        jobs.dashboard_command(spark, small, folder)
    names = [r.entity for r in P.partner_clean(spark, small).groupBy("entity").count().orderBy("count", "entity").collect()]
    jobs.save_benchmark(spark, small, folder, [*names[:3], *names[-2:]])
    got = {r.entity: r for r in jobs.dashboard_command(spark, small, folder).collect()}
    clean = jobs.clean_panel(spark, small).collect()
    scores = {r.entity: r for r in spark.read.parquet(f"{folder}/bench/metrics").collect()}
    assert set(got) == {*names[:3], *names[-2:]}
    for name, page in got.items():
        assert [tuple(x) for x in page.series] == sorted((r.period, r.inflation, r.gdp_growth) for r in clean if r.entity == name)
        assert page.rmse_test == (scores[name].rmse_test if name in scores else None)
        if page.rmse_test is not None:
            assert page.rmse_test == pytest.approx(math.sqrt(sum((x.actual - x.prediction) ** 2 for x in page.holdout) / len(page.holdout)))
    assert sum(page.rmse_test is not None for page in got.values()) >= 2


def test_short_series_get_predictions_but_no_scores(spark, folder):
    rows = made_up_panel(spark, ["AAA"]).union(made_up_panel(spark, ["BBBB"], range(2015, 2022)))
    feats = backtest.features.make_features(rows, P.CORE, 3)
    got = {r.entity: r for r in backtest.forest_bench(spark, feats, folder, n_trees=5).collect()}
    assert {e: r.status for e, r in got.items()} == {"AAA": "ok", "BBBB": "too_short"}
    assert (got["BBBB"].n_train, got["BBBB"].n_test, got["BBBB"].rmse_test) == (3, 1, None)
    assert spark.read.parquet(f"{folder}/predictions").where("entity = 'BBBB'").count() == 1


def test_members_of_aggregates(spark):
    register = [
        ("A", False, "X1"), ("B", False, "X2"), ("C", False, None), ("D", False, "gone"), ("X1", True, "X2"), ("X2", True, "X3"), ("X3", True, "X1"),
        ("E", False, "E"), ("F", False, "A"),
    ]
    frame = spark.createDataFrame(register, "entity_code string, is_aggregate boolean, parent_code string")
    found = regions.memberships(frame, lambda rows: rows.persist())
    assert sorted(map(tuple, found.collect())) == sorted(
        [(e, x) for e in "ABF" for x in ("X1", "X2", "X3")] + [("D", "gone"), ("F", "A")]
    )


def test_pooled_forest(spark, folder):
    entities = ["A" * n for n in range(1, 9)]
    panel = made_up_panel(spark, entities).union(made_up_panel(spark, ["NEW"], range(2018, 2025)))
    past = backtest.features.past_features(panel)
    got = {r.entity: r for r in pooled.pooled_backtest(past, f"{folder}/one", n_trees=10).collect()}
    # The new entity has no year to train on, and is tested all the same.
    assert {e: r.n_test for e, r in got.items()} == {**dict.fromkeys(entities, 5), "NEW": 4}
    assert all(r.rmse_test < r.rmse_naive for r in got.values())
    found = spark.read.parquet(f"{folder}/one/predictions")
    low, high = spark.read.parquet(f"{folder}/one/rows").where("period < 2020").agg(F.min("label"), F.max("label")).first()
    assert found.where((F.col("prediction") < low - 1e-9) | (F.col("prediction") > high + 1e-9)).isEmpty()

    # Other values of a year change no prediction for that year or an earlier one.
    other = panel.withColumn("gdp_growth", F.when(F.col("period") == 2022, F.col("gdp_growth") * 3 + 1).otherwise(F.col("gdp_growth")))
    pooled.pooled_backtest(backtest.features.past_features(other.repartition(7)), f"{folder}/two", n_trees=10)
    moved = spark.read.parquet(f"{folder}/two/predictions").join(found.withColumnRenamed("prediction", "was"), ["entity", "period"])
    assert {r.period for r in moved.where("prediction != was").collect()} and moved.where("prediction != was and period <= 2022").isEmpty()
    assert pooled.pooled_backtest(past.where("period >= 2020"), f"{folder}/three").where("rmse_test is not null or n_test = 0").isEmpty()
