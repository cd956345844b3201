"""One long series in blocks gives what windows over the whole series give."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from panelwright.functions.parsing import finite_or_null, parse_value
from panelwright.operators import features, fill, long_series, splits
from panelwright.plans import jobs

CORE = ("inflation", "gdp_growth")


def by_windows(series):
    """Fill, lag and split with a window over the whole series."""
    clean = fill.clean_panel(series.withColumn("entity", F.lit("one")), CORE, None, None)
    rows = splits.holdout_split(features.make_features(clean, CORE, 3))
    tested = splits.expanding_folds(rows).where("role = 'test'").select("period", "fold")
    return {r.period: r.asDict() for r in rows.join(tested, "period", "left").drop("entity", "n", "cutoff").collect()}


def in_blocks(series, block_rows):
    rows, n = long_series.long_series_features(series, "period", CORE, 3, block_rows)
    return {r.period: r.asDict() for r in long_series.with_split_and_fold(rows, n).collect()}


@pytest.mark.parametrize("n", [0, 3, 5, 6, 9, 200])
@pytest.mark.parametrize("block_rows", [4, 7, 1000])
def test_blocks_equal_windows(spark, n, block_rows):
    rng = random.Random(n)
    value = lambda share: rng.random() if rng.random() < share else None
    # Long gaps: whole blocks hold no value at all.
    rows = [(10 * i, value(0.05), value(0.4) if i % 50 > 20 else None) for i in range(n)]
    if n > 100:
        rows[60] = (600, 1.5, 2.5)
    rng.shuffle(rows)
    series = spark.createDataFrame(rows, "period int, inflation double, gdp_growth double")
    assert in_blocks(series, block_rows) == by_windows(series)


def test_landed_records_as_one_series(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    obs = spark.read.parquet(f"{data}/observations.parquet")
    value = finite_or_null(parse_value("value_text"))
    steps = obs.select(
        F.col("obs_id").alias("period"), F.when(F.col("indicator_code") == "PRC.CONS.YOY", value).alias("inflation"),
        F.when(F.col("indicator_code") == "OUT.REAL.GRW", value).alias("gdp_growth"),
    )
    want = by_windows(steps)
    got = {r.obs_id: r.asDict() for r in jobs.long_series_features(spark, data).collect()}
    assert len(got) == obs.count() - 3
    assert {k: v | {"period": k} for k, v in got.items()} == {k: v | {"obs_id": k} for k, v in want.items()}


def test_sorted_rows_are_read_once_for_the_features(spark):
    series = spark.createDataFrame([(3, None, 1.0), (1, 2.0, None), (2, None, None), (5, 4.0, 3.0), (4, None, None)], "period int, inflation double, gdp_growth double")
    rows, n = long_series.long_series_features(series, "period", CORE, 3, 4)
    relations = [x for x in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation [" in x]
    assert sum("_at#" in x for x in relations) == 1
    assert n == 2 and [(r.period, r.inflation, r.gdp_growth, r.gdp_growth_lag3) for r in rows.orderBy("pos").collect()] == [(4, 2.0, 1.0, 1.0), (5, 4.0, 3.0, 1.0)]
    assert long_series.long_series_features(series.withColumn("inflation", F.lit(None).cast("double")), "period", CORE, 3, 4)[1] == 0
