"""One forest for all entities, scored per entity.

Entities' own forests see few rows each.  Here all entities' earlier years
train a single forest, which may learn what they have in common.  Its rows
have no bound, so Spark grows the trees across tasks; no task holds them all.

Growing depends on how rows are dealt to partitions.  Rows are therefore dealt by
entity and period into partitions whose number follows from that of the rows, and sorted
there, so that the same rows give the same forest on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators import features, metrics
from panelwright.plans.backtest import PAST_FEATURES

#: The first year that is tested.
TEST_FROM = 2020
N_TREES, SEED, DEPTH, LEAF_ROWS, BINS = 300, 42, 8, 5, 32
#: Rows in a partition; their number alone decides how many there are.
TASK_ROWS = 50_000


def with_vector(rows: DataFrame, columns: Sequence[str] = PAST_FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows)


def fit_pooled(train: DataFrame, path: str, n_trees: int = N_TREES, seed: int = SEED, depth: int = DEPTH) -> RandomForestRegressionModel:
    """Fit one forest on all rows (``entity, period, features, label``) and save it as ``path``."""
    dealt = train.repartition(4 + train.count() // TASK_ROWS, "entity", "period").sortWithinPartitions("entity", "period")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=n_trees, seed=seed, maxDepth=depth, minInstancesPerNode=LEAF_ROWS, maxBins=BINS,
        featureSubsetStrategy="all", maxMemoryInMB=512,
    )
    forest.fit(dealt).write().save(path)
    return RandomForestRegressionModel.load(path)


def pooled_backtest(past_rows: DataFrame, out: str, test_from: int = TEST_FROM, n_trees: int = N_TREES, depth: int = DEPTH) -> DataFrame:
    """Train on all entities' years before ``test_from``, test on the others, beside the persistence forecast.

    ``past_rows`` come from :func:`~panelwright.operators.features.past_features`, so no feature
    holds a value of the predicted year.  Writes the rows, the model and the predictions below
    ``out``.  Returns one row for each entity with a test row; without any training
    row the forest's scores are null.
    """
    spark = past_rows.sparkSession
    complete = features.drop_incomplete(past_rows, ["gdp_growth", *PAST_FEATURES]).drop("ahead")
    complete.withColumnRenamed("gdp_growth", "label").write.parquet(f"{out}/rows")
    rows = with_vector(spark.read.parquet(f"{out}/rows"))
    train, test = rows.where(F.col("period") < test_from), rows.where(F.col("period") >= test_from)
    if train.isEmpty():
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = fit_pooled(train, f"{out}/model", n_trees, SEED, depth).transform(test)
    scored.select("entity", "period", F.col("label").alias("actual"), "prediction", "gdp_growth_lag1").write.parquet(f"{out}/predictions")
    known = F.count("prediction") > 0
    return spark.read.parquet(f"{out}/predictions").groupBy("entity").agg(
        F.count("*").cast("int").alias("n_test"), metrics.rmse_agg().alias("rmse_test"), F.when(known, metrics.r2_agg()).alias("r2_test"),
        metrics.rmse_agg("actual", "gdp_growth_lag1").alias("rmse_naive"),
    )
