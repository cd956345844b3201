"""Backtests: the persistence forecast and the per-entity forest benchmark.

Both use the same protocol.  Each entity's feature rows are split in time
(first 85% train, the rest is the hold-out).  Five expanding folds over the
training rows give ``cv_mean`` / ``cv_std`` (mean and population deviation
of minus the fold RMSE); the hold-out gives ``rmse_test`` and ``r2_test``.
Hold-out rows never reach a fit, and there is no refit on the full series.

The forest benchmark fits 300-tree forests per (entity, fold) and per entity
for the hold-out.  Fold forests are fitted and scored in one grouped pass and
discarded; hold-out forests are written to the model table, read back and
scored with a co-grouped pass, so the saved models are exactly the ones
evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.operators import features, metrics, models, splits
from panelwright.plans import pipelines as P

FEATURES = [
    "inflation", "inflation_lag1", "gdp_growth_lag1", "inflation_lag2", "gdp_growth_lag2",
    "inflation_lag3", "gdp_growth_lag3", "dinflation", "dgdp",
]
#: What is known before the predicted year begins.
PAST_FEATURES = features.lag_columns(P.CORE, 3)
#: Fewest training rows for a hold-out forest, and for folds.
MIN_TRAIN, MIN_FOLD_TRAIN = 2, 6


def _entity_counts(split_rows: DataFrame) -> DataFrame:
    return split_rows.groupBy("entity").agg(
        F.first("cutoff").cast("int").alias("n_train"), (F.first("n") - F.first("cutoff")).cast("int").alias("n_test")
    )


def _assemble(counts: DataFrame, fold_scores: DataFrame, test_preds: DataFrame) -> DataFrame:
    cv = metrics.cv_summary(fold_scores).select("entity", "cv_mean", "cv_std")
    test = test_preds.groupBy("entity").agg(
        metrics.rmse_agg().alias("rmse_test"), metrics.r2_agg().alias("r2_test")
    )
    return counts.join(cv, "entity", "left").join(test, "entity", "left").select(
        "entity", "n_train", "n_test", "cv_mean", "cv_std", "rmse_test", "r2_test"
    )


def naive_backtest(split_rows: DataFrame) -> DataFrame:
    """Backtest of 'next year's growth equals this year's' per entity of the split."""
    folds = P.naive_fold_rows(split_rows)
    scores = metrics.fold_scores(folds)
    test = split_rows.where(F.col("split") == "test").select(
        "entity", F.col("gdp_growth").alias("actual"), F.col("gdp_growth_lag1").alias("prediction")
    )
    return _assemble(_entity_counts(split_rows), scores, test)


def model_rows(split_rows: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """``entity, period, split, features, label`` for the model jobs."""
    return features.feature_label_split(split_rows, "gdp_growth", columns, ("entity", "period", "split", "pos", "cutoff"))


def fold_model_rows(split_rows: DataFrame, k: int = 5, columns: Sequence[str] = FEATURES) -> DataFrame:
    return features.feature_label_split(splits.expanding_folds(split_rows, k), "gdp_growth", columns, ("entity", "period", "fold", "role"))


def cross_validate(
    split_rows: DataFrame, n_trees: int = models.N_TREES, seed: int = models.SEED, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Forest per (entity, fold) on the fold's training rows, scored on its test block."""
    preds = models.fit_and_predict(fold_model_rows(split_rows, columns=columns), ("entity", "fold"), n_trees, seed)
    scores = preds.groupBy("entity", "fold").agg(
        F.max("n_train").alias("n_train"), F.count("*").cast("int").alias("n_test"), metrics.rmse_agg().alias("rmse")
    )
    return scores.withColumn("score", -F.col("rmse"))


def fit_holdout_models(
    split_rows: DataFrame, n_trees: int = models.N_TREES, seed: int = models.SEED, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Model table of one forest per entity, fitted on its training rows only."""
    train = model_rows(split_rows, columns).where(F.col("split") == "train")
    return models.fit_models(train, ("entity",), n_trees, seed)


def predict_holdout(model_table: DataFrame, split_rows: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Hold-out rows scored with their entity's forest (observed lags, not recursive)."""
    test = model_rows(split_rows, columns).where(F.col("split") == "test")
    return models.predict_with_models(model_table, test, ("entity",))


def write_models(spark: SparkSession, model_table: DataFrame, path: str) -> DataFrame:
    """Save the model table (one row per entity and tree) and read it back."""
    model_table.write.parquet(path)
    return spark.read.parquet(path)


def forest_bench(
    spark: SparkSession,
    feature_rows: DataFrame,
    out_dir: str,
    ratio: float = 0.15,
    n_trees: int = models.N_TREES,
    seed: int = models.SEED,
    columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """The forest benchmark; writes the split rows, model table, predictions and metrics under ``out_dir``.

    One row per entity with feature rows: status 'ok' when at least six rows
    train, else 'too_short' with null metrics (reported, not fatal).
    """
    pos = splits.positions(feature_rows).withColumn("cutoff", splits.cutoff_expr("n", ratio))
    pos = pos.withColumn("split", F.when(F.col("pos") < F.col("cutoff"), F.lit("train")).otherwise(F.lit("test")))
    # The split rows feed four separate writes; writing them once keeps the
    # feature pipeline from being recomputed for each and cuts the lineage.
    pos.write.parquet(f"{out_dir}/split_rows")
    pos = spark.read.parquet(f"{out_dir}/split_rows")
    counts = _entity_counts(pos)
    ok_rows = pos.where(F.col("cutoff") >= F.lit(MIN_FOLD_TRAIN))

    # Entities with too few rows for folds still get a forest and predictions, but no scores.
    fit_rows = pos.where(F.col("cutoff") >= F.lit(MIN_TRAIN))
    model_table = write_models(spark, fit_holdout_models(fit_rows, n_trees, seed, columns), f"{out_dir}/models")
    preds = predict_holdout(model_table, fit_rows, columns)
    preds.write.parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    scores = cross_validate(ok_rows, n_trees, seed, columns)

    ok = _assemble(counts.join(ok_rows.select("entity").distinct(), "entity", "left_semi"), scores, preds)
    short = counts.join(ok_rows.select("entity").distinct(), "entity", "left_anti")
    out = ok.withColumn("status", F.lit("ok")).unionByName(
        short.select(
            "entity", "n_train", "n_test",
            *[F.lit(None).cast("double").alias(c) for c in ("cv_mean", "cv_std", "rmse_test", "r2_test")],
            F.lit("too_short").alias("status"),
        )
    ).select("entity", "status", "n_train", "n_test", "cv_mean", "cv_std", "rmse_test", "r2_test")
    out.write.parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def past_only_bench(spark: SparkSession, past_rows: DataFrame, out_dir: str, n_trees: int = models.N_TREES) -> DataFrame:
    """The forest benchmark on :func:`features.past_features`, beside the persistence forecast's hold-out error.

    No feature holds a value of the predicted year or a later one, so the
    scores tell how well growth is forecast.
    """
    rows = features.drop_incomplete(past_rows, ["gdp_growth", *PAST_FEATURES]).drop("ahead")
    scores = forest_bench(spark, rows, out_dir, n_trees=n_trees, columns=PAST_FEATURES)
    test = spark.read.parquet(f"{out_dir}/split_rows").where(F.col("split") == "test")
    naive = test.groupBy("entity").agg(metrics.rmse_agg("gdp_growth", "gdp_growth_lag1").alias("rmse_naive"))
    beside = F.when(F.col("status") == "ok", F.col("rmse_naive")).alias("rmse_naive")
    scores.join(naive, "entity", "left").select(*scores.columns, beside).write.parquet(f"{out_dir}/metrics_beside_naive")
    return spark.read.parquet(f"{out_dir}/metrics_beside_naive")


def next_forecasts(past_rows: DataFrame, n_trees: int = models.N_TREES, seed: int = models.SEED) -> DataFrame:
    """Growth in the year after each entity's last row: ``entity, target_period, n_train, prediction``.

    All complete rows of the entity train its forest.  The prediction is null
    for fewer than six of them, or when a lag of the target year is missing.
    """
    complete = F.lit(True)
    for column in PAST_FEATURES:
        complete = complete & F.col(column).isNotNull()
    trains = complete & ~F.col("ahead") & F.col("gdp_growth").isNotNull()
    n_train = F.count(F.when(trains, 1)).over(Window.partitionBy("entity")).cast("int")
    rows = past_rows.select("*", n_train.alias("known")).where(F.col("ahead") | trains)
    usable = rows.where(complete & (F.col("known") >= MIN_FOLD_TRAIN)).withColumn("role", F.when(F.col("ahead"), "test").otherwise("train"))
    usable = features.feature_label_split(usable, "gdp_growth", PAST_FEATURES, ("entity", "period", "role"))
    found = models.fit_and_predict(usable, ("entity",), n_trees, seed).select("entity", "prediction")
    targets = rows.where("ahead").select("entity", F.col("period").alias("target_period"), F.col("known").alias("n_train"))
    return targets.join(found, "entity", "left").select("entity", "target_period", "n_train", "prediction")
