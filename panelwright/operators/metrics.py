"""Accuracy metrics as grouped aggregates.

RMSE is ``sqrt(avg((y - p)^2))``.  R^2 is ``1 - SSE / SST`` with SST about the
group's own mean; it is null for fewer than two rows, and for a constant label
it is 1 when the fit is exact and 0 otherwise.  Note that Spark's ``regr_r2``
is a squared correlation and is not the same quantity.  Fold summaries use the
population standard deviation (divided by n).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse_agg(actual: str = "actual", predicted: str = "prediction") -> Column:
    return F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2)))


def r2_agg(actual: str = "actual", predicted: str = "prediction") -> Column:
    n = F.count(F.col(actual))
    sse = F.sum(F.pow(F.col(actual) - F.col(predicted), 2))
    sst = F.var_pop(F.col(actual)) * n
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def fold_scores(
    fold_rows: DataFrame,
    keys: Sequence[str] = ("entity", "fold"),
    actual: str = "actual",
    predicted: str = "prediction",
) -> DataFrame:
    """Per fold: train and test counts, test RMSE and ``score = -rmse``.

    Input rows carry ``role`` ('train' / 'test'); test rows carry predictions.
    """
    is_test = F.col("role") == "test"
    err2 = F.when(is_test, F.pow(F.col(actual) - F.col(predicted), 2))
    return (
        fold_rows.groupBy(*keys)
        .agg(
            F.count(F.when(F.col("role") == "train", 1)).cast("int").alias("n_train"),
            F.count(F.when(is_test, 1)).cast("int").alias("n_test"),
            F.sqrt(F.avg(err2)).alias("rmse"),
        )
        .withColumn("score", -F.col("rmse"))
    )


def cv_summary(scores: DataFrame, keys: Sequence[str] = ("entity",), score: str = "score") -> DataFrame:
    """Per group: number of folds, mean score and population standard deviation."""
    return scores.groupBy(*keys).agg(
        F.count(F.col(score)).cast("int").alias("n_folds"),
        F.avg(score).alias("cv_mean"),
        F.stddev_pop(score).alias("cv_std"),
    )
