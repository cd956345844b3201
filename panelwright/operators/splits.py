"""Chronological splits: hold-out, expanding-window folds, history checks.

Each entity's feature rows are numbered 0..n-1 in period order.  The first
``floor(n * (1 - ratio))`` rows train and the rest form the hold-out; the
cut-off is computed in double arithmetic (n = 90 at ratio 0.3 gives 62).

Folds cover the n training rows only.  With ``size = n div (K + 1)``, fold
k = 0..K-1 starts at ``n - (K - k) * size``, trains on the rows before it and
tests on the ``size`` rows from it.  Later folds never train on rows after
their test block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, series: Sequence[str] = ("entity",), period: str = "period") -> DataFrame:
    """Add ``pos`` (0-based row position in period order) and ``n`` (series length)."""
    w = Window.partitionBy(*series).orderBy(period)
    g = Window.partitionBy(*series)
    return df.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).withColumn("n", F.count(F.lit(1)).over(g).cast("int"))


def cutoff_expr(n: str = "n", ratio: float = 0.15):
    """``floor(n * (1 - ratio))`` in double arithmetic, as an int."""
    return F.floor(F.col(n).cast("double") * F.lit(1.0 - ratio).cast("double")).cast("int")


def holdout_split(
    features: DataFrame,
    ratio: float = 0.15,
    series: Sequence[str] = ("entity",),
    period: str = "period",
    min_train: int = 2,
) -> DataFrame:
    """Add ``pos``, ``n``, ``cutoff`` and ``split`` ('train' / 'test').

    Entities whose cut-off is below ``min_train`` rows are left out.
    """
    out = positions(features, series, period).withColumn("cutoff", cutoff_expr("n", ratio))
    return out.where(F.col("cutoff") >= F.lit(min_train)).withColumn(
        "split", F.when(F.col("pos") < F.col("cutoff"), F.lit("train")).otherwise(F.lit("test"))
    )


def expanding_folds(
    split_rows: DataFrame,
    k: int = 5,
    series: Sequence[str] = ("entity",),
    period: str = "period",
) -> DataFrame:
    """Explode the training rows into K expanding folds with a ``role`` column.

    Input carries ``pos`` and ``cutoff`` from :func:`holdout_split`.  Output
    keeps the input columns plus ``fold`` and ``role`` ('train' / 'test');
    rows beyond a fold's test block are not emitted for that fold, and
    entities with fewer than K + 1 training rows get no folds.
    """
    train = split_rows.where(F.col("split") == "train").withColumn("size", (F.col("cutoff") / F.lit(k + 1)).cast("int"))
    train = train.where(F.col("cutoff") >= F.lit(k + 1))
    folds = train.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("cutoff") - (F.lit(k) - F.col("fold")) * F.col("size")
    return (
        folds.withColumn("fold_start", start)
        .where(F.col("pos") < F.col("fold_start") + F.col("size"))
        .withColumn("role", F.when(F.col("pos") < F.col("fold_start"), F.lit("train")).otherwise(F.lit("test")))
        .drop("size", "fold_start")
    )


def history_status(
    entities: DataFrame,
    features: DataFrame,
    ratio: float = 0.15,
    k: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Per entity: feature-row count, training rows and a readiness status.

    ``entities`` has one column ``entity``.  Status is 'no_rows', then
    'too_short_split' (at most one training row), then 'too_short_folds'
    (fewer than K + 1 training rows), else 'ok'.  In strict mode any status
    other than 'ok' raises when the result is computed.
    """
    counts = features.groupBy("entity").agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
    out = (
        entities.join(counts, "entity", "left")
        .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
        .withColumn("n_train", cutoff_expr("n_rows", ratio))
        .withColumn(
            "status",
            F.when(F.col("n_rows") == 0, F.lit("no_rows"))
            .when(F.col("n_train") <= 1, F.lit("too_short_split"))
            .when(F.col("n_train") < k + 1, F.lit("too_short_folds"))
            .otherwise(F.lit("ok")),
        )
        .select("entity", "n_rows", "n_train", "status")
    )
    if strict:
        out = out.withColumn(
            "status",
            F.when(F.col("status") == "ok", F.col("status")).otherwise(
                F.raise_error(F.concat(F.lit("entity too short for backtest: "), F.col("entity"), F.lit(" "), F.col("status")))
            ),
        )
    return out
