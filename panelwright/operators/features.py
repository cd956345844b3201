"""Lag and difference features, complete-row selection, feature/label split.

Lags count rows, not periods: a year missing from the panel is not created,
so a lag reaches across it.  All lags and differences of all indicators are
computed in one ``select`` over one window specification, which Spark
evaluates with a single sort per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parsing import finite_or_null
from panelwright.operators.panel import drop_incomplete

# Names of the first-difference columns of the two core indicators.
DIFF_NAMES = {"inflation": "dinflation", "gdp_growth": "dgdp"}


def lag_columns(columns: Sequence[str], lags: int) -> list[str]:
    """Lag column names, grouped by lag: ``a_lag1, b_lag1, a_lag2, ...``."""
    return [f"{c}_lag{k}" for k in range(1, lags + 1) for c in columns]


def diff_column(c: str) -> str:
    return DIFF_NAMES.get(c, f"d{c}")


def add_lags_and_diffs(
    df: DataFrame,
    columns: Sequence[str] = ("inflation", "gdp_growth"),
    lags: int = 3,
    diffs: bool = True,
    series: Sequence[str] = ("entity",),
    period: str = "period",
) -> DataFrame:
    """Add ``<c>_lag<k>`` for k = 1..lags and the first difference of each column."""
    w = Window.partitionBy(*series).orderBy(period)
    lag_exprs = [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for k in range(1, lags + 1) for c in columns]
    diff_exprs = [(F.col(c) - F.lag(c, 1).over(w)).alias(diff_column(c)) for c in columns] if diffs else []
    return df.select(*df.columns, *lag_exprs, *diff_exprs)


def lag_features(df, columns=("inflation", "gdp_growth"), lags=3, series=("entity",), period="period"):
    """Only the lag columns, next to the series keys and period."""
    out = add_lags_and_diffs(df, columns, lags, False, series, period)
    return out.select(*series, period, *lag_columns(columns, lags))


def diff_features(df, columns=("inflation", "gdp_growth"), series=("entity",), period="period"):
    """Only the first differences, next to the series keys and period."""
    w = Window.partitionBy(*series).orderBy(period)
    return df.select(*series, period, *[(F.col(c) - F.lag(c, 1).over(w)).alias(diff_column(c)) for c in columns])


def make_features(
    clean: DataFrame,
    columns: Sequence[str] = ("inflation", "gdp_growth"),
    lags: int = 3,
    series: Sequence[str] = ("entity",),
    period: str = "period",
) -> DataFrame:
    """Indicators, their lags and differences; rows with any null value are dropped."""
    out = add_lags_and_diffs(clean, columns, lags, True, series, period)
    value_cols = [*columns, *lag_columns(columns, lags), *[diff_column(c) for c in columns]]
    return drop_incomplete(out, value_cols)


def past_features(
    panel: DataFrame, target: str = "gdp_growth", columns: Sequence[str] = ("inflation", "gdp_growth"), lags: int = 3
) -> DataFrame:
    """The target as reported, beside lags of the indicators that only look back.

    Gaps in the lagged values are filled forward, never backward, and the target
    is not filled.  Every entity gets one more row (``ahead``), the year after its
    last one, whose target is null.  Output: ``entity, period, ahead, <target>, <lags>``.
    """
    series = Window.partitionBy("entity").orderBy("period")
    is_last = F.lead("period").over(series).isNull()
    ahead = F.explode(F.when(F.col("is_last"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    rows = panel.select("entity", "period", *[finite_or_null(c).alias(c) for c in columns], is_last.alias("is_last")).withColumn("ahead", ahead)
    rows = rows.select(
        "entity", (F.col("period") + F.col("ahead").cast("int")).alias("period"), "ahead",
        *[F.when(~F.col("ahead"), F.col(c)).alias(c) for c in columns],
    )
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    known = rows.select("entity", "period", "ahead", target, *[F.last(c, ignorenulls=True).over(so_far).alias(f"known_{c}") for c in columns])
    past = [F.lag(f"known_{c}", k).over(series).alias(f"{c}_lag{k}") for k in range(1, lags + 1) for c in columns]
    return known.select("entity", "period", "ahead", target, *past)


def feature_columns(df: DataFrame, target: str = "gdp_growth", keys: Sequence[str] = ("entity", "period")) -> list[str]:
    """All value columns but the target, in table order.

    With the default feature table these include same-year values of the
    other indicator and, through ``gdp_growth_lag1 + dgdp``, the target itself;
    a true forecasting setup passes an explicit list of lag columns instead.
    """
    return [c for c in df.columns if c not in (*keys, target, "run_id")]


def feature_label_split(
    df: DataFrame,
    target: str = "gdp_growth",
    features: Sequence[str] | None = None,
    keys: Sequence[str] = ("entity", "period"),
) -> DataFrame:
    """``keys..., features array<double>, label double``."""
    feats = list(features) if features is not None else feature_columns(df, target, keys)
    return df.select(*keys, F.array(*[F.col(c).cast("double") for c in feats]).alias("features"), F.col(target).alias("label"))
