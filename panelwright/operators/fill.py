"""Gap filling within each series.

Forward fill carries the last known value forward without a distance limit.
Backward fill takes the next known value; it is computed as a forward fill
over the series in descending order, which Spark evaluates as a running
frame, instead of a frame reaching to the end of the series that is rescanned
for every row.  Both windows share the series partitioning, so filling adds
sorts but no extra shuffle.

NaN must already be null: a NaN is a value to Spark's ``last(ignorenulls)``
and would otherwise be carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.panel import filter_period_range


def _forward(series: Sequence[str], period: str):
    return Window.partitionBy(*series).orderBy(F.col(period).asc()).rowsBetween(Window.unboundedPreceding, 0)


def _backward(series: Sequence[str], period: str):
    return Window.partitionBy(*series).orderBy(F.col(period).desc()).rowsBetween(Window.unboundedPreceding, 0)


def forward_fill(df: DataFrame, columns: Sequence[str], series: Sequence[str] = ("entity",), period: str = "period") -> DataFrame:
    """Replace each null by the latest earlier non-null value of the same series."""
    w = _forward(series, period)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def backward_fill(df: DataFrame, columns: Sequence[str], series: Sequence[str] = ("entity",), period: str = "period") -> DataFrame:
    """Replace each null by the earliest later non-null value of the same series."""
    w = _backward(series, period)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def fill_gaps(
    df: DataFrame,
    columns: Sequence[str],
    series: Sequence[str] = ("entity",),
    period: str = "period",
    backward: bool = True,
) -> DataFrame:
    """Forward fill, then (optionally) backward fill what is left: the leading gaps.

    Backward filling copies later values into earlier years; a forecasting
    setup that must not see the future passes ``backward=False``.
    """
    fw = _forward(series, period)
    ff = df.select(
        *[F.last(c, ignorenulls=True).over(fw).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
    if not backward:
        return ff
    bw = _backward(series, period)
    return ff.select(
        *[
            F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(bw)).alias(c) if c in columns else F.col(c)
            for c in ff.columns
        ]
    )


def clean_panel(
    panel: DataFrame,
    columns: Sequence[str] = ("inflation", "gdp_growth"),
    start: int | None = 1991,
    end: int | None = None,
    series: Sequence[str] = ("entity",),
    period: str = "period",
    backward: bool = True,
) -> DataFrame:
    """Cut to ``[start, end]`` first (values outside never fill a gap), then fill.

    Missing periods are not created.  A series null throughout stays null.
    """
    return fill_gaps(filter_period_range(panel, start, end, period), columns, series, period, backward)
