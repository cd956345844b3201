"""Panel shaping: the partner's delivery reduced to one row per key, cuts, filters.

Series operators work on a panel keyed by (series keys..., period).  A series
is ``Window.partitionBy(*series).orderBy(period)``; its size is bounded by the
number of periods (decades of years), never by the data volume, so windows
over a series stay small however large the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.codes import nonempty_key_code
from panelwright.functions.parsing import nan_to_null

INDICATORS = ("inflation", "gdp_growth")


def first_delivery_panel(wide: DataFrame, indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """One row per (entity_code, period) -- the smallest ``row_id`` wins -- with NaN as null.

    Output: ``entity, period, <indicators>``.  A grouped aggregate with
    ``min_by`` keeps the first delivery's values, nulls included, and is
    combined map-side before the shuffle.
    """
    aggs = [F.min_by(c, "row_id").alias(c) for c in indicators]
    out = wide.groupBy(F.col("entity_code").alias("entity"), "period").agg(*aggs)
    return out.select("entity", "period", *[nan_to_null(c).alias(c) for c in indicators])


def filter_period_range(df: DataFrame, lo: int | None = None, hi: int | None = None, period: str = "period") -> DataFrame:
    """Keep rows with ``lo <= period <= hi``; each bound is optional."""
    if lo is not None:
        df = df.where(F.col(period) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(period) <= F.lit(hi))
    return df


def requested_entities(runs: DataFrame) -> DataFrame:
    """Distinct normalised codes requested by any run (nulls and empty text skipped)."""
    return (
        runs.select(F.explode("requested_codes").alias("raw"))
        .select(nonempty_key_code("raw").alias("entity_code"))
        .where(F.col("entity_code").isNotNull())
        .distinct()
    )


def as_requested(panel_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of each run's panel that the run asked for.

    ``panel_df`` has ``run_id, mode, entity, period``.  A run keeps the entities it
    named (any case, padded or repeated) between its two years; a null year is open.
    """
    asked = runs.select("run_id", "mode", "start_period", "end_period", F.explode("requested_codes").alias("raw"))
    asked = asked.withColumn("entity", nonempty_key_code("raw")).where("entity is not null").drop("raw").distinct()
    inside = (F.col("period") >= F.coalesce("start_period", "period")) & (F.col("period") <= F.coalesce("end_period", "period"))
    return panel_df.join(asked, ["run_id", "mode", "entity"]).where(inside).select(*panel_df.columns)


def filter_entities(df: DataFrame, entities: DataFrame, column: str = "entity_code") -> DataFrame:
    """Rows whose ``column`` is in ``entities`` (a one-column table), each row once.

    A left-semi join never multiplies rows, however often an entity is listed.
    """
    ent = entities.select(F.col(entities.columns[0]).alias(column))
    return df.join(ent, column, "left_semi").select(*df.columns)


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``subset``; infinities count as present."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(cond)
