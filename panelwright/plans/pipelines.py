"""Shared pipeline stages read from a folder of input tables.

Each function reads what it needs with declared schemas (so Catalyst prunes
columns and pushes filters into the scan) and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import align, features, fill, panel, records, splits
from panelwright.sources.tables import key_parts, read_table

CORE = ("inflation", "gdp_growth")
START_PERIOD = 1991


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def bulk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed bulk records: ``obs_id, run_id, entity, indicator_code, period, value``."""
    return records.candidate_records(observations(spark, data_dir))


def per_run_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival per (run, entity, indicator, period), all indicators."""
    return records.dedup_keep_first(bulk_candidates(spark, data_dir), parts=key_parts(observations(spark, data_dir)))


def bulk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-indicator panel per run: ``run_id, entity, period, inflation, gdp_growth``.

    Deduplication and alignment are one aggregate over the two indicators'
    records, so only those rows are shuffled.
    """
    cands = bulk_candidates(spark, data_dir)
    return align.align_first_records(cands, align.CORE_INDICATORS, parts=key_parts(observations(spark, data_dir))).select(
        "run_id", "entity", "period", *CORE
    )


def of_entities(panel_df: DataFrame, entities: Sequence[str] | None) -> DataFrame:
    """The panel of the named entities (any case, padded or not), or all of it for None."""
    if entities is None:
        return panel_df
    return panel_df.where(F.col("entity").isin([code.strip().upper() for code in entities]))


def bulk_clean(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = START_PERIOD, end: int | None = None,
) -> DataFrame:
    """Gap-filled panel of every (run, entity) series."""
    return fill.clean_panel(of_entities(bulk_panel(spark, data_dir), entities), CORE, start, end, ("run_id", "entity"))


def bulk_features(clean: DataFrame, lags: int = 3) -> DataFrame:
    """Lags and differences of every (run, entity) series of :func:`bulk_clean`."""
    return features.make_features(clean, CORE, lags, ("run_id", "entity"))


def partner_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_panel")


def partner_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner delivery, first row per (entity, period), NaN as null."""
    return panel.first_delivery_panel(partner_raw(spark, data_dir))


def partner_clean(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = START_PERIOD, end: int | None = None,
) -> DataFrame:
    return fill.clean_panel(of_entities(partner_panel(spark, data_dir), entities), CORE, start, end)


def partner_features(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = START_PERIOD, end: int | None = None, lags: int = 3,
) -> DataFrame:
    return features.make_features(partner_clean(spark, data_dir, entities, start, end), CORE, lags)


def partner_past(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = START_PERIOD, end: int | None = None,
) -> DataFrame:
    """Growth as reported and what was known before each year, with a row for the year to come."""
    chosen = panel.filter_period_range(of_entities(partner_panel(spark, data_dir), entities), start, end)
    return features.past_features(chosen)


def partner_splits(spark: SparkSession, data_dir: str, ratio: float = 0.15) -> DataFrame:
    """Feature rows with ``pos``, ``n``, ``cutoff`` and ``split``."""
    return splits.holdout_split(partner_features(spark, data_dir), ratio)


def naive_fold_rows(split_rows: DataFrame, k: int = 5) -> DataFrame:
    """Fold rows with the persistence prediction (last year's growth)."""
    return splits.expanding_folds(split_rows, k).select(
        "entity", "fold", "period", "role",
        F.col("gdp_growth").alias("actual"), F.col("gdp_growth_lag1").alias("prediction"),
    )
