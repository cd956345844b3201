"""Data-quality tables: coverage, gaps, stale starts, unknown codes, run summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.codes import key_code
from panelwright.operators.records import keyed_records, shuffle_by_key


def coverage_matrix(panel: DataFrame, series: Sequence[str] = ("entity", "indicator_code")) -> DataFrame:
    """Per series of a long panel: rows, values, first/last year with a value, missing years inside.

    Periods are unique within a series, so the missing years strictly inside
    the known span are ``span - n_values`` -- no densified calendar is needed.
    """
    has = F.col("value").isNotNull()
    agg = panel.groupBy(*series).agg(
        F.count(F.lit(1)).cast("int").alias("n_periods"),
        F.count("value").cast("int").alias("n_values"),
        F.min(F.when(has, F.col("period"))).alias("first_value_period"),
        F.max(F.when(has, F.col("period"))).alias("last_value_period"),
    )
    return agg.withColumn(
        "n_missing_inside",
        F.coalesce(
            (F.col("last_value_period") - F.col("first_value_period") + 1 - F.col("n_values")).cast("int"), F.lit(0)
        ),
    )


def long_form(panel: DataFrame, indicators: Sequence[str], keys: Sequence[str] = ("entity", "period")) -> DataFrame:
    """Unpivot wide indicator columns to ``keys..., indicator, value`` (nulls kept)."""
    return panel.unpivot(list(keys), list(indicators), "indicator", "value")


def gap_runs(panel: DataFrame, indicators: Sequence[str] = ("inflation", "gdp_growth")) -> DataFrame:
    """Maximal runs of unknown calendar years between a series' first and last known year."""
    known = long_form(panel, indicators).where(F.col("value").isNotNull())
    w = Window.partitionBy("entity", "indicator").orderBy("period")
    prev = known.withColumn("_prev", F.lag("period").over(w))
    return prev.where(F.col("period") - F.col("_prev") > 1).select(
        "entity",
        "indicator",
        (F.col("_prev") + 1).cast("int").alias("gap_start"),
        (F.col("period") - 1).cast("int").alias("gap_end"),
        (F.col("period") - F.col("_prev") - 1).cast("int").alias("length"),
    )


def constant_run_flags(
    panel: DataFrame, indicators: Sequence[str] = ("inflation", "gdp_growth"), min_length: int = 5
) -> DataFrame:
    """Series whose earliest known values repeat unchanged for at least ``min_length`` rows."""
    known = long_form(panel, indicators).where(F.col("value").isNotNull())
    w = Window.partitionBy("entity", "indicator").orderBy("period")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    marked = known.withColumn("_first", F.first("value").over(run)).withColumn(
        "_broken", F.max((F.col("value") != F.col("_first")).cast("int")).over(run)
    )
    return (
        marked.where(F.col("_broken") == 0)
        .groupBy("entity", "indicator")
        .agg(
            F.min("period").alias("run_start"),
            F.max("period").alias("run_end"),
            F.count(F.lit(1)).cast("int").alias("length"),
            F.first("_first").alias("value"),
        )
        .where(F.col("length") >= min_length)
    )


def orphan_codes(sources: dict[str, DataFrame], register: DataFrame) -> DataFrame:
    """Codes per source that the entity register does not know, with row counts.

    Each source table is reduced to (code, n_rows) first, so the anti join
    sees one row per distinct code rather than every data row.
    """
    known = register.select(F.col("entity_code").alias("code")).distinct()
    parts = [df.groupBy(F.col("code")).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(name)) for name, df in sources.items()]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return allc.where(F.col("code").isNotNull()).join(known, "code", "left_anti").select("source", "code", "n_rows")


def bulk_run_summary(runs: DataFrame, obs: DataFrame, late_hours: int = 24, parts: int | None = None) -> DataFrame:
    """Per bulk run: rows landed, counted, rejected by reason, and landed late.

    The first record of each key counts, even with a bad value; the others are
    duplicates.  Records are read once and summed per key, then per run.  They are
    shuffled by key (to ``parts`` partitions) before they are summed, so a task holds
    only its partition's keys; a run's rejected records, which need no key, are spread
    over several.
    """
    late = F.col("loaded_at") > F.col("fetched_at") + F.expr(f"INTERVAL {late_hours} HOURS")
    valid = F.col("rejected").isNull()
    key = [F.when(valid, F.col(c)).alias(c) for c in ("entity", "indicator_code", "period")]
    part = F.when(~valid, F.col("obs_id") % 64).alias("part")
    keyed = keyed_records(obs).select("run_id", "rejected", *key, part, late.alias("late"))
    groups = [c for c in keyed.columns if c != "late"]
    per_key = shuffle_by_key(keyed, groups, parts).groupBy(*groups).agg(F.count("*").alias("n"), F.count_if("late").alias("late"))
    per_run = per_key.groupBy("run_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_counted"),
        F.sum(F.when(F.col("rejected") == "code_mismatch", F.col("n"))).alias("n_code_mismatch"),
        F.sum(F.when(F.col("rejected") == "bad_period", F.col("n"))).alias("n_bad_period"),
        F.sum(F.when(valid, F.col("n") - 1)).alias("n_duplicate"),
        F.sum("late").alias("n_late"),
    )
    bulk = runs.where(F.col("mode") == "bulk").select("run_id", F.col("finished_at").isNull().alias("stopped"))
    counts = [c for c in per_run.columns if c != "run_id"]
    return bulk.join(per_run, "run_id", "left").select("run_id", "stopped", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def observation_codes(obs: DataFrame) -> DataFrame:
    return obs.select(key_code("request_code").alias("code"))


__all__ = [
    "bulk_run_summary",
    "constant_run_flags",
    "coverage_matrix",
    "gap_runs",
    "long_form",
    "observation_codes",
    "orphan_codes",

]
