"""A feature table that follows the current panel run by run.

Two tables are kept between calls: the current long panel with the rank of each
winning record, and the feature table.  New records are merged into the panel
buckets of their entities.  Only entities whose core values changed get new
feature rows; the rows of all others, and buckets without a changed entity, stay
as they are.  Both tables are published together, so a call that fails half-way
leaves the earlier state, and repeating it is safe.

The panel's merge keeps a maximum, so the order of runs doesn't matter and
applying one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators import align, features, fill, vintage
from panelwright.plans import pipelines as P
from panelwright.plans.buckets import Store

KEYS = {"panel": ["entity"], "features": ["entity"]}
VALUES = [*P.CORE, *features.lag_columns(P.CORE, 3), *[features.diff_column(c) for c in P.CORE]]
FEATURES = "entity string, period int, " + ", ".join(f"{c} double" for c in VALUES)


def features_of(panel: DataFrame, start: int | None = P.START_PERIOD) -> DataFrame:
    """Feature rows of each entity in the long ``panel``, cut, filled and lagged over all runs."""
    core = panel.where(F.col("indicator_code").isin([code for code, _ in align.CORE_INDICATORS]))
    wide = core.groupBy("entity", "period").agg(
        *[F.max(F.when(F.col("indicator_code") == code, F.col("value"))).alias(name) for code, name in align.CORE_INDICATORS]
    )
    return features.make_features(fill.clean_panel(wide, P.CORE, start), P.CORE, 3).select("entity", "period", *VALUES)


def changed_entities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entities with a new key or another value of a core indicator."""
    codes = [code for code, _ in align.CORE_INDICATORS]
    old = before.select(*vintage.PANEL_KEY, F.col("value").alias("old"), F.lit(True).alias("known"))
    joined = after.where(F.col("indicator_code").isin(codes)).join(old, vintage.PANEL_KEY, "left")
    return joined.where(F.col("known").isNull() | ~F.col("value").eqNullSafe(F.col("old"))).select("entity").distinct()


def apply_runs(records: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Merge ``records`` of any runs into the tables of ``path``; returns the feature table.

    ``records`` are candidate records or per-run first ones; ``runs`` is the
    register that ranks them.  A run must keep its start time between calls.
    """
    store = Store(records.sparkSession, path, KEYS)
    ranked = vintage.latest_run_wins(vintage.with_run_rank(records, runs), keep_rank=True).persist()
    touched = store.touched("panel", ranked)
    if touched:
        before = store.read("panel", ranked.schema, touched)
        after = store.replace("panel", vintage.latest_run_wins(before.unionByName(ranked), keep_rank=True), touched)
        changed = changed_entities(before, after).persist()
        stale = store.touched("features", changed)
        if stale:
            kept = store.read("features", FEATURES, stale).join(changed, "entity", "left_anti")
            store.replace("features", kept.unionByName(features_of(after.join(changed, "entity", "left_semi"))), stale)
        store.publish()
        changed.unpersist()
    ranked.unpersist()
    return store.read("features", FEATURES)
