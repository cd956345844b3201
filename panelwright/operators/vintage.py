"""The current long panel across download runs, its vintages and revisions.

Within a run, the first arrival per (entity, indicator, period) counts (see
:mod:`panelwright.operators.records`); the current panel computes both steps
in one aggregate.  Across runs the record of the most
recently *started* run wins, ties to the larger run id; a run missing from the
run register ranks before all others.  That ranking is a total order on runs,
so merging is associative: merging runs one by one, in any order or batch
split, gives the same panel as merging them all at once.  This is what makes
the incremental upsert and the streaming job agree with the batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PANEL_KEY = ["entity", "indicator_code", "period"]


def with_run_rank(per_run: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach ``rank`` to per-run records; runs absent from ``runs`` rank lowest."""
    r = runs.select("run_id", "started_at")
    return per_run.join(r, "run_id", "left").withColumn(
        "rank",
        F.struct(
            F.col("started_at").isNotNull().alias("known"),
            F.col("started_at"),
            F.col("run_id"),
        ),
    )


def latest_run_wins(ranked: DataFrame, keep_rank: bool = False) -> DataFrame:
    """One row per panel key: the first arrival (smallest ``obs_id``) of the highest-ranked run.

    ``ranked`` holds records with ``value``, ``run_id``, ``obs_id`` and
    ``rank``: raw candidate records and per-run first records give the same
    answer, because the ordering (run rank, then minus ``obs_id``) picks the
    latest run first and its earliest arrival second.  It is one aggregate
    that Spark combines map-side, so the panel costs a single shuffle on the
    panel key and a hot key is collapsed in every task before it.  With
    ``keep_rank`` the winner's ``rank`` and ``obs_id`` are kept, which makes
    a later merge over stored rows plus new records exact.
    """
    order = F.struct(F.col("rank").alias("rank"), (-F.col("obs_id")).alias("neg_obs"))
    agg = ranked.groupBy(*PANEL_KEY).agg(F.max_by(F.struct("value", "run_id", "obs_id", "rank"), order).alias("_w"))
    cols = [*PANEL_KEY, F.col("_w.value").alias("value"), F.col("_w.run_id").alias("run_id")]
    if keep_rank:
        cols += [F.col("_w.obs_id").alias("obs_id"), F.col("_w.rank").alias("rank")]
    return agg.select(*cols)


def panel_upsert_latest(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Current panel: ``entity, indicator_code, period, value, run_id``.

    ``records`` are candidate records or per-run first records (both carry
    ``obs_id``).
    """
    return latest_run_wins(with_run_rank(records, runs))


def runs_started_by(runs: DataFrame, as_of) -> DataFrame:
    """Runs listed in the register that had started by ``as_of``."""
    return runs.where(F.col("started_at") <= F.lit(as_of).cast("timestamp_ntz"))


def revision_history(per_run: DataFrame, runs: DataFrame) -> DataFrame:
    """How each key's value changed across runs ordered by start time, then run id.

    Keys found in at least two listed runs: run count, distinct non-null
    values, first and last value (nulls kept) and the largest absolute change
    between consecutive runs where both values are known.  Rows per key are
    bounded by the number of runs, so the window is small.
    """
    r = runs.select("run_id", "started_at")
    joined = per_run.join(r, "run_id").withColumn("order", F.struct("started_at", "run_id"))
    w = Window.partitionBy(*PANEL_KEY).orderBy("started_at", "run_id")
    steps = joined.withColumn("_prev", F.lag("value").over(w)).withColumn("_chg", F.abs(F.col("value") - F.col("_prev")))
    return (
        steps.groupBy(*PANEL_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_runs"),
            F.count_distinct("value").cast("int").alias("n_values"),
            F.min_by("value", "order").alias("first_value"),
            F.max_by("value", "order").alias("last_value"),
            F.max("_chg").alias("max_revision"),
        )
        .where(F.col("n_runs") >= 2)
    )
