"""How late records revise the current panel, counted while they land.

The panel's winner of each key is kept as state.  A batch's records are put
behind the stored winner in landing order, and a running maximum gives the winner
before and after every single record.  What a record did is thus the same whether
its predecessors came in the same batch or long before.

State and counts are published together under the batch's number.  A batch that
is replayed after a stop finds its number taken and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.codes import key_code
from panelwright.functions.parsing import parse_period, parse_value
from panelwright.operators import records, vintage
from panelwright.plans.buckets import Store

KEYS = {"winners": vintage.PANEL_KEY, "counts": ["run_id"]}
COUNTS = "run_id bigint, n_late bigint, n_new bigint, n_revised bigint"
LATE = "INTERVAL 24 HOURS"


def landed_records(stream: DataFrame) -> DataFrame:
    """Valid records with their key, value, landing time, and whether they are late."""
    late = F.col("loaded_at") > F.col("fetched_at") + F.expr(LATE)
    valid = records.filter_valid_records(stream).withColumns({
        "entity": key_code("request_code"), "period": parse_period("date_text"), "value": parse_value("value_text"), "late": late,
    })
    return valid.where("period is not null").select(*vintage.PANEL_KEY, "value", "run_id", "obs_id", "loaded_at", "late")


def winners_around(ranked: DataFrame) -> DataFrame:
    """Each row with the panel's winner ``before`` and ``after`` it; stored winners have no ``loaded_at``."""
    landing = Window.partitionBy(*vintage.PANEL_KEY).orderBy(F.asc_nulls_first("loaded_at"), "obs_id")
    candidate = F.struct("rank", (-F.col("obs_id")).alias("neg_obs"), "value", "run_id", "obs_id")
    return ranked.select(
        "*", F.max(candidate).over(landing.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max(candidate).over(landing.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.lead("obs_id").over(landing).isNull().alias("is_last"),
    )


def apply_batch(batch: DataFrame, runs: DataFrame, store: Store, version: int) -> None:
    """Add a batch's late records to the counts and carry its winners on."""
    touched = None
    if store.folders:
        # The batch names the stored winners to read before it meets them; a new store has none.
        batch.persist()
        touched = store.touched("winners", batch)
    ranked = vintage.with_run_rank(batch, runs.select("run_id", "started_at")).drop("started_at")
    state = ranked.drop("loaded_at", "late").schema
    rows = ranked.unionByName(store.read("winners", state, touched), allowMissingColumns=True)
    # Both steps below share this, so it holds no other rows and columns than they need.
    seen = winners_around(rows).where("is_last or late").select(
        *vintage.PANEL_KEY, "after", "is_last", "late", F.col("run_id").alias("late_run"), F.col("before").isNull().alias("is_new"),
        (F.col("before").isNotNull() & ~F.col("before.value").eqNullSafe(F.col("after.value"))).alias("is_revised"),
    ).persist()
    winners = seen.where("is_last").select(*vintage.PANEL_KEY, *[F.col(f"after.{c}").alias(c) for c in ("value", "run_id", "obs_id", "rank")])
    store.replace("winners", winners.select(*state.names), touched)
    late = seen.where("late").groupBy(F.col("late_run").alias("run_id")).agg(
        F.count("*").alias("n_late"), F.count_if("is_new").alias("n_new"), F.count_if("is_revised").alias("n_revised")
    ).persist()
    counted = store.touched("counts", late)
    if counted:
        both = store.read("counts", COUNTS, counted).unionByName(late)
        store.replace("counts", both.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ("n_late", "n_new", "n_revised")]), counted)
    store.publish(version)
    for held in (late, seen, batch):
        held.unpersist()


def count_late_revisions(stream: DataFrame, runs: DataFrame, out: str) -> DataFrame:
    """Read what has landed since the last call and return the counts of all records so far."""
    path = f"{out}/revisions"

    def apply(batch: DataFrame, number: int) -> None:
        store = Store(batch.sparkSession, path, KEYS)
        if store.version <= number:
            apply_batch(batch, runs, store, number + 1)

    writer = landed_records(stream).writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_counts(stream.sparkSession, path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path, KEYS).read("counts", COUNTS)
