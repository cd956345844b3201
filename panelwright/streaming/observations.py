"""Streaming versions of the landing-side jobs.

Records land continuously, some days after they were fetched.  Every job
here is a stateful streaming aggregate whose result does not depend on how
rows are split into micro-batches: counts are sums, first arrival is a
minimum over ``obs_id``, and the latest run is a maximum over a run ranking.
State lives in the checkpoint folder, so a restarted query resumes from its
last committed batch without losing or double-applying rows.

``stream_current_panel`` and ``stream_first_arrival_dedup`` emit changed keys
in ``update`` mode and upsert them into a keyed table per micro-batch
(``foreachBatch``), which rewrites only the table's buckets that the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import records
from panelwright.plans.buckets import Store
from panelwright.sources.tables import SCHEMAS


#: Landed bytes for each partition of a stream's state.
STATE_BYTES = 4_000_000


def state_partitions(spark: SparkSession, path: str, part_bytes: int = STATE_BYTES) -> int:
    """Partitions for the state of a stream over ``path``: more for more landed data, at least the session's number.

    With a fixed number, the memory that a task needs for its keys grows with the data.
    """
    landing = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = landing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    landed = sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(landing) or ())
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), landed // part_bytes + 1)


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations landing as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(SCHEMAS["observations"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landing_counts(stream: DataFrame, late_hours: int = 24) -> DataFrame:
    """Rows per (run, fetch hour) and how many landed more than ``late_hours`` late.

    No watermark: a late row still updates its hour, and the state is one
    row per (run, hour).
    """
    late = F.col("loaded_at") > F.col("fetched_at") + F.expr(f"INTERVAL {late_hours} HOURS")
    hour = F.date_trunc("hour", "fetched_at").cast("timestamp_ntz")
    return stream.groupBy("run_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late")
    )


def hourly_counts_with_watermark(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Rows per fetch hour, each hour closed once the watermark passes it.

    Rows arriving after their hour closed are dropped by design; the state
    holds only the open hours.
    """
    # Watermarks need a time-zone-aware timestamp; the session zone converts
    # and converts back, so hours are reported as landed.
    return (
        stream.withColumn("_event", F.col("fetched_at").cast("timestamp"))
        .withWatermark("_event", delay)
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
            "n_rows",
        )
    )


def first_arrival(stream: DataFrame) -> DataFrame:
    """Running first arrival per (run, entity, indicator, period) over valid records."""
    return records.dedup_keep_first(records.candidate_records(stream))


def current_panel_updates(stream: DataFrame, runs: DataFrame) -> DataFrame:
    """Running winner per (entity, indicator, period) across runs.

    The stream is joined to the static run register; within the winning run the smallest ``obs_id`` counts.  The
    aggregate's ordering is (run rank, -obs_id), so it equals first arrival
    within a run followed by latest run across runs.
    """
    r = runs.select("run_id", "started_at")
    cands = records.candidate_records(stream).join(r, "run_id", "left")
    order = F.struct(
        F.col("started_at").isNotNull().alias("known"), F.col("started_at"), F.col("run_id"),
        (-F.col("obs_id")).alias("neg_obs"),
    )
    agg = cands.groupBy("entity", "indicator_code", "period").agg(
        F.max_by(F.struct("value", "run_id"), order).alias("_w")
    )
    return agg.select("entity", "indicator_code", "period", F.col("_w.value").alias("value"), F.col("_w.run_id").alias("run_id"))


def run_to_table(query_df: DataFrame, checkpoint: str, table: str, key: list[str], output_mode: str = "update",
                 available_now: bool = True, partitions: int | None = None):
    """Run a streaming aggregate, upserting each micro-batch into a keyed table.

    A batch rewrites only the buckets that hold its keys (see
    :mod:`panelwright.plans.buckets`): its own rows, and beside them the stored
    rows whose keys it lacks.  Each batch publishes its own version, so one that is replayed
    after a failure finds its version and is skipped.  ``partitions`` is the number of
    state partitions of a new stream; a resumed one keeps the number in its checkpoint.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, table, {"rows": key})
        if store.version > batch_id:
            return
        # The batch is used once, as its aggregate must not run again; what follows reads the written rows.
        landed = store.replace("rows", batch)
        stored = [b for b in store.touched("rows") if ("rows", b) in store.folders]
        if stored:
            store.keep("rows", store.read("rows", batch.schema, stored).join(landed.select(*key), key, "left_anti"))
        store.publish(batch_id + 1)

    writer = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(upsert)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = query_df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    try:
        # The stream takes over the session's settings when it starts.
        conf.set("spark.sql.shuffle.partitions", str(partitions or before))
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def read_keyed(spark: SparkSession, table: str, key: list[str], schema) -> DataFrame:
    """The rows that :func:`run_to_table` has published so far."""
    return Store(spark, table, {"rows": key}).read("rows", schema)
