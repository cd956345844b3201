"""The state of a stream and the keyed table that its batches change."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelwright.streaming import observations as so


def test_more_landed_data_gets_more_state_partitions(spark):
    base = tempfile.mkdtemp(prefix="stream-state-")
    landing = f"{base}/landing"
    spark.range(2_000).select((F.col("id") % 50).alias("key"), F.col("id").alias("value")).repartition(2).write.parquet(landing)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert so.state_partitions(spark, landing) == usual
    landed = sum(os.path.getsize(f"{landing}/{name}") for name in os.listdir(landing) if name.endswith(".parquet"))
    wanted = so.state_partitions(spark, landing, landed // (usual + 4))
    assert wanted > usual

    counts = spark.readStream.schema("key long, value long").parquet(landing).groupBy("key").agg(F.count("*").alias("n"))
    so.run_to_table(counts, f"{base}/checkpoint", f"{base}/table", ["key"], partitions=wanted).awaitTermination()
    assert len([name for name in os.listdir(f"{base}/checkpoint/state/0") if name.isdigit()]) == wanted
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == usual
    assert {tuple(r) for r in so.read_keyed(spark, f"{base}/table", ["key"], counts.schema).collect()} == {(k, 40) for k in range(50)}


def test_a_batch_is_written_once_and_replaces_rows_by_key(spark):
    base = tempfile.mkdtemp(prefix="stream-table-")
    written = []
    for rows in [("a", 1), ("a", 2), ("b", 3), (None, 4)], [("b", 5), ("b", 5), ("c", 6), (None, 7)], []:
        spark.createDataFrame(rows, "key string, value long").coalesce(1).write.mode("append").parquet(f"{base}/landing")
        counts = spark.readStream.schema("key string, value long").parquet(f"{base}/landing").groupBy("key").agg(F.count("*").alias("n"))
        so.run_to_table(counts, f"{base}/checkpoint", f"{base}/table", ["key"]).awaitTermination()
        written.append(sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{base}/table/*/*/**/*.parquet", recursive=True)))
    assert written[0] == 3
    # No key equals a null one, so its earlier row stays.
    got = so.read_keyed(spark, f"{base}/table", ["key"], counts.schema).collect()
    assert sorted((r.key or "", r.n) for r in got) == [("", 1), ("", 2), ("a", 2), ("b", 3), ("c", 1)]
