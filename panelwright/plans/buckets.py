"""Keyed tables of which a change rewrites only the buckets that it touches.

A store is a folder with one or more tables.  Each table's rows lie in buckets
by a hash of their key, and each bucket in folders of its own.  A list says
which folders hold each bucket now; it is published as one version (see
:mod:`panelwright.plans.merge`).  A change writes new folders for the touched
buckets, then a new list that names them beside the old folders of all others.
Readers thus see all of a change or none of it, in all tables of the store.

The number of buckets is fixed when a store begins; list and buckets read by
the driver are bounded by it, as a bucket has two folders at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.plans.merge import committed_versions, latest, new_version_path

BUCKETS = 64


class Store:
    """Tables of one folder, each with a key whose hash names the bucket."""

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, Sequence[str]], buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), keys, buckets
        self.load()

    def load(self) -> None:
        """Take up the last published version."""
        versions = committed_versions(self.spark, self.path)
        self.version = versions[-1] if versions else 0
        listed = latest(self.spark, self.path)
        self.folders: dict[tuple[str, int], list[str]] = {}
        for r in listed.collect() if listed is not None else ():
            self.folders.setdefault((r["table"], r["bucket"]), []).append(r["folder"])
        self.changed: dict[tuple[str, int], list[str]] = {}

    def bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(*self.keys[table]), F.lit(self.buckets)).cast("int")

    def touched(self, table: str, rows: DataFrame | None = None) -> list[int]:
        """The buckets of ``table`` in which ``rows`` belong; without ``rows``, those replaced but not yet published."""
        if rows is None:
            return sorted(b for name, b in self.changed if name == table)
        return sorted(r[0] for r in rows.select(self.bucket(table)).distinct().collect())

    def read(self, table: str, schema, buckets: Sequence[int] | None = None) -> DataFrame:
        """The published rows of ``table``, or only those in ``buckets``."""
        held = [fs for (name, b), fs in sorted(self.folders.items()) if name == table and (buckets is None or b in buckets)]
        folders = [f for fs in held for f in fs]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame) -> tuple[DataFrame, dict[int, str]]:
        """Write ``rows`` in buckets: the rows read back, and the folder of each bucket that has any."""
        folder = new_version_path(f"{self.path}/{table}", self.version + 1)
        placed = rows.withColumn("bucket", self.bucket(table))
        placed.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(placed.schema).parquet(folder)
        # A file lies in the folder of its bucket, so the list of files tells the buckets without reading rows.
        filled = {int(file.rsplit("/", 2)[-2].removeprefix("bucket=")) for file in written.inputFiles()}
        return written.drop("bucket"), {b: f"{folder}/bucket={b}" for b in filled}

    def replace(self, table: str, rows: DataFrame, buckets: Sequence[int] | None = None) -> DataFrame:
        """Write ``rows`` as the new content of ``buckets``, by default of those they fill; returns them read back.

        Readers see it after :meth:`publish`.
        """
        written, filled = self.write(table, rows)
        self.changed |= {(table, b): [filled[b]] if b in filled else [] for b in (filled if buckets is None else buckets)}
        return written

    def keep(self, table: str, rows: DataFrame) -> None:
        """Write stored ``rows`` beside the new content of their replaced buckets."""
        for bucket, folder in self.write(table, rows)[1].items():
            self.changed[table, bucket].append(folder)

    def publish(self, version: int | None = None) -> None:
        """Make all replaced buckets visible at once, as ``version`` or the next one."""
        self.folders = {k: f for k, f in (self.folders | self.changed).items() if f}
        rows = [(table, bucket, folder) for (table, bucket), folders in sorted(self.folders.items()) for folder in folders]
        listed = self.spark.createDataFrame(rows, "table string, bucket int, folder string").coalesce(1)
        self.version = version or self.version + 1
        listed.write.parquet(new_version_path(self.path, self.version))
        self.changed = {}
