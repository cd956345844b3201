"""Tables that are replaced as a whole, and the current panel's merges.

A table is a folder of versions ``v00000001``, ``v00000002``, ...; readers
take the highest version that has Spark's ``_SUCCESS`` marker, so a merge that
fails half-way is never seen.  One writer at a time may replace a table.

The current panel is merged idempotently and associatively.  Each stored row keeps the winning run's rank
(start time and run id) and ``obs_id``, which makes a merge a max over
(stored rows + new records): re-merging a run changes nothing, and merging runs in any
order or grouping yields the same table as merging all at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import vintage
from panelwright.sources.csv_files import path_exists

_VERSION_WIDTH = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _version_folders(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """(version, folder name, committed) of every version folder of ``table``."""
    if not path_exists(spark, table):
        return []
    fs, root = _fs(spark, table)
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        number = name[1:].split("-", 1)[0]
        if name.startswith("v") and number.isdigit():
            out.append((int(number), name, bool(fs.exists(st.getPath().suffix("/_SUCCESS")))))
    return sorted(out)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of ``table`` in ascending order."""
    return sorted({v for v, _, ok in _version_folders(spark, table) if ok})


def version_path(spark: SparkSession, table: str, version: int) -> str:
    """Folder of a committed ``version``: any committed attempt (attempts hold equal rows)."""
    names = [name for v, name, ok in _version_folders(spark, table) if ok and v == version]
    if not names:
        raise FileNotFoundError(f"{table} v{version}")
    return f"{table.rstrip('/')}/{names[0]}"


def new_version_path(table: str, version: int) -> str:
    """A never-used folder for one write attempt of ``version``.

    Each attempt gets its own folder, so a retried write never has to remove
    what an earlier, interrupted attempt left behind; readers only see
    attempts that finished (``_SUCCESS``).
    """
    return f"{table.rstrip('/')}/v{version:0{_VERSION_WIDTH}d}-{uuid.uuid4().hex}"


def publish(df: DataFrame, table: str, write: Callable[[DataFrame, str], None] | None = None, read: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Replace what readers of ``table`` see by ``df``, and return it read back.

    Earlier versions stay, so that who is reading one can finish.  ``write``
    and ``read`` choose another format than Parquet.
    """
    versions = committed_versions(df.sparkSession, table)
    path = new_version_path(table, versions[-1] + 1 if versions else 1)
    (write or (lambda rows, where: rows.write.parquet(where)))(df, path)
    return (read or df.sparkSession.read.parquet)(path)


def latest(spark: SparkSession, table: str) -> DataFrame | None:
    """What was last published as the Parquet table ``table``, or None."""
    versions = committed_versions(spark, table)
    return spark.read.parquet(version_path(spark, table, versions[-1])) if versions else None


def read_panel_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Latest committed version with its rank column, or None for a new table."""
    return latest(spark, table)


def merge_runs_into_panel(spark: SparkSession, table: str, per_run: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge records (candidates or per-run first records) into the table; returns the new current panel."""
    cols = [*vintage.PANEL_KEY, "value", "run_id", "obs_id", "rank"]
    ranked = vintage.with_run_rank(per_run, runs).select(*cols)
    current = read_panel_table(spark, table)
    if current is not None:
        ranked = current.select(*cols).unionByName(ranked)
    merged = publish(vintage.latest_run_wins(ranked, keep_rank=True), table)
    return merged.select(*vintage.PANEL_KEY, "value", "run_id")
