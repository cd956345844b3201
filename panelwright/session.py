"""Session helpers: a configured local session and the shared work folder.

Jobs that persist tables (clean panel, feature table, model table, merged
panel) write below one shared folder.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``, which every executor can reach.  Only when
that setting is absent *and* the master is local (tests, a laptop) do we create
a private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "panelwright") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC clock."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already registered with
    the SparkContext).  When neither is set and the master is local, a fresh
    private folder is created and registered; on a cluster an unset value is an
    error, because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return registered
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="panelwright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'tables', 'clean_panel')``."""
    base = checkpoint_dir(spark)
    root = os.path.dirname(base.rstrip("/")) if _looks_like_context_subdir(base) else base
    return "/".join([root.rstrip("/"), "panelwright", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path` but unique per call, for run-scoped scratch output."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def _looks_like_context_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a per-application UUID folder.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False
