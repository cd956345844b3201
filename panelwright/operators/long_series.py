"""Filling, lags and splits of one series that no single task can hold.

The yearly series of a panel are short, so windows over a whole series serve
them.  A single series of any length needs other means.  Its rows are
numbered in order across the cluster and cut into blocks of consecutive rows.
Filling passes the last known value of all earlier blocks on to each block, and
each block begins with copies of the few rows before it, for its lags.  What
crosses a border is one row of known values for each block.

After filling, every row is complete but the first ones, which lack lags, so a
row's position and its place in splits follow from its number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.features import diff_column
from panelwright.operators.reports import in_global_order
from panelwright.session import fresh_path

BLOCK_ROWS = 1_000_000


def first_known(column: str, order: str) -> Column:
    """The first value of ``column`` that is not null, in the order of ``order``."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col(order)))


def block_starts(placed: DataFrame, columns: Sequence[str], lags: int, block_rows: int) -> DataFrame:
    """For each block, the last values known before its first copied row, its own first ones, and its size.

    Columns: ``block, size, first_<c>, carried_<c>``.
    """
    def last_known(column, where):
        return F.max_by(column, F.when(F.col(column).isNotNull() & where, F.col("place")))

    inner = F.col("place") % block_rows < block_rows - lags
    ends = placed.groupBy(F.floor(F.col("place") / block_rows).alias("block")).agg(
        F.count("*").alias("size"), *[first_known(c, "place").alias(f"first_{c}") for c in columns],
        *[last_known(c, F.lit(True)).alias(f"all_{c}") for c in columns], *[last_known(c, inner).alias(f"inner_{c}") for c in columns]
    )
    # One row for each block: the only ordering over the whole series.
    blocks = Window.orderBy("block")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -2)
    return ends.select("block", "size", *[f"first_{c}" for c in columns], *[
        F.coalesce(F.lag(f"inner_{c}").over(blocks), F.last(f"all_{c}", ignorenulls=True).over(earlier)).alias(f"carried_{c}") for c in columns
    ])


def long_series_features(
    series: DataFrame, order: str, columns: Sequence[str] = ("inflation", "gdp_growth"), lags: int = 3, block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, int]:
    """The complete feature rows of one series, with ``pos``, and their number.

    ``series`` has the unique column ``order`` and the value ``columns``.  Gaps are filled
    forward, leading ones backward.  A column without any value leaves no rows.
    """
    if block_rows <= lags:
        raise ValueError("a block must be longer than the lags")
    placed = in_global_order(series.select(order, *columns), order)
    # One row for each block, written because it answers for the whole series and then joins every row.
    path = fresh_path(placed.sparkSession, "blocks")
    block_starts(placed, columns, lags, block_rows).write.parquet(path)
    starts = placed.sparkSession.read.parquet(path)
    firsts = starts.agg(F.sum("size").alias("n"), *[first_known(f"first_{c}", "block").alias(c) for c in columns]).first()
    n = max(0, firsts["n"] - lags) if all(firsts[c] is not None for c in columns) else 0

    home = F.floor(F.col("place") / block_rows)
    copied = F.col("place") % block_rows >= block_rows - lags
    rows = placed.withColumn("block", F.explode(F.when(copied, F.array(home, home + 1)).otherwise(F.array(home))))
    rows = rows.join(starts.select("block", *[f"carried_{c}" for c in columns]), "block")

    block = Window.partitionBy("block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.select("block", "place", order, *[
        F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"carried_{c}"), F.lit(firsts[c])).alias(c) for c in columns
    ])
    with_lags = filled.select(
        "*", *[F.lag(c, k).over(block).alias(f"{c}_lag{k}") for k in range(1, lags + 1) for c in columns],
        *[(F.col(c) - F.lag(c, 1).over(block)).alias(diff_column(c)) for c in columns],
    )
    own = (F.col("block") == home) & (F.col("place") >= lags) & F.lit(n > 0)
    return with_lags.where(own).withColumn("pos", F.col("place") - lags).drop("block", "place"), n


def with_split_and_fold(rows: DataFrame, n: int, ratio: float = 0.15, k: int = 5, min_train: int = 2) -> DataFrame:
    """Add ``split`` and the ``fold`` that tests the row, for ``n`` rows numbered by ``pos``.

    The rules are those of :mod:`panelwright.operators.splits`.
    """
    cutoff = int(n * (1.0 - ratio))
    size = cutoff // (k + 1)
    since = F.col("pos") - (cutoff - k * size)
    tested = (since >= 0) & (F.col("pos") < cutoff) & F.lit(size > 0)
    return rows.where(F.lit(cutoff >= min_train)).select(
        "*", F.when(F.col("pos") < cutoff, "train").otherwise("test").alias("split"),
        F.when(tested, F.floor(since / max(1, size))).cast("int").alias("fold"),
    )
