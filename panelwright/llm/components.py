"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.common import stored


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """Give every linked node its component's smallest node: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Each round
    moves every node's links to the smallest neighbour, first for the larger
    and then for the smaller ones, so chains shrink by a factor each round.
    Rounds are written to the shared folder; only their counts reach the driver.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = large.withColumn("low", F.min("b").over(Window.partitionBy("a")))
        small = (
            large.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
            .union(large.select("a", F.col("low").alias("b"))).distinct()
        )
        edges = stored(small, "links")
        now = _mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
