"""Aggregates and their members, and what the members' values add up to.

The register names one parent for each entity.  An aggregate's members are all
entities below it, through any number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.parsing import finite_or_null


def memberships(register: DataFrame, store) -> DataFrame:
    """``entity, aggregate`` for every aggregate above each entity that is not one itself.

    Each round looks up the aggregates of the aggregates found so far, so the
    distance covered doubles; parents in a loop end it, because nothing new is
    found.  ``store`` writes a table and returns it read back.  A parent that the
    register lacks counts but leads no further, and no entity is above itself.
    """
    known = register.where("entity_code is not null")
    above = store(known.where("parent_code is not null").select(F.col("entity_code").alias("entity"), F.col("parent_code").alias("aggregate")).distinct())
    size = above.count()
    while True:
        further = above.alias("a").join(above.alias("b"), F.col("a.aggregate") == F.col("b.entity")).select("a.entity", "b.aggregate")
        above = store(above.union(further).distinct())
        before, size = size, above.count()
        if size == before:
            break
    members = known.where(~F.col("is_aggregate")).select(F.col("entity_code").alias("entity")).distinct()
    return above.where("entity != aggregate").join(members, "entity", "left_semi")


def regional_overview(panel: DataFrame, members: DataFrame, columns: Sequence[str] = ("inflation", "gdp_growth")) -> DataFrame:
    """Per aggregate and year: how many members have a row, and mean and median of their finite values."""
    rows = panel.select("entity", "period", *[finite_or_null(c).alias(c) for c in columns]).join(members, "entity")
    return rows.groupBy("aggregate", "period").agg(
        F.count("*").alias("n_entities"), *[x for c in columns for x in (F.avg(c).alias(f"mean_{c}"), F.median(c).alias(f"median_{c}"))]
    )
