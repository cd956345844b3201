"""Boilerplate lines: lines that many distinct sites carry.

A line's spread is the number of distinct sites whose documents hold it.  One
aggregation over line hashes builds a HyperLogLog sketch of the sites of every
line; sketches of the same line merge, so a line that stands in a third of all
documents is no burden to any task.  Where the estimate comes near the
threshold the distinct sites are counted exactly.

A line whose spread reaches ``min_sites`` goes from all documents but the first
one (smallest id) that holds it, so that no text leaves the corpus entirely.
Repeats inside that document go too.  Other lines stay as they are.

Lines are compared without white space at their ends; blank lines always stay.
Null texts count as empty.  Documents without a site add nothing to a line's
spread, and those without an id come last in the order.  Rows that agree in id
and text are treated alike.  DataFrame functions only; no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import read_table, stored, text_or_empty

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 10
#: Estimates this far from the threshold, as a share of it, are counted exactly.
NEAR = 0.2
#: log2 of the sketch's buckets; its standard error is about 2.6 %.
SKETCH_BITS = 10
#: Tasks among which the places of one line are dealt when lines are looked up.
SALTS = 16


def _trimmed(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, r"[\t\r]", " "))


def _line_hash(line: Column) -> Column:
    return F.struct(F.xxhash64(_trimmed(line)).alias("a"), F.hash(_trimmed(line)).alias("b"))


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that isn't blank, without its text."""
    place = F.posexplode(F.transform(F.split("text", "\n"), lambda x: F.when(_trimmed(x) != "", _line_hash(x))))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "site", place.alias("place", "line")).where("line is not null")


def _look_up(lines: DataFrame, wanted: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``lines`` with the few ``wanted`` ones, which are repeated so that a common line is spread over tasks."""
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash", "place"), F.lit(SALTS)).cast("int"))
    return salted.join(wanted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["line", "salt"], how).drop("salt")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on ``min_sites`` sites or more: hash, sites, and where the line stands first."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "place"))
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), first.alias("first"))
        .select("line", F.hll_sketch_estimate("sites").alias("sites"), "first")
        .where(F.col("sites") >= min_sites * (1 - NEAR)),
        "line_spread",
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = (
        _look_up(lines, near, "left_semi").select("line", "site").distinct()
        .groupBy("line").agg(F.count("site").alias("exact"))
    )
    counted = spread.join(exact, "line", "left").withColumn("sites", F.coalesce("exact", "sites")).drop("exact")
    return counted.where(F.col("sites") >= min_sites)


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``lines_removed``."""
    docs = docs.drop("lines_removed").withColumn("text", text_or_empty())
    lines = stored(_lines(docs.select("doc_id", "text", F.col(site).alias("site"))), "lines")
    boilerplate = boilerplate_lines(lines, min_sites).select("line", "first")
    stays = (F.col("first.doc_id").eqNullSafe(F.col("doc_id"))) & (F.col("first.text_hash") == F.col("text_hash")) & (F.col("first.place") == F.col("place"))
    removed = (
        _look_up(lines, boilerplate).where(~stays)
        .groupBy(F.col("doc_id").alias("removed_id"), "text_hash").agg(F.collect_set("place").alias("removed_places"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("removed_id")) & (F.xxhash64("text") == F.col("text_hash"))
    kept = F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains("removed_places", place))
    out = docs.join(removed, same, "left")
    return out.select(
        *(F.when(F.col("removed_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else docs[c] for c in docs.columns),
        F.coalesce(F.size("removed_places"), F.lit(0)).alias("lines_removed"),
    )


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
