"""Record-level validation, parsing and first-arrival deduplication.

A landed record counts when its ``record_code`` equals the requested entity
``E`` (the trimmed, upper-cased ``request_code``) exactly -- no case folding on
the record side -- and its date text is an integer year.  Among counted
records with the same (run, entity, indicator, period) the earliest arrival
(smallest ``obs_id``) wins, even when its value is missing: a later good value
never replaces an earlier null.

Deduplication is a grouped aggregate, not a window: ``min_by`` keeps the value
of the smallest ``obs_id`` (null values included, since only the ordering
column must be non-null).  Within a run hardly any key repeats, so combining
records before the shuffle would hold nearly all rows of a file part in memory
and save no traffic.  Records are therefore shuffled by key first, and a task
holds only the keys of its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.codes import key_code
from panelwright.functions.parsing import is_number_text, parse_period, parse_value

DEDUP_KEY = ["run_id", "entity", "indicator_code", "period"]


def filter_valid_records(obs: DataFrame) -> DataFrame:
    """Records whose code equals the requested entity exactly and that carry a date."""
    e = key_code("request_code")
    return (
        obs.where((F.col("record_code") == e) & F.col("date_text").isNotNull())
        .withColumn("entity", e)
    )


def parse_periods(obs: DataFrame) -> DataFrame:
    """Records with an integer period; others are dropped."""
    return obs.withColumn("period", parse_period("date_text")).where(F.col("period").isNotNull())


def parse_values(obs: DataFrame) -> DataFrame:
    """Every record, with ``value`` parsed from ``value_text`` (null when not a number)."""
    return obs.withColumn("value", parse_value("value_text"))


def candidate_records(obs: DataFrame) -> DataFrame:
    """Valid records with typed ``entity``, ``period`` and ``value``.

    Output keeps ``obs_id, run_id, entity, indicator_code, period, value``.
    """
    return (
        parse_values(parse_periods(filter_valid_records(obs)))
        .select("obs_id", "run_id", "entity", "indicator_code", "period", "value")
    )


def shuffle_by_key(rows: DataFrame, key: Sequence[str], parts: int | None = None) -> DataFrame:
    """All rows of a key in one partition, of ``parts`` in all (by default as many as Spark chooses)."""
    return rows.repartition(*([parts] if parts else []), *key)


def dedup_keep_first(candidates: DataFrame, key: list[str] | None = None, parts: int | None = None) -> DataFrame:
    """One row per key: the value of the earliest arrival and its ``obs_id``; see :func:`shuffle_by_key` for ``parts``."""
    key = key or DEDUP_KEY
    return shuffle_by_key(candidates, key, parts).groupBy(*key).agg(
        F.min_by("value", "obs_id").alias("value"),
        F.min("obs_id").alias("obs_id"),
    )


def project_observations(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each candidate with its indicator's alias; codes without an alias drop out.

    Spark picks the join from the catalog's measured size.
    """
    aliases = catalog.where(F.col("alias").isNotNull()).select("indicator_code", F.col("alias").alias("indicator"))
    return candidates.join(aliases, "indicator_code").select(
        "obs_id", "run_id", "entity", "indicator", "period", "value"
    )


def keyed_records(obs: DataFrame) -> DataFrame:
    """Landed records with ``entity`` and ``period``, and why a record is ``rejected`` by itself (or null)."""
    mismatch = F.col("record_code").isNull() | (F.col("record_code") != F.col("entity"))
    return obs.withColumns({"entity": key_code("request_code"), "period": parse_period("date_text")}).withColumn(
        "rejected", F.when(mismatch, F.lit("code_mismatch")).when(F.col("period").isNull(), F.lit("bad_period"))
    )


def classify_records(obs: DataFrame) -> DataFrame:
    """Tag each landed record with the first rule it breaks (or null).

    Reasons, in order: ``code_mismatch`` (record code null or different from
    the requested entity), ``bad_period`` (date text not an integer),
    ``duplicate`` (an earlier arrival holds the same run, entity, indicator and
    period), ``bad_value`` (value text present but not a number).

    Duplicates are found by joining on the unique ``obs_id`` of each key's
    winner, so no task ever holds a whole hot key.
    """
    bad_value = F.col("value_text").isNotNull() & ~is_number_text("value_text")
    base = keyed_records(obs).select("obs_id", *DEDUP_KEY, "rejected", bad_value.alias("bad_value"))
    winners = (
        base.where(F.col("rejected").isNull())
        .groupBy(*DEDUP_KEY)
        .agg(F.min("obs_id").alias("obs_id"))
        .select("obs_id", F.lit(True).alias("is_winner"))
    )
    tagged = base.join(winners, "obs_id", "left")
    return tagged.withColumn(
        "reason",
        F.coalesce(
            F.col("rejected"),
            F.when(F.col("is_winner").isNull(), F.lit("duplicate")),
            F.when(F.col("bad_value"), F.lit("bad_value")),
        ),
    ).select("obs_id", "run_id", "reason")


def quarantine_bad_records(obs: DataFrame) -> DataFrame:
    """Rejected or suspect records with their single reason: ``obs_id, run_id, reason``."""
    return classify_records(obs).where(F.col("reason").isNotNull())
