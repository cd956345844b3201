"""Record validation, first-arrival deduplication and quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelwright.operators import quality, records
from panelwright.streaming import observations

SCHEMA = "obs_id long, run_id long, request_code string, record_code string, indicator_code string, date_text string, value_text string"

# Landed records made up for the test, including deliberately broken ones.
ROWS = [
    (1, 10, " usa", "USA", "A", "2001", None),     # first arrival, null value: wins
    (2, 10, "usa", "USA", "A", "2001", "5.0"),     # later good value: a duplicate
    (3, 10, "usa", "usa", "A", "2002", "1.0"),     # record code in lower case: not the entity
    (4, 10, "usa", None, "A", "2003", "1.0"),      # no record code
    (5, 10, "usa", "USA", "A", "2003Q1", "1.0"),   # not a year
    (6, 10, "usa", "USA", "A", None, "1.0"),       # no year
    (7, 10, "usa", "USA", "A", "2004", "abc"),     # value text is not a number
    (8, 11, "USA", "USA", "A", "2001", "7.0"),     # same key in another run: kept
    (9, 10, "usa", "USA", "B", "2001", "NaN"),     # NaN text: null value, quarantined as suspect
]


def test_candidates_and_dedup(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    got = {
        (r.run_id, r.entity, r.indicator_code, r.period): (r.value, r.obs_id)
        for r in records.dedup_keep_first(records.candidate_records(obs)).collect()
    }
    assert got == {
        (10, "USA", "A", 2001): (None, 1),
        (10, "USA", "A", 2004): (None, 7),
        (11, "USA", "A", 2001): (7.0, 8),
        (10, "USA", "B", 2001): (None, 9),
    }


def test_quarantine_reasons(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.obs_id: r.reason for r in records.quarantine_bad_records(obs).collect()}
    assert got == {2: "duplicate", 3: "code_mismatch", 4: "code_mismatch", 5: "bad_period", 6: "bad_period", 7: "bad_value", 9: "bad_value"}


def test_dedup_is_order_free(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    a = records.dedup_keep_first(records.candidate_records(obs)).collect()
    b = records.dedup_keep_first(records.candidate_records(obs.repartition(7).orderBy("value_text"))).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def below_the_shuffle(df):
    """The part of the plan that runs before the records are shuffled."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_first_arrivals_are_combined_after_the_shuffle(spark):
    found = records.candidate_records(spark.createDataFrame(ROWS, SCHEMA))
    assert "Aggregate" not in below_the_shuffle(records.dedup_keep_first(found))


def test_run_summaries_are_summed_after_the_shuffle(spark):
    now = F.current_timestamp()
    obs = spark.createDataFrame(ROWS, SCHEMA).withColumns({"fetched_at": now, "loaded_at": now})
    runs = spark.createDataFrame([(10, "bulk", None), (12, "bulk", None)], "run_id long, mode string, finished_at timestamp")
    found = quality.bulk_run_summary(runs, obs)
    assert "Aggregate" not in below_the_shuffle(found)
    assert {tuple(r) for r in found.collect()} == {(10, True, 8, 3, 2, 2, 1, 0), (12, True, 0, 0, 0, 0, 0, 0)}


def test_streamed_records_are_combined_after_the_shuffle(spark, tmp_path):
    stream = observations.read_landing(spark, str(tmp_path))
    plan = observations.first_arrival(stream)._jdf.queryExecution().analyzed().toString()
    assert 0 <= plan.find("Aggregate") < plan.find("RepartitionByExpression")
