"""Replaying paged responses: attempt choice, the walk, failures and records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from panelwright.sources import pages as pg
from panelwright.sources.paged_source import incomplete_requests

SCHEMA = "page_id long, run_id long, request_code string, indicator_code string, page int, attempt int, http_status int, body string"


def body(page: int, per_page: int, total: int, items, meta_as_list: bool = True) -> str:
    meta = {"page": page, "per_page": per_page, "total": total}
    return json.dumps([[meta] if meta_as_list else meta, items])


def item(code, date, value):
    return {"countryiso3code": code, "date": date, "value": value, "unused": "x"}


# Made-up responses for the test, not real downloads.
ROWS = [
    # usa / A: two pages of two records; page 1 first fails with an HTML body, then succeeds.
    (1, 7, "usa", "A", 1, 1, 503, "<html>busy</html>"),
    (2, 7, "usa", "A", 1, 2, 200, body(1, 2, 4, [item("USA", "2021", 1.5), item("USA", "2020", None)])),
    (3, 7, "usa", "A", 2, 1, 200, body(2, 2, 4, [item("USA", "2019", "2.5"), item("usa", "2018", 9.0)])),
    # deu / A: page 2 never gets a valid response, so the request fails and yields no records.
    (4, 7, "deu", "A", 1, 1, 200, body(1, 1, 2, [item("DEU", "2021", 3.25)])),
    (5, 7, "deu", "A", 2, 1, 200, json.dumps([{"message": "error"}])),
    # fra / A: counters in a bare object and as text; one page, items null.
    (6, 7, "fra", "A", 1, 1, 200, json.dumps([{"page": "1", "per_page": "50", "total": "0"}, None])),
    # ita / A: the highest valid attempt wins over an earlier valid one.
    (7, 7, "ita", "A", 1, 1, 200, body(1, 10, 1, [item("ITA", "2000", 1.0)])),
    (8, 7, "ita", "A", 1, 2, 200, body(1, 10, 1, [item("ITA", "2000", 2.0)])),
    (9, 7, "ita", "A", 1, 3, 429, "Too many requests"),
]


def test_walk_marks_read_pages_and_failures(spark):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    walked = pg.walk_requests(pg.response_meta(pages))
    read = {(r.request_code, r.page): r.page_id for r in pg.read_page_ids(walked).collect()}
    assert read == {("usa", 1): 2, ("usa", 2): 3, ("fra", 1): 6, ("ita", 1): 8}
    assert [tuple(r) for r in pg.failed_requests(pages, walked).collect()] == [(7, "deu", "A")]


def test_records_of_read_pages(spark):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r.entity, r.period, r.value) for r in pg.walked_records(pages).collect())
    # The lower-case record code does not match its entity and is dropped.
    assert got == [("ITA", 2000, 2.0), ("USA", 2019, 2.5), ("USA", 2020, None), ("USA", 2021, 1.5)]


def test_broadcast_ids_give_the_same_records(spark):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    ids = pg.read_page_ids(pg.walk_requests(pg.response_meta(pages)))
    a = pg.walked_records(pages, F.broadcast(ids))
    b = pg.walked_records(pages, ids)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parse_pages_keeps_unwalked_responses(spark):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    got = pg.parse_pages(pages, on_invalid="quarantine").where(F.col("request_code") == "deu").collect()
    assert [(r.page, r.code, r.date_text, r.value_text) for r in got] == [(1, "DEU", "2021", "3.25")]


def test_number_text_stays_as_written(spark):
    raw = json.dumps([{"page": 1, "per_page": 5, "total": 3}, [item("USA", 2001, 0)]]).replace('"value": 0', '"value": 2.50')
    raw2 = raw.replace("2.50", "3.0")
    pages = spark.createDataFrame([(1, 1, "usa", "A", 1, 1, 200, raw), (2, 1, "usa", "B", 1, 1, 200, raw2)], SCHEMA)
    got = sorted((r.indicator_code, r.date_text, r.value_text) for r in pg.parse_pages(pages).collect())
    assert got == [("A", "2001", "2.50"), ("B", "2001", "3.0")]
    small = spark.createDataFrame([(3, 1, "usa", "C", 1, 1, 200, raw.replace("2.50", "1e-5"))], SCHEMA)
    assert [r.value_text for r in pg.parse_pages(small).collect()] == ["1e-5"]


def test_invalid_bodies_raise_by_default_or_go_to_quarantine(spark):
    import pytest

    pages = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(Exception, match="page_id 5"):
        pg.parse_pages(pages).collect()
    # Made-up broken bodies: not JSON at all, and a JSON object instead of an array.
    more = spark.createDataFrame([(20, 7, "esp", "A", 1, 1, 200, "{broken"), (21, 7, "esp", "A", 2, 1, 200, '{"a": 1}')], SCHEMA)
    got = {r.page_id: r.reason for r in pg.invalid_bodies(pages.unionByName(more)).collect()}
    # Status 503 and 429 bodies are failed attempts, not invalid responses.
    assert got == {5: "wrong_length", 20: "not_json", 21: "not_array"}


def test_page_report_counts_attempts_and_takes_the_last_valid_body(spark):
    got = {
        (r.request_code, r.page): (r.attempts, r.outcome, r.final_status, r.n_items)
        for r in pg.page_validation_report(spark.createDataFrame(ROWS, SCHEMA)).collect()
    }
    assert got == {
        ("usa", 1): (2, "ok", 200, 2), ("usa", 2): (1, "ok", 200, 2), ("deu", 1): (1, "ok", 200, 1),
        ("deu", 2): (1, "failed", 200, None), ("fra", 1): (1, "ok", 200, 0), ("ita", 1): (3, "ok", 429, 1),
    }


def test_restart_lists_only_requests_without_all_their_pages(spark):
    # The two pages of ita landed under two spellings, and its first page under both.
    spelled = [
        (20, 7, "ita", "B", 1, 1, 200, body(1, 1, 2, [item("ITA", "2001", 1.0)])),
        (21, 7, "ITA", "B", 1, 1, 200, body(1, 1, 2, [item("ITA", "2001", 1.0)])),
        (22, 7, " ITA", "B", 2, 1, 200, body(2, 1, 2, [item("ITA", "2000", 1.0)])),
    ]
    runs = spark.createDataFrame(
        [(7, "api", 50, ["usa", "DEU ", "ita", "esp"], ["A", "B"]), (8, "bulk", 50, ["usa"], ["A"])],
        "run_id long, mode string, per_page int, requested_codes array<string>, indicator_codes array<string>",
    )
    got = incomplete_requests(runs, spark.createDataFrame(ROWS + spelled, SCHEMA)).collect()
    assert {(r.run_id, r.entity, r.indicator_code): r.reason for r in got} == {
        (7, "DEU", "A"): "failed", (7, "USA", "B"): "never_requested", (7, "DEU", "B"): "never_requested",
        (7, "ESP", "A"): "never_requested", (7, "ESP", "B"): "never_requested",
    }
