"""Downloads from a table of requests, restarts, and outputs that replace earlier ones."""

from __future__ import annotations

import json
import os
import uuid
from functools import partial
from urllib.parse import parse_qs, urlsplit

import pytest

from panelwright.plans import jobs
from panelwright.plans.merge import committed_versions, latest
from panelwright.sources.paged_source import download
from panelwright.sources.tables import SCHEMAS

RUNS = "run_id long, mode string, per_page int, requested_codes array<string>, indicator_codes array<string>"
GROWTH, PRICES = "OUT.REAL.GRW", "PRC.CONS.YOY"
QUICK = {"pause": 0.0, "backoff": 0.0}


@pytest.fixture()
def folder(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def made_up_service(down=()):
    """Three made-up yearly values for every request; pages in ``down`` never answer, page 2 only when asked again."""

    def service(request):
        asked = []

        def transport(address, timeout):
            page, size = (int(parse_qs(urlsplit(address).query)[name][0]) for name in ("page", "per_page"))
            asked.append(page)
            if (request["entity"], request["indicator_code"], page) in down:
                raise TimeoutError("made-up outage")
            if page == 2 and asked.count(2) < 2:
                return 503, "<html>busy</html>"
            items = [{"countryiso3code": request["entity"], "date": str(year), "value": year / 4} for year in (2003, 2002, 2001)]
            return 200, json.dumps([[{"page": page, "per_page": str(size), "total": 3}], items[(page - 1) * size : page * size]])

        return transport

    return service


def test_every_request_of_the_table_is_sent(spark):
    requests = spark.createDataFrame([(1, "AAA", PRICES, 2), (2, "BBB", GROWTH, None)], "run_id long, entity string, indicator_code string, per_page int")
    pages = download(requests, made_up_service({("BBB", GROWTH, 1)}), first_page_id=50, **QUICK)
    assert pages.columns == SCHEMAS["response_pages"].names
    rows = pages.collect()
    assert {(r.run_id, r.request_code, r.page, r.attempt, r.http_status) for r in rows} == {
        (1, "aaa", 1, 1, 200), (1, "aaa", 2, 1, 503), (1, "aaa", 2, 2, 200), *((2, "bbb", 1, k, 0) for k in (1, 2, 3)),
    }
    assert len({r.page_id for r in rows}) == len(rows) and min(r.page_id for r in rows) >= 50


def test_restarts_send_only_what_is_missing(spark, folder):
    data, out = f"{folder}/data", f"{folder}/out"
    runs = [(1, "api", 2, ["aaa", " AAA ", "bbb"], [PRICES, GROWTH]), (2, "bulk", 2, ["ccc"], [PRICES])]
    spark.createDataFrame(runs, RUNS).write.parquet(f"{data}/fetch_runs.parquet")
    spark.createDataFrame([], SCHEMAS["response_pages"]).write.parquet(f"{data}/response_pages.parquet")

    # Nothing has landed yet, so the first call downloads everything; one page stays out of reach.
    first = jobs.restart_downloads(spark, data, out, partial(download, service=made_up_service({("BBB", GROWTH, 2)}), **QUICK))
    values = [(1, code, year, year / 4, None if code == "BBB" else year / 4) for code in ("AAA", "BBB") for year in (2001, 2002, 2003)]
    assert sorted(map(tuple, first.collect())) == values
    assert [tuple(r) for r in latest(spark, f"{out}/still_missing").collect()] == [(1, "BBB", GROWTH, "failed")]

    second = jobs.restart_downloads(spark, data, out, partial(download, service=made_up_service(), **QUICK))
    assert [r.entity for r in latest(spark, f"{out}/sent").collect()] == ["BBB"]
    assert sorted(map(tuple, second.collect())) == [(*v[:4], v[3]) for v in values]
    assert latest(spark, f"{out}/still_missing").isEmpty()

    def nothing_to_send(requests, first_page_id):
        raise AssertionError("no request is missing")

    third = jobs.restart_downloads(spark, data, out, nothing_to_send)
    assert third.exceptAll(second).isEmpty() and third.count() == 6


@pytest.mark.parametrize("job", [jobs.fetch_command, jobs.fetch_panel_from_bulk, jobs.csv_sink])
def test_a_second_call_replaces_the_output(spark, data_root, folder, job):
    small = os.path.join(data_root, "sf0.001")
    table = f"{folder}/out/features" if job is jobs.fetch_command else f"{folder}/out"
    full = job(spark, small, out=f"{folder}/out")
    observations = spark.read.schema(SCHEMAS["observations"]).parquet(f"{small}/observations.parquet")
    half = observations.where("run_id % 2 = 0")
    half.write.parquet(f"{folder}/half/observations.parquet")
    again = job(spark, f"{folder}/half", out=f"{folder}/out")
    assert committed_versions(spark, table) == [1, 2]
    assert 0 < again.count() < full.count()
    assert {r.run_id % 2 for r in again.select("run_id").distinct().collect()} == {0}
