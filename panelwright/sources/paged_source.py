"""The paged indicator source: request grid, restart list and downloads.

``request_grid`` expands download runs into requests (entity x indicator)
with their first-page address.  ``incomplete_requests`` lists those that a
restart must send again.  ``download`` sends the requests of a table from
Spark tasks and returns every attempt as a row of ``response_pages``, which
the jobs for landed pages read.  Each page is tried up to three times with a
growing pause.  The service that answers is an argument, so that tests and
stand-ins need no network.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.codes import nonempty_key_code
from panelwright.shipping import ship_by_value
from panelwright.sources import pages as pg

ship_by_value(__name__)

DEFAULT_BASE_URL = "https://api.example.invalid/v2"


def request_grid(runs: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per run, distinct normalised entity and distinct indicator, with its URL."""
    ents = runs.select("run_id", "per_page", F.explode("requested_codes").alias("raw")).select(
        "run_id", "per_page", nonempty_key_code("raw").alias("entity")
    ).where(F.col("entity").isNotNull()).distinct()
    inds = runs.select("run_id", F.explode("indicator_codes").alias("indicator_code")).distinct()
    grid = ents.join(inds, "run_id")
    url = F.concat(
        F.lit(base_url.rstrip("/") + "/country/"), F.lower("entity"), F.lit("/indicator/"), F.col("indicator_code"),
        F.lit("?format=json&per_page="), F.col("per_page").cast("string"), F.lit("&page=1"),
    )
    return grid.select("run_id", "entity", "indicator_code", url.alias("url"))


def incomplete_requests(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Grid requests of api runs without a complete, valid set of pages.

    ``reason`` is 'never_requested' when no page row matches the request and
    'failed' when rows exist but the walk cannot complete.
    """
    grid = request_grid(runs.where(F.col("mode") == "api")).select("run_id", "entity", "indicator_code")
    keyed = pages.withColumn("entity", nonempty_key_code("request_code"))
    status = pg.request_status(keyed, ["run_id", "entity", "indicator_code"])
    joined = grid.join(status, ["run_id", "entity", "indicator_code"], "left")
    return joined.where(~F.coalesce(F.col("request_ok"), F.lit(False))).select(
        "run_id", "entity", "indicator_code",
        F.when(F.col("request_ok").isNull(), F.lit("never_requested")).otherwise(F.lit("failed")).alias("reason"),
    )


# ---------------------------------------------------------------- downloads

#: Fetches an address within a number of seconds; returns the HTTP status and the body.
Transport = Callable[[str, float], tuple[int, str]]
#: Gives the transport for one request, from its row in the table of requests.
Service = Callable[[Mapping], Transport]

#: What a download adds to ``response_pages``, but for ``page_id``.
ATTEMPTS = pa.schema([
    ("run_id", pa.int64()), ("request_code", pa.string()), ("indicator_code", pa.string()), ("page", pa.int32()), ("attempt", pa.int32()),
    ("http_status", pa.int32()), ("fetched_at", pa.timestamp("us")), ("body", pa.string()),
])
ATTEMPT_ROWS = (
    "run_id bigint, request_code string, indicator_code string, page int, attempt int, http_status int, fetched_at timestamp_ntz, body string"
)
PER_PAGE = 1000


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; returns (status, body text)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _is_response(status: int, body: str) -> bool:
    if status != 200:
        return False
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    return isinstance(doc, list) and len(doc) == 2


def _counter(meta: object, name: str) -> int:
    if isinstance(meta, list):
        meta = meta[0] if meta and isinstance(meta[0], dict) else {}
    if not isinstance(meta, dict):
        return 0
    v = meta.get(name)
    try:
        return int(float(v)) if isinstance(v, (int, float, str)) and not isinstance(v, bool) else 0
    except ValueError:
        return 0


def live_service(request: Mapping) -> Transport:
    """Every request goes to its address on the network."""
    return http_transport


def walk_request(
    url_for_page: Callable[[int], str],
    transport: Transport,
    max_attempts: int = 3,
    timeout: float = 30.0,
    pause: float = 0.15,
    backoff: float = 0.6,
) -> Iterator[tuple[int, int, int, datetime, str]]:
    """Fetch one request's pages in turn: page, attempt, status, time and body of every attempt.

    Stops after the page whose counters say all records were served, or after
    a page that failed every attempt (the request is then incomplete).
    """
    page = 1
    while True:
        ok_doc = None
        for attempt in range(1, max_attempts + 1):
            try:
                status, body = transport(url_for_page(page), timeout)
            except Exception as err:  # network errors become failed attempts
                status, body = 0, f"transport error: {err}"
            yield page, attempt, status, datetime.now(UTC).replace(tzinfo=None), body
            if _is_response(status, body):
                ok_doc = json.loads(body)
                break
            if attempt < max_attempts:
                time.sleep(backoff * attempt)
        if ok_doc is None:
            return
        meta = ok_doc[0]
        if _counter(meta, "page") * _counter(meta, "per_page") >= _counter(meta, "total"):
            return
        page += 1
        time.sleep(pause)


def download(
    requests: DataFrame, service: Service = live_service, base_url: str = DEFAULT_BASE_URL, tasks: int = 8, first_page_id: int = 1,
    **walk: float,
) -> DataFrame:
    """Send every row of ``requests`` and return all attempts with the columns of ``response_pages``.

    ``requests`` has ``run_id``, ``entity``, ``indicator_code`` and ``per_page``;
    further columns only reach the service.  At most ``tasks`` requests are
    open at once.  ``walk`` sets the attempts, timeout and pauses of
    :func:`walk_request`.  Every computation of the result downloads again, so
    write it before using it.
    """

    def send(request: Mapping) -> Iterator[pa.RecordBatch]:
        code, per_page = request["entity"].lower(), request["per_page"] if (request["per_page"] or 0) > 0 else PER_PAGE
        address = f"{base_url.rstrip('/')}/country/{code}/indicator/{request['indicator_code']}?format=json&per_page={per_page}&page="
        for page, *outcome in walk_request(lambda page: f"{address}{page}", service(request), **walk):
            row = request["run_id"], code, request["indicator_code"], page, *outcome
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, ATTEMPTS, strict=True)], schema=ATTEMPTS)

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                yield from send(batch.slice(at, 1).to_pylist()[0])

    attempts = requests.repartition(tasks).mapInArrow(run, ATTEMPT_ROWS)
    return attempts.select((F.monotonically_increasing_id() + first_page_id).alias("page_id"), "*")
