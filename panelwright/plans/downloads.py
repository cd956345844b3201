"""Restart of stopped or failed downloads, up to the panels of all runs.

Only requests without a complete set of valid pages are sent again.  Their
answers are kept in a table of their own, beside the landed pages, which never
change.  An answered request counts with its latest answer alone; every other
one counts as it landed.  The answers table gains a version with each restart,
and a restart that finds nothing to send adds none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.codes import nonempty_key_code
from panelwright.operators import align
from panelwright.plans.merge import latest, publish
from panelwright.sources import pages as pg
from panelwright.sources.paged_source import download, incomplete_requests

REQUEST = ["run_id", "entity", "indicator_code"]


def requests_of(pages: DataFrame) -> DataFrame:
    """The requests that pages belong to, however their entity was spelled."""
    return pages.select("run_id", nonempty_key_code("request_code").alias("entity"), "indicator_code").distinct()


def pages_that_count(landed: DataFrame, answers: DataFrame | None) -> DataFrame:
    """Landed pages of the requests that were not sent again, and all ``answers``."""
    if answers is None:
        return landed
    rest = landed.withColumn("entity", nonempty_key_code("request_code")).join(requests_of(answers), REQUEST, "left_anti")
    return rest.select(*landed.columns).unionByName(answers.select(*landed.columns))


def send_missing(runs: DataFrame, landed: DataFrame, out: str, send: Callable[..., DataFrame] = download) -> DataFrame:
    """Send what still lacks pages, keep the answers in ``out``, and return the pages that now count.

    ``send`` takes the table of requests and ``first_page_id``, like
    :func:`~panelwright.sources.paged_source.download`.
    """
    spark = landed.sparkSession
    earlier = latest(spark, f"{out}/answers")
    counted = pages_that_count(landed, earlier)
    missing = incomplete_requests(runs, counted).join(runs.select("run_id", "per_page"), "run_id")
    # Written first: what is sent must not change while its answers come in.
    missing = publish(missing.select(*REQUEST, "per_page"), f"{out}/sent")
    if missing.isEmpty():
        return counted
    last = counted.agg(F.max("page_id")).first()[0] or 0
    new = publish(send(missing, first_page_id=last + 1), f"{out}/received")
    answers = publish(new if earlier is None else pages_that_count(earlier, new), f"{out}/answers")
    return pages_that_count(landed, answers)


def panel_from_pages(pages: DataFrame, out: str) -> DataFrame:
    """Two-indicator panel of each run, written below ``out`` with the requests that yield nothing.

    The walk runs once on small per-page rows (ids and counters; malformed
    bodies count as failed attempts) and is written.  Failed requests (a needed
    page without a valid response) come from it, and the ids of the read pages
    fetch their bodies back.
    """
    spark = pages.sparkSession
    pg.walk_requests(pg.response_meta(pages)).write.parquet(f"{out}/page_walk")
    walked = spark.read.parquet(f"{out}/page_walk")
    pg.failed_requests(pages, walked).write.parquet(f"{out}/failed_requests")
    found = pg.walked_records(pages, pg.read_page_ids(walked))
    columns = [name for _, name in align.CORE_INDICATORS]
    align.align_first_records(found, align.CORE_INDICATORS).select("run_id", "entity", "period", *columns).write.parquet(f"{out}/panel")
    return spark.read.parquet(f"{out}/panel")
