"""Replaying the paged JSON source from its landed responses.

Every HTTP attempt is a row of ``response_pages``.  A good body is a JSON
array ``[meta, items]``: ``meta`` is normally a one-element list holding the
counters ``page``, ``per_page`` and ``total`` (numbers or numeric strings), and
``items`` is a list of records or null.  A page's *response* is the body of
its highest attempt with HTTP status 200 that is an array of exactly two
elements; anything else (HTML error pages, one-element error arrays, broken
text) is not a response.

A request (run, requested code, indicator) reads page 1, 2, ... and stops
after the first page whose counters say ``page * per_page >= total``.  Unlike
a client that reads counters only from a list-shaped ``meta``, a bare object
is accepted too, so such requests are not cut short after one page.  If a
page that the walk needs has no response the request *fails*: it contributes
no records and is reported, never silently dropped.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types
apart (a string "true" is not the boolean true) and lets every field be
extracted without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.codes import key_code
from panelwright.functions.parsing import INTEGER_TEXT, parse_value, strip_ws

PAGE_KEY = ["run_id", "request_code", "indicator_code", "page"]
REQUEST_KEY = ["run_id", "request_code", "indicator_code"]

# A number in one of the fields that are read as text.  Parsing would rewrite
# it (2.50 as 2.5), so it is put in quotes first.
_TEXT_FIELD_NUMBER = (
    r'("(?:value|date|countryiso3code)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)


def _quoted_body() -> Column:
    return F.regexp_replace("body", _TEXT_FIELD_NUMBER, '$1"$2"')


_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_text(v: Column) -> Column:
    """A JSON string as is, a JSON number as text; null, absent or other types give null."""
    t = _vtype(v)
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t.rlike(_NUMERIC_TYPE), F.try_variant_get(v, "$", "string"))
    )


def json_counter(v: Column) -> Column:
    """A counter that is a number or numeric string, as a long; anything else is 0."""
    t = _vtype(v)
    num = (
        F.when(t.rlike(_NUMERIC_TYPE), F.try_variant_get(v, "$", "double"))
        .when(t == "STRING", parse_value(F.try_variant_get(v, "$", "string")))
    )
    return F.coalesce(F.when(~F.isnan(num) & (F.abs(num) < F.lit(9.0e18)), num.cast("long")), F.lit(0).cast("long"))


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the body as VARIANT, null when not JSON) and ``is_valid``."""
    doc = F.try_parse_json(_quoted_body())
    parts = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    return pages.withColumn("doc", doc).withColumn(
        "is_valid", F.coalesce((F.col("http_status") == 200) & (F.size(parts) == 2), F.lit(False))
    )


def with_meta(df: DataFrame) -> DataFrame:
    """Add ``meta_shape`` ('list' / 'object' / 'other') and the three counters."""
    first = F.try_variant_get(F.col("doc"), "$[0]", "variant")
    t = _vtype(first)
    shape = F.when(t.startswith("ARRAY"), F.lit("list")).when(t.startswith("OBJECT"), F.lit("object")).otherwise(F.lit("other"))
    meta = (
        F.when(t.startswith("ARRAY"), F.try_variant_get(first, "$[0]", "variant"))
        .when(t.startswith("OBJECT"), first)
    )
    return (
        df.withColumn("meta_shape", shape)
        .withColumn("_meta", meta)
        .withColumn("meta_page", json_counter(F.try_variant_get(F.col("_meta"), "$.page", "variant")))
        .withColumn("meta_per_page", json_counter(F.try_variant_get(F.col("_meta"), "$.per_page", "variant")))
        .withColumn("meta_total", json_counter(F.try_variant_get(F.col("_meta"), "$.total", "variant")))
        .drop("_meta")
    )


def _invalid_reason(doc: Column) -> Column:
    """Why a status-200 body is not a response, or null when it is one."""
    parts = F.try_variant_get(doc, "$", "array<variant>")
    return (
        F.when(F.col("http_status") != 200, F.lit(None).cast("string"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(parts.isNull(), F.lit("not_array"))
        .when(F.size(parts) != 2, F.lit("wrong_length"))
    )


def _best_attempt(parsed: DataFrame) -> DataFrame:
    """Keep each page's highest valid attempt.

    Invalid attempts are ranked last rather than filtered out first: a filter
    on the parsed body would be pushed below the parse into the scan and parse
    every body twice.  Attempts per page are few (at most three), and the
    top-1 limit is applied before the shuffle, so the window is tiny.
    """
    w = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("is_valid").desc(), F.col("attempt").desc(), F.col("page_id").desc()
    )
    return parsed.withColumn("_rk", F.row_number().over(w)).where((F.col("_rk") == 1) & F.col("is_valid")).drop("_rk")


def page_responses(pages: DataFrame) -> DataFrame:
    """One row per page that has a response: its highest valid attempt.

    Output keeps the page columns plus ``doc``, ``meta_shape`` and counters.
    """
    return _best_attempt(with_meta(with_parsed_body(pages)))


def attempt_meta(pages: DataFrame) -> DataFrame:
    """Every attempt as a small row without its body.

    Keeps the page columns but ``body``, plus ``is_valid``, ``reason`` (why a
    status-200 body is not a response, else null), ``meta_shape`` and the
    counters.  Written once, it serves both the walk and the list of invalid
    bodies, so each body is parsed once for them.
    """
    parsed = with_meta(with_parsed_body(pages))
    return parsed.withColumn("reason", _invalid_reason(F.col("doc"))).drop("doc", "body")


def response_meta(pages: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """:func:`page_responses` without the body or document: small rows of ids and counters.

    Choosing attempts and walking requests needs only these, so the bodies
    never travel through those shuffles.  ``attempts`` may pass in an already
    written :func:`attempt_meta` of the same pages.
    """
    a = attempts if attempts is not None else attempt_meta(pages)
    return _best_attempt(a.drop("reason"))


def walk_requests(responses: DataFrame, request_key: list[str] | None = None) -> DataFrame:
    """Mark the pages each request reads and whether the request completes.

    ``last_page`` is the first page whose counters satisfy
    ``page * per_page >= total``; the walk succeeds when pages 1..last_page
    all have a response.  Output: the response rows plus ``last_page``,
    ``request_ok`` and ``is_read`` (the page lies within a successful walk).
    """
    key = request_key or REQUEST_KEY
    g = Window.partitionBy(*key)
    stop = F.col("meta_page") * F.col("meta_per_page") >= F.col("meta_total")
    with_stop = responses.withColumn("last_page", F.min(F.when(stop, F.col("page"))).over(g))
    counted = with_stop.withColumn(
        "_have", F.size(F.collect_set(F.when((F.col("page") >= 1) & (F.col("page") <= F.col("last_page")), F.col("page"))).over(g))
    )
    ok = F.col("last_page").isNotNull() & (F.col("_have") == F.col("last_page"))
    return (
        counted.withColumn("request_ok", ok)
        .withColumn("is_read", ok & (F.col("page") <= F.col("last_page")))
        .drop("_have")
    )


def request_status(
    pages: DataFrame, request_key: list[str] | None = None, walked: DataFrame | None = None
) -> DataFrame:
    """One row per request seen in ``pages``: ``request_ok`` and pages needed.

    Requests with no response at all are failed too.  ``walked`` may pass in
    an already computed :func:`walk_requests` result over the same key.
    """
    key = request_key or REQUEST_KEY
    seen = pages.select(*key).distinct()
    walked = walked if walked is not None else walk_requests(response_meta(pages), key)
    done = walked.groupBy(*key).agg(
        F.max(F.col("request_ok").cast("int")).alias("_ok"), F.first("last_page", ignorenulls=True).alias("last_page")
    )
    return seen.join(done, key, "left").select(
        *key, F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("request_ok"), "last_page"
    )


def failed_requests(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Requests whose walk cannot complete (a needed page lacks a valid response)."""
    return request_status(pages, walked=walked).where(~F.col("request_ok")).select(*REQUEST_KEY)


def read_page_ids(walked: DataFrame) -> DataFrame:
    """``page_id`` of every page read by a successful walk, with its request and page number."""
    return walked.where("is_read").select(*REQUEST_KEY, "page", "page_id")


def read_bodies(pages: DataFrame, read_ids: DataFrame) -> DataFrame:
    """The chosen response of every read page, fetched back by its unique ``page_id``.

    Only the ids went through the walk; the bodies are joined here once.  A
    caller that knows ``read_ids`` is small can pass it broadcast, and then no
    body is shuffled at all.
    """
    return pages.select("page_id", "body").join(read_ids, "page_id").select(*REQUEST_KEY, "page", "page_id", "body")


def replay(pages: DataFrame, read_ids: DataFrame | None = None) -> DataFrame:
    """The pages read by every successful walk, with the chosen response."""
    ids = read_ids if read_ids is not None else read_page_ids(walk_requests(response_meta(pages)))
    return read_bodies(pages, ids)


def page_items(responses: DataFrame) -> DataFrame:
    """Flatten responses into raw records: one row per item of the second element.

    ``code``, ``date_text`` and ``value_text`` are the record's
    ``countryiso3code``, ``date`` and ``value`` as JSON text (strings as is,
    numbers as text, other types null); an item that is not an object gives a
    row with all three null.  Number text stays as written (``2.50``).
    """
    items = F.try_variant_get(F.col("doc"), "$[1]", "array<variant>")
    exploded = responses.select(*[c for c in responses.columns if c != "doc"], F.posexplode(items).alias("pos", "item"))
    return exploded.select(
        *[c for c in exploded.columns if c != "item"],
        json_text(F.try_variant_get(F.col("item"), "$.countryiso3code", "variant")).alias("code"),
        json_text(F.try_variant_get(F.col("item"), "$.date", "variant")).alias("date_text"),
        json_text(F.try_variant_get(F.col("item"), "$.value", "variant")).alias("value_text"),
    )


def invalid_bodies(pages: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Status-200 attempts whose body is not a two-element JSON array, with a reason.

    ``reason`` is 'not_json', 'not_array' or 'wrong_length'.  Output:
    ``page_id, run_id, request_code, indicator_code, page, attempt, reason``.
    ``attempts`` may pass in an already written :func:`attempt_meta`.
    """
    a = attempts if attempts is not None else attempt_meta(pages)
    return a.where(F.col("reason").isNotNull()).select("page_id", *PAGE_KEY, "attempt", "reason")


def parse_pages(pages: DataFrame, on_invalid: str = "raise") -> DataFrame:
    """Records of every page that has a response, walked or not.

    A status-200 body that is not a two-element JSON array fails the job by
    default (``on_invalid='raise'``).  With ``on_invalid='quarantine'`` such
    bodies count as failed attempts, so another attempt may still answer the
    page; the caller keeps them with :func:`invalid_bodies`.
    """
    if on_invalid not in ("raise", "quarantine"):
        raise ValueError(f"on_invalid must be 'raise' or 'quarantine', not {on_invalid!r}")
    if on_invalid == "raise":
        # A filter is never pruned, so the check runs even though the parsed
        # body it reads is not part of the output.
        reason = _invalid_reason(F.try_parse_json(_quoted_body()))
        pages = pages.where(
            F.when(
                reason.isNotNull(),
                F.raise_error(F.concat(F.lit("body of page_id "), F.col("page_id").cast("string"),
                                       F.lit(" is not a two-element JSON array: "), reason)),
            ).otherwise(F.lit(True))
        )
    return page_items(page_responses(pages)).select(
        *REQUEST_KEY, "page", F.col("pos").cast("int").alias("pos"), "code", "date_text", "value_text"
    )


def parse_chosen(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Records of the pages in ``responses`` (see :func:`response_meta`), whose bodies alone are read."""
    chosen = pages.select("page_id", "body").join(responses.select("page_id", *PAGE_KEY), "page_id")
    return page_items(chosen.withColumn("doc", F.try_parse_json(_quoted_body())).drop("body", "page_id")).select(
        *REQUEST_KEY, "page", F.col("pos").cast("int").alias("pos"), "code", "date_text", "value_text"
    )


def walked_records(pages: DataFrame, read_ids: DataFrame | None = None) -> DataFrame:
    """Records of the pages read by successful walks, typed and validated.

    A record counts when its code equals the requested entity exactly and its
    date is integer text; its value is numeric text or null.  ``arrival``
    orders records by (page, position).
    """
    bodies = replay(pages, read_ids).withColumn("doc", F.try_parse_json(_quoted_body())).drop("body")
    recs = page_items(bodies)
    e = key_code("request_code")
    date_t = strip_ws("date_text")
    return recs.select(
        "run_id",
        e.alias("entity"),
        "indicator_code",
        F.when(date_t.rlike(INTEGER_TEXT), date_t.try_cast("int")).alias("period"),
        parse_value("value_text").alias("value"),
        (F.col("page").cast("long") * F.lit(1 << 31) + F.col("pos")).alias("obs_id"),
        "code",
    ).where((F.col("code") == F.col("entity")) & F.col("period").isNotNull()).drop("code")


def page_validation_report(pages: DataFrame) -> DataFrame:
    """Per requested page: attempts, outcome, final status, meta shape and item count."""
    parsed = with_meta(with_parsed_body(pages))
    n_items = F.coalesce(F.size(F.try_variant_get(F.col("doc"), "$[1]", "array<variant>")), F.lit(0))
    parsed = parsed.withColumn("n_items", F.when(n_items < 0, 0).otherwise(n_items))
    valid_attempt = F.when(F.col("is_valid"), F.col("attempt"))
    return parsed.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.when(F.max(F.col("is_valid").cast("int")) == 1, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.max_by("http_status", "attempt").alias("final_status"),
        F.max_by("meta_shape", valid_attempt).alias("meta_shape"),
        F.max_by("n_items", valid_attempt).cast("int").alias("n_items"),
    )


__all__ = [
    "attempt_meta",
    "failed_requests",
    "invalid_bodies",
    "page_items",
    "page_responses",
    "page_validation_report",
    "parse_chosen",
    "parse_pages",
    "read_bodies",
    "read_page_ids",
    "replay",
    "request_status",
    "response_meta",
    "walk_requests",
    "walked_records",
]
