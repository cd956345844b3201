"""One job per published query, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Jobs
that persist results (clean panel, feature table, metrics, model table,
merged panel) write below the session's shared folder (see
:func:`panelwright.session.fresh_path`) and return the written table read back,
so the caller's action does not recompute the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.codes import key_code, request_code_of
from panelwright.functions.parsing import finite_or_null
from panelwright.functions.parsing import parse_period as parse_period_col
from panelwright.functions.parsing import parse_value as parse_value_col
from panelwright.operators import align, compare, features, fill, forecasts, long_series, metrics, panel, quality, records, regions, reports, splits, vintage
from panelwright.plans import pipelines as P
from panelwright.plans.merge import publish
from panelwright.session import fresh_path
from panelwright.sources import csv_files, pages as pg
from panelwright.sources.tables import SCHEMAS, key_parts, read_table


# ---------------------------------------------------------------- records

def normalize_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed code of every run: key (trimmed upper case) and request (lower case) forms."""
    runs = read_table(spark, data_dir, "fetch_runs")
    return runs.select("run_id", F.posexplode("requested_codes").alias("pos", "raw")).select(
        "run_id", F.col("pos").cast("int").alias("pos"), "raw",
        key_code("raw").alias("key_code"), request_code_of("raw").alias("request_code"),
    )


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk records whose date text is an integer year, with that year."""
    obs = P.observations(spark, data_dir)
    return obs.select("obs_id", parse_period_col("date_text").alias("period")).where(F.col("period").isNotNull())


def parse_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bulk record with its value parsed (null when not a number)."""
    return P.observations(spark, data_dir).select("obs_id", parse_value_col("value_text").alias("value"))


def filter_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk records of the requested entity (exact code match) that carry a date."""
    return records.filter_valid_records(P.observations(spark, data_dir)).select("obs_id", "entity")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival per run, entity, indicator and year, null values kept."""
    return P.per_run_first(spark, data_dir).select("run_id", "entity", "indicator_code", "period", "value", "obs_id")


def project_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid records labelled with the catalog's short indicator name."""
    catalog = read_table(spark, data_dir, "indicator_catalog")
    return records.project_observations(P.bulk_candidates(spark, data_dir), catalog)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected or suspect bulk records, one reason each; written to their own table."""
    out = records.quarantine_bad_records(P.observations(spark, data_dir))
    path = fresh_path(spark, "tables", "quarantine")
    out.write.parquet(path)
    return spark.read.parquet(path)


def align_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named indicator of a run aligned into one wide row per entity and year."""
    catalog = read_table(spark, data_dir, "indicator_catalog")
    pairs = align.catalog_aliases(catalog)
    parts = key_parts(P.observations(spark, data_dir))
    wide = align.align_first_records(P.bulk_candidates(spark, data_dir), pairs, parts=parts)
    return wide.select("run_id", "entity", "period", *[a for _, a in pairs])


# ---------------------------------------------------------------- bulk and paged fetch

def fetch_panel_from_bulk(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Two-indicator panel of each bulk run; replaces the panel table ``out``."""
    return publish(P.bulk_panel(spark, data_dir), out or fresh_path(spark, "tables", "bulk_panel"))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-indicator panel of every download run, whether it landed as bulk records or as pages.

    A run is either bulk or api, so the two panels never share a run and are
    stacked as they are.
    """
    return fetch_panel_from_bulk(spark, data_dir).unionByName(fetch_panel_from_pages(spark, data_dir))


def request_grid(spark: SparkSession, data_dir: str, base_url: str = "https://api.example.invalid/v2") -> DataFrame:
    """Every run's requests: distinct entity x distinct indicator, with the first-page address."""
    runs = read_table(spark, data_dir, "fetch_runs")
    from panelwright.sources.paged_source import request_grid as grid

    return grid(runs, base_url)


def indicator_source_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages read by every successful request walk, with the chosen response body.

    Failed requests, which need a page without a valid response, go to their own table.
    """
    pages = read_table(spark, data_dir, "response_pages")
    walked = publish(pg.walk_requests(pg.response_meta(pages)), fresh_path(spark, "tables", "page_walk"))
    publish(pg.failed_requests(pages, walked), fresh_path(spark, "tables", "failed_requests"))
    return pg.replay(pages, pg.read_page_ids(walked))


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of every page that has a valid response.

    Landed pages include status-200 bodies that are not responses (error
    arrays, broken text); they go to their own quarantine table with a reason
    and count as failed attempts.  All bodies are judged once; then only the
    chosen ones are read for their records.
    """
    pages = read_table(spark, data_dir, "response_pages")
    attempts = publish(pg.attempt_meta(pages), fresh_path(spark, "tables", "page_attempts"))
    publish(pg.invalid_bodies(pages, attempts), fresh_path(spark, "tables", "invalid_pages"))
    return pg.parse_chosen(pages, pg.response_meta(pages, attempts))


def page_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested page: attempts, outcome, final status, meta shape, item count."""
    return pg.page_validation_report(read_table(spark, data_dir, "response_pages"))


def fetch_panel_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-indicator panel of each api run from the replayed pages.

    Failed requests (a needed page without a valid response) go to their own
    table.  The rejected bodies are listed by the ``parse_pages`` job.
    """
    from panelwright.plans.downloads import panel_from_pages

    return panel_from_pages(read_table(spark, data_dir, "response_pages"), fresh_path(spark, "tables", "pages"))


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of api runs that still lack a complete, valid set of pages."""
    from panelwright.sources.paged_source import incomplete_requests

    return incomplete_requests(read_table(spark, data_dir, "fetch_runs"), read_table(spark, data_dir, "response_pages"))


def restart_downloads(spark: SparkSession, data_dir: str, out: str | None = None, send: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Send the api runs' missing requests and build all runs' panels from landed and new pages.

    ``out`` keeps the requests sent, their answers, what still fails, and the
    panel; a later call with the same folder goes on from there.  With no
    landed pages at all, this is a whole download.  ``send`` replaces the
    network, see :func:`panelwright.plans.downloads.send_missing`.
    """
    from panelwright.plans import downloads
    from panelwright.sources.paged_source import download, incomplete_requests

    out = out or fresh_path(spark, "restart")
    runs = read_table(spark, data_dir, "fetch_runs")
    pages = downloads.send_missing(runs, read_table(spark, data_dir, "response_pages"), out, send or download)
    publish(incomplete_requests(runs, pages), f"{out}/still_missing")
    return publish(downloads.panel_from_pages(pages, fresh_path(spark, "restart", "pages")), f"{out}/panel")


def _publish_csv(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Replace a table of headered CSV files and read it back with its schema."""
    return publish(rows, table, csv_files.write_csv, lambda path: csv_files.read_csv(spark, path, rows.schema))


def fetch_command(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = P.START_PERIOD, end: int | None = None, out: str | None = None,
) -> DataFrame:
    """Bulk records -> panel -> chosen entities and years -> filled -> lags and differences.

    Replaces the tables ``clean_panel`` (the filled panel) and ``features`` in
    the folder ``out``, both as headered CSV; returns the feature table.
    """
    out = out or fresh_path(spark, "fetch")
    clean = _publish_csv(spark, P.bulk_clean(spark, data_dir, entities, start, end), f"{out}/clean_panel")
    return _publish_csv(spark, P.bulk_features(clean), f"{out}/features")


def fetch_as_requested(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Feature table of every download run, cut to the entities and years that the run asked for.

    Bulk runs are built from their records and api runs from their pages, whose
    failed requests go to their own table.  ``entities``, ``start`` and ``end``
    narrow all runs further.  Writes the clean panel and the feature table.
    """
    base = fresh_path(spark, "fetch_as_requested")
    landed = P.bulk_panel(spark, data_dir).withColumn("mode", F.lit("bulk")).unionByName(
        fetch_panel_from_pages(spark, data_dir).withColumn("mode", F.lit("api"))
    )
    asked = panel.as_requested(landed, read_table(spark, data_dir, "fetch_runs")).drop("mode")
    fill.clean_panel(P.of_entities(asked, entities), P.CORE, start, end, ("run_id", "entity")).write.parquet(f"{base}/clean_panel")
    P.bulk_features(spark.read.parquet(f"{base}/clean_panel")).write.parquet(f"{base}/features")
    return spark.read.parquet(f"{base}/features")


def csv_sink(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The fetch feature table, replacing the headered CSV table ``out``, read back."""
    return _publish_csv(spark, P.bulk_features(P.bulk_clean(spark, data_dir)), out or fresh_path(spark, "csv_sink", "features"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner delivery written as headered CSV and read back with its declared schema."""
    path = fresh_path(spark, "csv_scan")
    csv_files.write_csv(P.partner_raw(spark, data_dir), path)
    return csv_files.read_csv(spark, path, SCHEMAS["wide_panel"])


# ---------------------------------------------------------------- partner panel

def _partner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.partner_raw(spark, data_dir).select("row_id", "entity_code", "period", *P.CORE)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner rows with both indicators present (infinities count as present)."""
    return panel.drop_incomplete(_partner_rows(spark, data_dir), P.CORE)


def filter_period_range(spark: SparkSession, data_dir: str, lo: int | None = 1991, hi: int | None = None) -> DataFrame:
    """Partner rows within an inclusive, optional period range."""
    return panel.filter_period_range(_partner_rows(spark, data_dir), lo, hi)


def filter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner rows of entities that any download run asked for."""
    ents = panel.requested_entities(read_table(spark, data_dir, "fetch_runs"))
    return panel.filter_entities(_partner_rows(spark, data_dir), ents)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner panel with gaps filled from the last known value."""
    return fill.forward_fill(P.partner_panel(spark, data_dir), P.CORE)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner panel with gaps filled from the next known value."""
    return fill.backward_fill(P.partner_panel(spark, data_dir), P.CORE)


def clean_panel(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = P.START_PERIOD, end: int | None = None,
) -> DataFrame:
    """Partner panel of the chosen entities and years, filled forward then backward; written as the clean table."""
    path = fresh_path(spark, "tables", "clean_panel")
    P.partner_clean(spark, data_dir, entities, start, end).write.parquet(path)
    return spark.read.parquet(path)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three row-based lags of both indicators."""
    return features.lag_features(P.partner_clean(spark, data_dir))


def diff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First differences of both indicators."""
    return features.diff_features(P.partner_clean(spark, data_dir))


def make_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table; written as the feature table."""
    path = fresh_path(spark, "tables", "features")
    P.partner_features(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def long_series_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All landed records as one long series in order of arrival, filled, lagged and split in time.

    Each record is one step that carries a value of either core indicator or of
    none.  Replaces the feature table ``out``.
    """
    value = finite_or_null(parse_value_col("value_text"))
    steps = P.observations(spark, data_dir).select(
        "obs_id", *[F.when(F.col("indicator_code") == code, value).alias(name) for code, name in align.CORE_INDICATORS]
    )
    rows, n = long_series.long_series_features(steps, "obs_id", P.CORE)
    diffs = [features.diff_column(c) for c in P.CORE]
    split = long_series.with_split_and_fold(rows, n).select(
        "obs_id", "pos", *P.CORE, *features.lag_columns(P.CORE, 3), *diffs, "split", "fold"
    )
    return publish(split, out or fresh_path(spark, "tables", "long_series"))


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label (growth) and the array of the nine other value columns."""
    return features.feature_label_split(P.partner_features(spark, data_dir))


def check_min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readiness of every partner entity for the hold-out split and five folds."""
    ents = P.partner_raw(spark, data_dir).select(F.col("entity_code").alias("entity")).distinct()
    return splits.history_status(ents, P.partner_features(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 85% of each entity's feature rows train, the rest test."""
    return P.partner_splits(spark, data_dir).select("entity", "period", "pos", "split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds over each entity's training rows."""
    return splits.expanding_folds(P.partner_splits(spark, data_dir)).select("entity", "fold", "period", "role")


def naive_lag1_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast scored on every fold."""
    rows = P.naive_fold_rows(P.partner_splits(spark, data_dir))
    return metrics.fold_scores(rows).select("entity", "fold", "n_train", "n_test", "rmse", "score")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the persistence forecast's fold scores."""
    return metrics.cv_summary(naive_lag1_cv(spark, data_dir))


def naive_lag1_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast with the forest benchmark's folds, hold-out and metrics."""
    from panelwright.plans.backtest import naive_backtest

    return naive_backtest(P.partner_splits(spark, data_dir))


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk panels of all runs stacked with the partner rows."""
    return align.union_panels(P.bulk_panel(spark, data_dir), P.partner_raw(spark, data_dir))


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing years inside each partner series, before filling."""
    return quality.gap_runs(P.partner_panel(spark, data_dir))


def constant_run_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose first known values repeat for at least five rows."""
    return quality.constant_run_flags(P.partner_panel(spark, data_dir))


# ---------------------------------------------------------------- reports

def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean partner series in long form, one row per entity, indicator and year, for plotting."""
    return reports.report_series(P.partner_clean(spark, data_dir))


def report_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflation against growth per entity and year, the points of the scatter report."""
    return reports.report_pairs(P.partner_clean(spark, data_dir))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entities present in the clean partner panel, sorted, for the report's entity list."""
    return reports.distinct_entities(P.partner_clean(spark, data_dir))


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean partner panel ordered by entity and year, with its row number."""
    return reports.sort_panel(P.partner_clean(spark, data_dir))


def top_inflation_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five entities with the highest inflation in each year (a top-k report)."""
    return reports.top_inflation_per_period(P.partner_clean(spark, data_dir))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: how many entities carry each indicator in the clean partner panel."""
    return reports.period_coverage(P.partner_clean(spark, data_dir))


def period_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean partner panel cut into one frame per year, for the animated report."""
    return reports.period_frames(P.partner_clean(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text from the persistence backtest's hold-out metrics."""
    return reports.summary_lines(naive_lag1_backtest(spark, data_dir), P.partner_clean(spark, data_dir))


# ---------------------------------------------------------------- forecasts

def _latest_and_actuals(spark: SparkSession, data_dir: str):
    latest = forecasts.latest_forecast_per_target(read_table(spark, data_dir, "forecasts"))
    actuals = forecasts.actuals_long(P.partner_panel(spark, data_dir))
    return latest, actuals


def latest_forecast_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecaster's most recently issued usable forecast per entity, indicator and target year."""
    return forecasts.latest_forecast_per_target(read_table(spark, data_dir, "forecasts"))


def report_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest forecasts paired with the first-delivered actual value of their target year."""
    return forecasts.actual_vs_predicted(*_latest_and_actuals(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each forecaster's latest forecasts, per entity and indicator."""
    return forecasts.forecaster_rmse(report_actual_vs_predicted(spark, data_dir))


def r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination of each forecaster's latest forecasts, per entity and indicator."""
    return forecasts.forecaster_r2(report_actual_vs_predicted(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error statistics by years between issue and target, per forecaster and indicator."""
    actuals = forecasts.actuals_long(P.partner_panel(spark, data_dir))
    return forecasts.error_by_horizon(read_table(spark, data_dir, "forecasts"), actuals)


def report_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled RMSE per forecaster and indicator, ranked from most to least accurate."""
    return forecasts.pooled_rmse_ranked(report_actual_vs_predicted(spark, data_dir)).select(
        "forecaster", "indicator", "n", "rmse", "rank"
    )


def forecaster_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecaster's RMSE against the persistence forecast's on the same targets."""
    pairs = report_actual_vs_predicted(spark, data_dir)
    return forecasts.skill_vs_persistence(pairs, P.partner_panel(spark, data_dir))


# ---------------------------------------------------------------- vintages and quality

def panel_upsert_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every bulk run into the persistent current panel and return it.

    ``table`` is the panel's folder, which later calls merge into; without it a new panel is begun.
    """
    from panelwright.plans.merge import merge_runs_into_panel

    table = table or fresh_path(spark, "tables", "current_panel")
    return merge_runs_into_panel(spark, table, P.bulk_candidates(spark, data_dir), read_table(spark, data_dir, "fetch_runs"))


def refresh_features(spark: SparkSession, data_dir: str, out: str | None = None, run_ids: Sequence[int] | None = None) -> DataFrame:
    """Apply bulk runs to the current panel and its feature table, and return the latter.

    ``out`` keeps both tables between calls.  ``run_ids`` are the runs to apply;
    by default all that have landed.  Only entities whose values changed get new rows.
    """
    from panelwright.plans.refresh import apply_runs

    found = P.bulk_candidates(spark, data_dir)
    if run_ids is not None:
        found = found.where(F.col("run_id").isin(list(run_ids)))
    return apply_runs(found, read_table(spark, data_dir, "fetch_runs"), out or fresh_path(spark, "refresh"))


def current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current long panel computed in one pass (no persistent table)."""
    return vintage.panel_upsert_latest(P.bulk_candidates(spark, data_dir), read_table(spark, data_dir, "fetch_runs"))


AS_OF_DEFAULT = datetime(2025, 7, 1)


def panel_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_DEFAULT) -> DataFrame:
    """Current panel as it stood at ``as_of`` (landed and started by then, listed runs only)."""
    obs = P.observations(spark, data_dir).where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    runs = vintage.runs_started_by(read_table(spark, data_dir, "fetch_runs"), as_of)
    listed = records.candidate_records(obs).join(runs.select("run_id"), "run_id", "left_semi")
    return vintage.panel_upsert_latest(listed, runs)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each entity, indicator and year changed across the bulk runs that carried it."""
    return vintage.revision_history(P.per_run_first(spark, data_dir), read_table(spark, data_dir, "fetch_runs"))


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series of the current panel: first and last year, years present and missing inside the span."""
    return quality.coverage_matrix(current_panel(spark, data_dir))


def approx_cross_section_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th/50th/90th percentiles across entities per indicator and year."""
    cur = current_panel(spark, data_dir).where(F.col("value").isNotNull())
    q = cur.groupBy("indicator_code", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], 1000).alias("q"),
    )
    return q.select("indicator_code", "period", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_reporting_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct entities reporting a value, per indicator, over all bulk runs."""
    first = P.per_run_first(spark, data_dir)
    return first.groupBy("indicator_code").agg(
        F.approx_count_distinct(F.when(F.col("value").isNotNull(), F.col("entity")), 0.01).alias("n_entities")
    )


def bulk_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bulk run: records landed, accepted, quarantined by reason and landed late."""
    obs = P.observations(spark, data_dir)
    return quality.bulk_run_summary(read_table(spark, data_dir, "fetch_runs"), obs, parts=key_parts(obs))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity codes used by the tables but absent from the entity register, with where they occur."""
    sources = {
        "observations": quality.observation_codes(P.observations(spark, data_dir)),
        "wide_panel": P.partner_raw(spark, data_dir).select(F.col("entity_code").alias("code")),
        "forecasts": read_table(spark, data_dir, "forecasts").select(F.col("entity_code").alias("code")),
    }
    return quality.orphan_codes(sources, read_table(spark, data_dir, "geo_entities"))


def reconcile_partner_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner's values beside the downloaded current panel, each pair with a status."""
    names = F.create_map(*[F.lit(x) for pair in align.CORE_INDICATORS for x in pair])
    current = current_panel(spark, data_dir).where(F.col("indicator_code").isin([code for code, _ in align.CORE_INDICATORS]))
    return compare.reconcile(P.partner_panel(spark, data_dir), current.withColumn("indicator", names[F.col("indicator_code")]), P.CORE)


def inflation_growth_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How growth moves with inflation of the same year and of one to three years before."""
    return compare.lead_lag(P.partner_panel(spark, data_dir), "inflation", "gdp_growth")


# ---------------------------------------------------------------- forests

def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: one 300-tree forest per entity on its training rows (one row per tree)."""
    from panelwright.plans.backtest import fit_holdout_models

    return fit_holdout_models(P.partner_splits(spark, data_dir))


def model_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one forest per entity; returns the saved model table read back."""
    from panelwright.plans.backtest import fit_holdout_models, write_models

    return write_models(spark, fit_holdout_models(P.partner_splits(spark, data_dir)), fresh_path(spark, "tables", "models"))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of each entity's forest; written as the predictions table."""
    from panelwright.plans import backtest

    split_rows = P.partner_splits(spark, data_dir)
    models_df = backtest.write_models(spark, backtest.fit_holdout_models(split_rows), fresh_path(spark, "predict_holdout", "models"))
    path = fresh_path(spark, "tables", "predictions")
    backtest.predict_holdout(models_df, split_rows).write.parquet(path)
    return spark.read.parquet(path)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest per entity and fold, scored on the block after its training rows."""
    from panelwright.plans.backtest import cross_validate as cv

    return cv(P.partner_splits(spark, data_dir)).select("entity", "fold", "n_train", "n_test", "rmse", "score")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the nine features in each entity's hold-out forest."""
    from panelwright.operators.models import feature_importances as imp
    from panelwright.plans import backtest

    models_df = backtest.write_models(
        spark, backtest.fit_holdout_models(P.partner_splits(spark, data_dir)), fresh_path(spark, "importances", "models")
    )
    return imp(models_df, backtest.FEATURES)


def rank_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ordered by falling importance per entity."""
    from panelwright.operators.models import rank_importances as rank

    return rank(feature_importances(spark, data_dir)).select("entity", "feature", "importance", "rank")


def bench_command(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = P.START_PERIOD, end: int | None = None,
) -> DataFrame:
    """Forest benchmark per entity: CV over five expanding folds and a 15% hold-out.

    Writes the model table, the hold-out predictions and the metrics table
    under the shared folder; short entities are reported as 'too_short'.
    """
    from panelwright.plans.backtest import forest_bench

    return forest_bench(spark, P.partner_features(spark, data_dir, entities, start, end), fresh_path(spark, "bench"))


def forest_holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy table: R2 and RMSE of each entity's hold-out predictions."""
    return predict_holdout(spark, data_dir).groupBy("entity").agg(
        F.count("*").cast("int").alias("n_test"), metrics.rmse_agg().alias("rmse_test"), metrics.r2_agg().alias("r2_test")
    )


def backtest_leak_free(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None,
    start: int | None = P.START_PERIOD, end: int | None = None,
) -> DataFrame:
    """Forest benchmark on past values only, beside the persistence forecast.

    ``bench_command`` also feeds the forest values of the predicted year; the
    scores here measure forecasting skill.
    """
    from panelwright.plans.backtest import past_only_bench

    return past_only_bench(spark, P.partner_past(spark, data_dir, entities, start, end), fresh_path(spark, "bench_past"))


def pooled_forest_backtest(spark: SparkSession, data_dir: str, test_from: int = 2020, out: str | None = None) -> DataFrame:
    """One forest trained on all entities' years before ``test_from``, scored per entity on the later ones.

    The new folder ``out`` receives the saved model and the predictions.
    """
    from panelwright.plans.pooled import pooled_backtest

    return pooled_backtest(P.partner_past(spark, data_dir), out or fresh_path(spark, "pooled"), test_from)


def forecast_next_period(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None, start: int | None = P.START_PERIOD
) -> DataFrame:
    """Each entity's growth in the first year without data; written as the forecast table."""
    from panelwright.plans.backtest import next_forecasts

    base = fresh_path(spark, "forecast")
    P.partner_past(spark, data_dir, entities, start).write.parquet(f"{base}/rows")
    next_forecasts(spark.read.parquet(f"{base}/rows")).write.parquet(f"{base}/forecasts")
    return spark.read.parquet(f"{base}/forecasts")


def forest_vs_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's hold-out errors beside each published forecaster's, over the entities and years of both."""
    from panelwright.plans import backtest, comparisons

    out = fresh_path(spark, "forecasters")
    scores = backtest.past_only_bench(spark, P.partner_past(spark, data_dir), out)
    return comparisons.against_forecasters(spark.read.parquet(f"{out}/predictions"), scores, read_table(spark, data_dir, "forecasts"))


def inflation_forecast_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether past inflation improves the growth forecast, per entity and over all; written as a table."""
    from panelwright.plans.comparisons import gain_from_inflation

    out = fresh_path(spark, "inflation_gain")
    return publish(gain_from_inflation(P.partner_past(spark, data_dir), out), f"{out}/gain")


def forecast_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth forecasts from the downloaded data as it stood after every bulk run; written as a table."""
    from panelwright.plans.comparisons import forecasts_by_vintage

    out = fresh_path(spark, "vintages")
    return publish(forecasts_by_vintage(P.per_run_first(spark, data_dir), read_table(spark, data_dir, "fetch_runs"), out), f"{out}/forecasts")


def save_benchmark(
    spark: SparkSession, data_dir: str, out: str, entities: Sequence[str] | None = None,
    start: int | None = P.START_PERIOD, end: int | None = None,
) -> None:
    """Write what a report needs into the new folder ``out``.

    That is the partner panel's ``clean_panel`` and ``features`` as CSV, and the forest benchmark in ``bench``.
    """
    from panelwright.plans.backtest import forest_bench

    clean = P.partner_clean(spark, data_dir, entities, start, end)
    csv_files.write_csv(clean, f"{out}/clean_panel")
    feats = features.make_features(csv_files.read_csv(spark, f"{out}/clean_panel", clean.schema), P.CORE, 3)
    csv_files.write_csv(feats, f"{out}/features")
    forest_bench(spark, csv_files.read_csv(spark, f"{out}/features", feats.schema), f"{out}/bench")


def report_command(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """The entity list and one accuracy line per entity, from saved results.

    ``saved`` is a folder that :func:`save_benchmark` filled; the report fails
    when one of its tables is missing.  Without it the benchmark runs first.
    """
    from panelwright.plans.report import render_report

    if saved is None:
        saved = fresh_path(spark, "report")
        save_benchmark(spark, data_dir, saved)
    return render_report(spark, f"{saved}/clean_panel", f"{saved}/features", f"{saved}/bench/metrics")


def dashboard_command(spark: SparkSession, data_dir: str, saved: str | None = None, out: str | None = None) -> DataFrame:
    """Every entity's dashboard page from saved results; replaces the table ``out``.

    ``saved`` is a folder that :func:`save_benchmark` filled; the job fails when
    one of its tables is missing.  Without it the benchmark runs first.
    """
    from panelwright.plans.dashboard import saved_pages

    if saved is None:
        saved = fresh_path(spark, "dashboard")
        save_benchmark(spark, data_dir, saved)
    return publish(saved_pages(spark, saved), out or fresh_path(spark, "tables", "pages"))


def regional_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflation and growth of every regional aggregate's members, by year."""
    store = lambda rows: publish(rows, fresh_path(spark, "regions"))
    members = regions.memberships(read_table(spark, data_dir, "geo_entities"), store)
    return regions.regional_overview(P.partner_clean(spark, data_dir), members)


# ---------------------------------------------------------------- streams

def _landing_path(spark: SparkSession, data_dir: str) -> str:
    """The observations landing path; a single file is addressed through a glob."""
    path = f"{data_dir.rstrip('/')}/observations.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(hpath).isDirectory() else f"{data_dir.rstrip('/')}/observations[.]parquet"


def _run_stream(spark: SparkSession, data_dir: str, name: str, build, key: list[str], out: str | None, mode: str = "update") -> DataFrame:
    """Run a stream over all that has landed; ``out`` keeps its table and checkpoint for the next call."""
    from panelwright.streaming import observations as so

    base = out or fresh_path(spark, "streams", name)
    landing = _landing_path(spark, data_dir)
    built = build(so.read_landing(spark, landing))
    q = so.run_to_table(built, f"{base}/checkpoint", f"{base}/table", key, mode, partitions=so.state_partitions(spark, landing))
    q.awaitTermination()
    return so.read_keyed(spark, f"{base}/table", key, built.schema)


def stream_landing_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows and late rows per run and fetch hour, maintained while records land."""
    from panelwright.streaming.observations import landing_counts

    return _run_stream(spark, data_dir, "landing_counts", landing_counts, ["run_id", "hour"], out).select(
        "run_id", "hour", "n_rows", "n_late"
    )


def stream_first_arrival_dedup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """First arrival per run, entity, indicator and year, maintained while records land."""
    from panelwright.streaming.observations import first_arrival

    return _run_stream(spark, data_dir, "first_arrival", first_arrival, records.DEDUP_KEY, out).select(
        "run_id", "entity", "indicator_code", "period", "value", "obs_id"
    )


def stream_current_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current long panel, maintained while records land (late landings applied)."""
    from panelwright.streaming.observations import current_panel_updates

    runs = read_table(spark, data_dir, "fetch_runs")
    return _run_stream(
        spark, data_dir, "current_panel", lambda s: current_panel_updates(s, runs), vintage.PANEL_KEY, out
    ).select("entity", "indicator_code", "period", "value", "run_id")


def stream_hourly_counts_with_watermark(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows per fetch hour; each hour closes one day after it (watermark), later rows dropped."""
    from panelwright.streaming.observations import hourly_counts_with_watermark

    return _run_stream(spark, data_dir, "hourly_watermark", hourly_counts_with_watermark, ["hour_start"], out, "append")


def stream_late_revisions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per run: late records, and how many of them added to or revised the current panel when they landed."""
    from panelwright.streaming.observations import read_landing
    from panelwright.streaming.revisions import count_late_revisions

    stream = read_landing(spark, _landing_path(spark, data_dir))
    return count_late_revisions(stream, read_table(spark, data_dir, "fetch_runs"), out or fresh_path(spark, "streams", "late_revisions"))
