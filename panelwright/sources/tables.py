"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (rather than trusting each file's footer) keeps
column types stable across deliveries and lets Catalyst prune columns and push
filters into the Parquet scan.  Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "indicator_catalog": T.StructType([
        T.StructField("indicator_code", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("first_period", T.IntegerType()),
    ]),
    "geo_entities": T.StructType([
        T.StructField("entity_code", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("income_group", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("is_aggregate", T.BooleanType()),
        T.StructField("parent_code", T.StringType()),
    ]),
    "fetch_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("started_at", _TS),
        T.StructField("finished_at", _TS),
        T.StructField("requested_codes", T.ArrayType(T.StringType())),
        T.StructField("indicator_codes", T.ArrayType(T.StringType())),
        T.StructField("start_period", T.IntegerType()),
        T.StructField("end_period", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
    ]),
    "response_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    "observations": T.StructType([
        T.StructField("obs_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("record_code", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("footnote", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("loaded_at", _TS),
    ]),
    "wide_panel": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("entity_code", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("inflation", T.DoubleType()),
        T.StructField("gdp_growth", T.DoubleType()),
        T.StructField("delivered_at", _TS),
    ]),
    "forecasts": T.StructType([
        T.StructField("forecast_id", T.LongType()),
        T.StructField("forecaster", T.StringType()),
        T.StructField("entity_code", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("target_period", T.IntegerType()),
        T.StructField("issued_at", _TS),
        T.StructField("value", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def key_parts(table: DataFrame) -> int:
    """Partitions for shuffling an input table by key.

    Spark reads a table in parts of bounded size.  With several partitions for each
    of them, a task holds a bounded number of keys however large the table is.
    """
    return 8 * table.rdd.getNumPartitions()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
