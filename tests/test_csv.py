"""Headered CSV: exact round trip, header checks and missing inputs."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import types as T

from panelwright.sources.csv_files import MissingInputError, read_csv, write_csv

SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("inflation", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

# Rows made up for the test, with awkward text and numbers.
ROWS = [
    ("USA", 2001, 0.1 + 0.2, "plain"),
    ("CÔTE", 2002, -1e-300, 'comma, "quoted"'),
    ("DEU", 2003, float("inf"), "line\nbreak"),
    ("FRA", None, None, None),
    ("ITA", 2005, float("nan"), ""),
    ("ESP", 2006, 1.7976931348623157e308, "x"),
]


def test_round_trip_is_exact(spark, scratch):
    path = os.path.join(scratch, "csv_round_trip")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, path)
    # One note holds a line break, so records may span lines.
    back = {r.entity: r for r in read_csv(spark, path, SCHEMA, multi_line=True).collect()}
    assert len(back) == len(ROWS)
    for e, p, v, note in ROWS:
        r = back[e]
        assert r.period == p
        if v is None or math.isnan(v):
            assert r.inflation is None
        else:
            assert r.inflation == v
        assert r.note == (note or None)


def test_line_break_needs_multi_line_mode(spark, scratch):
    path = os.path.join(scratch, "csv_line_break")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), path)
    with pytest.raises(Exception):
        read_csv(spark, path, SCHEMA).collect()


def test_write_refuses_existing_folder_unless_replacing(spark, scratch):
    path = os.path.join(scratch, "csv_replace")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df.limit(2), path, replace=True)
    assert read_csv(spark, path, SCHEMA).count() == 2


def test_missing_path_raises(spark, scratch):
    with pytest.raises(MissingInputError):
        read_csv(spark, os.path.join(scratch, "no_such_folder"), SCHEMA)


def test_header_mismatch_raises(spark, scratch):
    path = os.path.join(scratch, "csv_bad_header")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("entity,year,inflation,note\nUSA,2001,1.0,x\n")
    with pytest.raises(Exception):
        read_csv(spark, path, SCHEMA).collect()


def test_columns_matched_by_header_name(spark, scratch):
    path = os.path.join(scratch, "csv_reordered")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("note,inflation,period,entity\nx,1.5,2001,USA\n")
    assert [tuple(r) for r in read_csv(spark, path, SCHEMA).collect()] == [("USA", 2001, 1.5, "x")]
