"""Text parsing of landed records: periods, values and entity codes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelwright.functions.codes import key_code, nonempty_key_code, request_code_of
from panelwright.functions.parsing import is_number_text, parse_period, parse_value

# Texts made up for the test, including deliberately malformed ones.
PERIOD_CASES = [
    ("2019", 2019), (" 2019\t", 2019), ("+1995", 1995), ("-5", -5), ("2019.0", None),
    ("2019Q1", None), ("MRV", None), ("", None), (None, None), ("99999999999", None), ("２０１９", None),
]

VALUE_CASES = [
    ("1.5", 1.5), (" -2 ", -2.0), (".5", 0.5), ("3.", 3.0), ("1e3", 1000.0), ("-1.5E-2", -0.015),
    ("inf", math.inf), ("-Infinity", -math.inf), ("+INF", math.inf), ("NaN", None), ("nan", None),
    ("n/a", None), ("", None), ("1.5d", None), ("0x1p3", None), ("1,5", None), (None, None),
]


def test_parse_period(spark):
    df = spark.createDataFrame([(t,) for t, _ in PERIOD_CASES], "t string")
    got = [r[0] for r in df.select(parse_period("t")).collect()]
    assert got == [p for _, p in PERIOD_CASES]


def test_parse_value(spark):
    df = spark.createDataFrame([(t,) for t, _ in VALUE_CASES], "t string")
    got = [r[0] for r in df.select(parse_value("t")).collect()]
    assert got == [v for _, v in VALUE_CASES]


def test_value_never_nan(spark):
    df = spark.createDataFrame([(t,) for t, _ in VALUE_CASES], "t string")
    assert df.select(parse_value("t").alias("v")).where(F.isnan("v")).count() == 0


def test_number_text_agrees_with_parse(spark):
    df = spark.createDataFrame([(t,) for t, _ in VALUE_CASES if t is not None], "t string")
    for ok, v in df.select(is_number_text("t"), parse_value("t")).collect():
        assert ok == (v is not None)


def test_entity_codes(spark):
    df = spark.createDataFrame([(" usa ",), ("Deu",), ("\tfra\n",), ("   ",), (None,), ("ßaa",)], "c string")
    rows = df.select(key_code("c"), request_code_of("c"), nonempty_key_code("c")).collect()
    assert [r[0] for r in rows] == ["USA", "DEU", "FRA", "", None, "SSAA"]
    assert [r[1] for r in rows] == ["usa", "deu", "fra", "", None, "ßaa"]
    assert [r[2] for r in rows] == ["USA", "DEU", "FRA", None, None, "SSAA"]
