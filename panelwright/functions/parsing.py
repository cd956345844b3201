"""Text-to-number parsing of landed records.

Periods must be plain integer text: an optional sign and ASCII digits, with
surrounding white space allowed.  '2019.0', '2019Q1' and 'MRV' are not periods.

Values are decimal numbers with optional sign, point and exponent, or a signed
'inf'/'infinity' in any case.  Everything else -- NaN in any spelling, 'n/a',
empty text -- becomes null, so a value is never NaN downstream.

Spark's own string-to-double cast is more lenient (it accepts '1.5d' and hex
floats), so the accepted grammar is checked with a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Signed infinity, compared in lower case.
INFINITY_TEXT = r"^[+-]?(inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_period_text(c: Column | str) -> Column:
    return strip_ws(c).rlike(INTEGER_TEXT)


def parse_period(c: Column | str) -> Column:
    """Integer period, or null when the text is not an integer that fits 32 bits."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def is_number_text(c: Column | str) -> Column:
    """True when the (trimmed) text is a decimal number or a signed infinity."""
    t = strip_ws(c)
    return t.rlike(NUMBER_TEXT) | F.lower(t).rlike(INFINITY_TEXT)


def parse_value(c: Column | str) -> Column:
    """Double value of number text; null for anything that is not a number."""
    t = strip_ws(c)
    low = F.lower(t)
    return (
        F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
        .when(low.rlike(INFINITY_TEXT) & low.startswith("-"), F.lit(float("-inf")))
        .when(low.rlike(INFINITY_TEXT), F.lit(float("inf")))
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that gap filling and completeness treat it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities as null (NaN compares above infinity in Spark)."""
    return F.when(F.abs(_col(c)) < F.lit(float("inf")), _col(c))
