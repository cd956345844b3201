"""Entity-code normalisation.

Codes are typed by people: mixed case, padded, repeated.  Keys are the trimmed
code in upper case; requests to the paged source use the trimmed code in lower
case.  Empty text after trimming is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.parsing import strip_ws


def key_code(col: Column | str) -> Column:
    """Trimmed, upper-cased code (Unicode-aware); null stays null."""
    return F.upper(strip_ws(col))


def request_code_of(col: Column | str) -> Column:
    """Trimmed, lower-cased code as sent to the paged source."""
    return F.lower(strip_ws(col))


def nonempty_key_code(col: Column | str) -> Column:
    """:func:`key_code`, with empty text turned into null."""
    k = key_code(col)
    return F.when(k != F.lit(""), k)
