"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from panelwright.functions.codes import key_code, request_code_of
from panelwright.functions.parsing import (
    INTEGER_TEXT,
    NUMBER_TEXT,
    nan_to_null,
    parse_period,
    parse_value,
    strip_ws,
)

__all__ = [
    "INTEGER_TEXT",
    "NUMBER_TEXT",
    "key_code",
    "nan_to_null",
    "parse_period",
    "parse_value",
    "request_code_of",
    "strip_ws",
]
