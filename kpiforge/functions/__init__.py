"""Scalar Column expressions; all run JVM-side inside whole-stage code generation."""

from kpiforge.functions.numbers import (
    blank_text,
    clean_cell,
    extract_number,
    is_numeric_text,
    strict_number,
    to_number,
    trim_ws,
    without_nan,
)
from kpiforge.functions.time import days_since_epoch, format_time, parse_time, report_timestamp

__all__ = [
    "blank_text",
    "clean_cell",
    "days_since_epoch",
    "extract_number",
    "format_time",
    "is_numeric_text",
    "parse_time",
    "strict_number",
    "to_number",
    "trim_ws",
    "without_nan",
]
