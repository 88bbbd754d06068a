"""SQL fragments shared by the statements that state each job's result (DuckDB dialect)."""

from __future__ import annotations


def extract_number_sql(c: str) -> str:
    """First number in dirty text, as the Column function ``extract_number`` computes it."""
    return (
        "TRY_CAST(NULLIF(replace(CASE WHEN contains(" + c + ", ',') "
        "THEN regexp_extract(" + c + ", '[-+]?\\d{1,3}(?:,\\d{3})*(?:\\.\\d*)?', 0) "
        "ELSE regexp_extract(" + c + ", '[-+]?\\d+(?:\\.\\d*)?|[-+]?\\.\\d+', 0) END, ',', ''), '') AS DOUBLE)"
    )


def trim_ws_sql(c: str) -> str:
    return "regexp_replace(" + c + ", '^\\s+|\\s+$', '', 'g')"


def numeric_text_sql(c: str) -> str:
    return "regexp_matches(" + trim_ws_sql(c) + ", '^[+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?$')"


def to_number_sql(c: str) -> str:
    return "CASE WHEN " + numeric_text_sql(c) + " THEN TRY_CAST(" + trim_ws_sql(c) + " AS DOUBLE) END"


def blank_sql(c: str) -> str:
    return "(" + c + " IS NULL OR " + trim_ws_sql("CAST(" + c + " AS VARCHAR)") + " = '')"


def no_nan_sql(c: str) -> str:
    return "CASE WHEN isnan(" + c + ") THEN NULL ELSE " + c + " END"
