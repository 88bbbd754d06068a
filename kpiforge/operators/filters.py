"""Projections and row filters over any table, plus number recovery and deduplication.

One predicate per call; chaining calls gives AND.  Every filter is a Catalyst
predicate, so comparisons on stored columns reach the Parquet scan.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.numbers import extract_number

RANGE_OPERATORS = (">", "<", ">=", "<=")
EQUALITY_OPERATORS = ("==", "!=")


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Names must match exactly, case and spaces included."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; table has {df.columns}")


def col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project onto ``columns`` in the order given."""
    require_columns(df, columns)
    return df.select(*[col(c) for c in columns])


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _not_nan(c: Column, dtype: T.DataType) -> Column:
    return ~F.isnan(c) if _is_float(dtype) else F.lit(True)


# Predicates may be null for null values: a filter drops those rows and count_if skips them,
# and leaving them unwrapped lets Spark push the comparison into the Parquet scan.


def _compare(c: Column, op: str, value: Column) -> Column:
    if op == ">":
        return c > value
    if op == "<":
        return c < value
    if op == ">=":
        return c >= value
    if op == "<=":
        return c <= value
    raise ValueError(f"unknown operator {op!r}")


def equality_predicate(df: DataFrame, column: str, op: str, value) -> Column:
    require_columns(df, [column])
    c = col(column)
    if op == "==":
        return c == F.lit(value)
    if op == "!=":
        return ~c.eqNullSafe(F.lit(value))
    raise ValueError(f"unknown operator {op!r}")


def filter_equality(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """``==`` keeps exact matches (null never matches); ``!=`` keeps every other row, nulls included."""
    return df.filter(equality_predicate(df, column, op, value))


def range_predicate(df: DataFrame, column: str, op: str, value) -> Column:
    require_columns(df, [column])
    if op not in RANGE_OPERATORS:
        raise ValueError(f"unknown operator {op!r}")
    dtype = df.schema[column].dataType
    c = col(column)
    return _compare(c, op, F.lit(value)) & _not_nan(c, dtype)


def filter_range(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Numeric columns compare as numbers, text by code point order; null and NaN never pass."""
    return df.filter(range_predicate(df, column, op, value))


def contains_predicate(df: DataFrame, column: str, pattern: str, case_sensitive: bool = False) -> Column:
    require_columns(df, [column])
    flags = "" if case_sensitive else "(?iu)"
    text = F.coalesce(col(column).cast("string"), F.lit(""))
    return text.rlike(flags + pattern)


def filter_contains(df: DataFrame, column: str, pattern: str, case_sensitive: bool = False) -> DataFrame:
    """Keep rows whose value as text (null as '') has a match of the regular expression."""
    return df.filter(contains_predicate(df, column, pattern, case_sensitive))


def filter_not_contains(df: DataFrame, column: str, pattern: str, case_sensitive: bool = False) -> DataFrame:
    """Exact complement of :func:`filter_contains`."""
    return df.filter(~contains_predicate(df, column, pattern, case_sensitive))


def typed_literal(text: str):
    """Read a literal typed by a user: decimal if it has a point, else whole, else a timestamp, else text."""
    if "." in text:
        try:
            return float(text)
        except ValueError:
            pass
    else:
        try:
            return int(text)
        except ValueError:
            pass
    try:
        return datetime.datetime.fromisoformat(text.strip())
    except ValueError:
        return text


def _literal_kind(value) -> str:
    if isinstance(value, bool):
        return "text"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, datetime.datetime):
        return "time"
    return "text"


def _column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    if isinstance(dtype, T.StringType):
        return "text"
    return "other"


def typed_literal_predicate(df: DataFrame, column: str, op: str, text: str) -> Column:
    """Predicate for a literal given as text, converted to a typed literal unless the column is text.

    A literal whose kind does not fit the column matches nothing with ``==`` or a
    range and everything with ``!=``, without an error.
    """
    require_columns(df, [column])
    dtype = df.schema[column].dataType
    value = text if _column_kind(dtype) == "text" else typed_literal(text)
    if op not in EQUALITY_OPERATORS + RANGE_OPERATORS:
        raise ValueError(f"unknown operator {op!r}")
    if _literal_kind(value) != _column_kind(dtype):
        return F.lit(op == "!=")
    c = col(column)
    if isinstance(value, datetime.datetime):
        lit = F.lit(value.isoformat(sep=" ")).cast(dtype)
    else:
        lit = F.lit(value)
    if op == "==":
        return (c == lit) & _not_nan(c, dtype)
    if op == "!=":
        return ~c.eqNullSafe(lit)
    return _compare(c, op, lit) & _not_nan(c, dtype)


def filter_typed_literal(df: DataFrame, column: str, op: str, text: str) -> DataFrame:
    return df.filter(typed_literal_predicate(df, column, op, text))


def predicate_label(column: str, op: str, text: str) -> str:
    """How a typed-literal predicate is shown, e.g. ``cases == '3'``."""
    return f"{column} {op} '{text}'"


def count_kept(df: DataFrame, predicates: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows kept by each (column, operator, literal text) predicate, all counted in one scan."""
    aggs = [
        F.count_if(typed_literal_predicate(df, column, op, text)).alias(f"n{i}")
        for i, (column, op, text) in enumerate(predicates)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"{_sql_string(predicate_label(*p))}, n{i}" for i, p in enumerate(predicates))
    return wide.selectExpr(f"stack({len(predicates)}, {pairs}) as (predicate, n_kept)")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recover_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each chosen column by the first number found in its text."""
    require_columns(df, columns)
    return df.withColumns({c: extract_number(col(c)) for c in columns})


def drop_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first whole row under ``order`` for each key combination; nulls equal nulls.

    A grouped ``min_by`` combines partially before the shuffle, so a key holding
    most rows still reaches the reducer as one row per map task.
    """
    require_columns(df, [*keys, *order])
    everything = F.struct(*[col(c) for c in df.columns])
    ordering = F.struct(*[col(c) for c in order])
    first = df.groupBy(*[col(k) for k in keys]).agg(F.min_by(everything, ordering).alias("_first"))
    return first.select(*[F.col("_first")[c].alias(c) for c in df.columns])
