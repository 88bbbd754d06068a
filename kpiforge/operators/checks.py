"""One-pass column checks that return a verdict table instead of raising in a browser.

Every check is a single aggregation, so it streams over any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.numbers import blank_text, extract_number, is_numeric_text
from kpiforge.operators.filters import col, require_columns


def _stack(wide: DataFrame, rows: Sequence[tuple[str, Sequence[str]]], names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per entry of ``rows``: (label, values...)."""
    parts = []
    for label, fields in rows:
        parts.append("'" + label.replace("'", "\\'") + "'")
        parts.extend(f"`{f}`" for f in fields)
    return wide.selectExpr(f"stack({len(rows)}, {', '.join(parts)}) as ({', '.join(names)})")


def finite_number(df: DataFrame, column: str):
    """True when a value is a finite number: a non-NaN number, or text that is a plain number."""
    dtype = df.schema[column].dataType
    c = col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    if isinstance(dtype, T.NumericType):
        return c.isNotNull()
    return F.coalesce(is_numeric_text(c), F.lit(False))


def numeric_profile(df: DataFrame, columns: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Per column: non-blank count, finite-number count, and whether the column reads as numeric."""
    require_columns(df, list(columns))
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(~blank_text(col(c))).alias(f"b{i}"))
        aggs.append(F.count_if(finite_number(df, c)).alias(f"n{i}"))
    wide = df.agg(*aggs)
    out = _stack(wide, [(c, [f"b{i}", f"n{i}"]) for i, c in enumerate(columns)],
                 ["column_name", "n_nonblank", "n_numeric"])
    return out.select(
        "column_name",
        F.col("n_nonblank").cast("long").alias("n_nonblank"),
        F.col("n_numeric").cast("long").alias("n_numeric"),
        ((F.col("n_nonblank") > 0) & (F.col("n_numeric") >= F.lit(threshold) * F.col("n_nonblank"))).alias("numeric"),
        (F.col("n_numeric") >= 1).alias("any_numeric"),
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: 'double' when every non-null value is a plain number, using all rows."""
    require_columns(df, list(columns))
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(col(c)).alias(f"v{i}"))
        aggs.append(F.count_if(F.coalesce(is_numeric_text(col(c)), F.lit(False))).alias(f"n{i}"))
    wide = df.agg(*aggs)
    out = _stack(wide, [(c, [f"v{i}", f"n{i}"]) for i, c in enumerate(columns)],
                 ["column_name", "n_values", "n_numeric"])
    return out.select(
        "column_name",
        F.when((F.col("n_values") > 0) & (F.col("n_values") == F.col("n_numeric")), F.lit("double"))
        .otherwise(F.lit("string")).alias("type"),
        F.col("n_values").cast("long").alias("n_values"),
        F.col("n_numeric").cast("long").alias("n_numeric"),
    )


def check_class_labels(df: DataFrame, target: str, threshold: int = 2) -> DataFrame:
    """Per class value (null included): its count and whether it is a usable class label.

    A value is usable when it is not null, not blank, not a number and occurs more
    than ``threshold`` times; ``valid_target`` says whether every value is usable.
    """
    require_columns(df, [target])
    counts = df.groupBy(col(target).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    label = F.col("label")
    ok = (
        label.isNotNull()
        & ~blank_text(label)
        & ~F.coalesce(is_numeric_text(label), F.lit(False))
        & (F.col("n") > threshold)
    )
    checked = counts.withColumn("class_ok", F.coalesce(ok, F.lit(False)))
    all_ok = checked.agg(F.coalesce(F.bool_and("class_ok"), F.lit(True)))
    return checked.withColumn("valid_target", all_ok.scalar())


def require_valid_labels(df: DataFrame, target: str, threshold: int = 2) -> DataFrame:
    """Pass ``df`` through, failing the job when ``target`` is not a usable class label."""
    verdict = check_class_labels(df, target, threshold)
    all_ok = verdict.agg(F.coalesce(F.bool_and("class_ok"), F.lit(True)))
    guard = F.when(all_ok.scalar(), F.lit(True)).otherwise(
        F.raise_error(F.lit(f"column {target} is not a usable class label")).cast("boolean")
    )
    return df.where(guard)


def check_plottable(df: DataFrame, table: str, x: str, y: str) -> DataFrame:
    """Per table: blanks in x and y, rows whose y holds a number, and whether it can be charted."""
    require_columns(df, [table, x, y])
    out = df.groupBy(col(table)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(blank_text(col(x))).cast("long").alias("n_blank_x"),
        F.count_if(blank_text(col(y))).cast("long").alias("n_blank_y"),
        F.count_if(extract_number(col(y)).isNotNull()).cast("long").alias("n_numeric_y"),
    )
    return out.withColumn(
        "plottable",
        (F.col("n_blank_x") == 0) & (F.col("n_blank_y") == 0) & (F.col("n_numeric_y") >= 1),
    )
