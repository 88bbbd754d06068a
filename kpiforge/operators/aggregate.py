"""Grouped aggregates, descriptive statistics and merges of aggregate results.

Each request becomes a single ``groupBy().agg()`` so Spark runs one partial
aggregation on the map side and one final aggregation after the shuffle; a key
holding most of the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.numbers import without_nan
from kpiforge.operators.filters import col, require_columns
from kpiforge.operators.ordering import rows_before

# Operation names accepted by group_by (any case) and the suffix of their output column.
OPERATION_SUFFIX = {
    "count": "_count",
    "count_distinct": "_distinct",
    "sum": "_sum",
    "mean": "_mean",
    "min": "_min",
    "max": "_max",
}
NUMERIC_OPERATIONS = ("sum", "mean", "min", "max")

# Statistics of describe, in output order.
DESCRIBE_STATS = ["max", "min", "mean", "std", "variance", "median", "q1", "q3", "iqr"]


def _numeric_value(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.NumericType):
        raise ValueError(f"column {column!r} is not numeric ({dtype.simpleString()})")
    c = col(column)
    return without_nan(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c


def aggregate_expression(df: DataFrame, column: str, operation: str) -> Column:
    """One aggregate of the closed operation list, named ``column`` plus its suffix."""
    op = operation.lower()
    if op not in OPERATION_SUFFIX:
        raise ValueError(f"unknown operation {operation!r}")
    require_columns(df, [column])
    name = column + OPERATION_SUFFIX[op]
    if op == "count":
        return F.count(F.lit(1)).alias(name)
    if op == "count_distinct":
        return F.count_distinct(col(column)).alias(name)
    value = _numeric_value(df, column)
    if op == "sum":
        zero = F.lit(0).cast(df.schema[column].dataType) if not isinstance(
            df.schema[column].dataType, (T.DoubleType, T.FloatType)
        ) else F.lit(0.0)
        return F.coalesce(F.sum(value), zero).alias(name)
    if op == "mean":
        return F.avg(value).alias(name)
    if op == "min":
        return F.min(value).alias(name)
    return F.max(value).alias(name)


def group_by(
    df: DataFrame,
    keys: Sequence[str],
    operations: Sequence[tuple[str, str]],
) -> DataFrame:
    """Group by ``keys`` (nulls form groups) and compute ``(column, operation)`` pairs in order.

    ``count_categories`` adds one zero-filled count column per category value;
    names that clash with other output columns get a ``{column}_`` prefix.
    """
    if not keys:
        raise ValueError("at least one group key is required")
    require_columns(df, list(keys))
    aggs: list[Column] = []
    taken = set(keys)
    for column, operation in operations:
        if operation.lower() == "count_categories":
            for expr, name in _category_counts(df, column, taken):
                aggs.append(expr.alias(name))
                taken.add(name)
            continue
        expr = aggregate_expression(df, column, operation)
        aggs.append(expr)
        taken.add(column + OPERATION_SUFFIX[operation.lower()])
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def _category_counts(df: DataFrame, column: str, taken: set[str]) -> list[tuple[Column, str]]:
    """One count per value; the values name output columns, so the driver has to know them."""
    require_columns(df, [column])
    values = [
        r[0]
        for r in df.select(col(column).cast("string")).where(col(column).isNotNull())
        .distinct().collect()
    ]
    out = []
    for v in sorted(values):
        name = v if v not in taken else f"{column}_{v}"
        out.append((F.count_if(col(column).cast("string") == F.lit(v)), name))
    return out


def merge_aggregates(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two aggregate results on their keys; null keys match each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "full_outer")
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(
        *[F.coalesce(left[k], right[k]).alias(k) for k in keys],
        *[left[c] if c in left.columns else right[c] for c in others],
    )


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One (name, value) row per cell of the chosen columns, NaN read as missing."""
    require_columns(df, list(columns))
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("name"), without_nan(col(c)).alias("value"))
            for c in columns
        ]
    )
    return df.select(F.inline(cells))


def exact_quantiles(values: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per ``name`` of a (name, value) table, interpolating linearly.

    Repeated values collapse to (value, count) first; a range-partitioned running
    count then gives each distinct value its rank span, and only the few values
    whose span holds a wanted rank are picked.  No group is gathered in one task.
    """
    present = values.where(F.col("value").isNotNull())
    counts = present.groupBy("name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = rows_before(counts, ["name", "value"], name="before", weight="cnt")
    spans = ranked.groupBy("name").agg(
        F.min("before").alias("start"), F.sum("cnt").alias("n")
    )
    wanted = spans.select(
        "name",
        "start",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(float(p)).alias("p"),
                        (F.lit(float(p)) * (F.col("n") - 1)).alias("pos"),
                    )
                    for p in probs
                ]
            )
        ),
    )
    wanted = wanted.select(
        "name",
        "start",
        "p",
        (F.col("pos") - F.floor("pos")).alias("frac"),
        F.inline(
            F.array(
                F.struct(F.lit("lo").alias("side"), F.floor("pos").cast("long").alias("r")),
                F.struct(F.lit("hi").alias("side"), F.ceil("pos").cast("long").alias("r")),
            )
        ),
    )
    # One row per column, quantile and side: bounded by the request, so it is broadcast.
    picked = ranked.alias("v").join(
        F.broadcast(wanted.alias("w")),
        (F.col("v.name") == F.col("w.name"))
        & (F.col("v.before") - F.col("w.start") <= F.col("w.r"))
        & (F.col("w.r") < F.col("v.before") - F.col("w.start") + F.col("v.cnt")),
    ).select(F.col("w.name").alias("name"), "w.p", "w.frac", "w.side", "v.value")
    sides = picked.groupBy("name", "p").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("hi"),
        F.max("frac").alias("frac"),
    )
    return sides.select(
        "name", "p", (F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))).alias("q")
    )


def approx_quantiles(values: DataFrame, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles per ``name`` from a mergeable sketch; rank error at most n / accuracy."""
    present = values.where(F.col("value").isNotNull())
    sketch = present.groupBy("name").agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("qs")
    )
    return sketch.select(
        "name",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("qs").alias("q"))
        ),
    )


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Nine statistics per column (NaN and null are missing), one row per statistic.

    Rows in order: max, min, mean, sample std, sample variance, median, Q1, Q3 and
    IQR.  Quantiles interpolate linearly between order statistics; ``exact=False``
    takes them from a sketch for very large columns.
    """
    columns = list(columns)
    values = _long_values(df, columns)
    moments = values.groupBy("name").agg(
        F.max("value").alias("max"),
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.var_samp("value").alias("variance"),
    )
    probs = [0.5, 0.25, 0.75]
    qs = exact_quantiles(values, probs) if exact else approx_quantiles(values, probs)
    quartiles = qs.groupBy("name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in zip(probs, ["median", "q1", "q3"])]
    )
    per_column = moments.join(quartiles, "name", "left").withColumn("iqr", F.col("q3") - F.col("q1"))
    cells = per_column.select(
        "name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("ord"), F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                    for i, s in enumerate(DESCRIBE_STATS)
                ]
            )
        ),
    )
    wide = cells.groupBy("ord", "stat").pivot("name", columns).agg(F.max("value"))
    layout = df.sparkSession.createDataFrame(
        [(i + 1, s) for i, s in enumerate(DESCRIBE_STATS)], "ord int, stat string"
    )
    return layout.join(F.broadcast(wide), ["ord", "stat"], "left").select(
        "ord", "stat", *[F.col(f"`{c}`").cast("double").alias(c) for c in columns]
    )


def mean_by_x(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Collapse repeated x of each series to the mean of non-null y, counting rows per x."""
    return df.groupBy(*keys, x).agg(
        F.avg(without_nan(col(y))).alias(f"{y}_mean"), F.count(F.lit(1)).alias("n")
    )

