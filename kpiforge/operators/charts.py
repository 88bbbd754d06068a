"""Data behind charts: Spark computes the values a chart shows; drawing happens elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.numbers import extract_number, to_number
from kpiforge.operators.filters import col, require_columns
from kpiforge.operators.ordering import positions_within


def line_series(df: DataFrame, table: str, order: str, x: str, y: str) -> DataFrame:
    """Line data per table in row order.

    ``pos`` numbers each table's rows from 0 (repeats take consecutive positions);
    x is the value of the x column when every value of the table is a plain
    number, else ``pos``; ``x_label`` keeps the text; y is the first number in y.
    """
    require_columns(df, [table, order, x, y])
    base = df.select(col(table).alias(table), col(order).alias(order), col(x).alias("_x"), col(y).alias("_y"))
    numbered = positions_within(base, [table], [order], name="pos")
    all_numeric = base.groupBy(table).agg(
        F.bool_and(F.coalesce(to_number("_x").isNotNull(), F.lit(False))).alias("_numeric_x")
    )
    return numbered.join(all_numeric, table).select(
        table,
        order,
        "pos",
        F.when(F.col("_numeric_x"), to_number("_x")).otherwise(F.col("pos").cast("double")).alias("x"),
        F.col("_x").alias("x_label"),
        extract_number("_y").alias("y"),
    )


def bar_series(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """One bar per row: x as written, height the first number in y; no aggregation."""
    require_columns(df, [*keys, x, y])
    return df.select(*[col(k) for k in keys], col(x).alias("x"), extract_number(col(y)).alias("height"))


def bar_extent(bars: DataFrame) -> DataFrame:
    """Lowest and highest bar per x, the visible extent of overlapping bars."""
    return bars.groupBy("x").agg(F.min("height").alias("low"), F.max("height").alias("high"))


def scatter_points(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Both axes recovered from dirty text; rows missing either number are left out."""
    require_columns(df, [*keys, x, y])
    pts = df.select(
        *[col(k) for k in keys], extract_number(col(x)).alias("x"), extract_number(col(y)).alias("y")
    )
    return pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def pie_shares(values: DataFrame, label: str, value: str) -> DataFrame:
    """Slices with percentage to one decimal (half up), the total, and a legend ``label (1,234)``."""
    require_columns(values, [label, value])
    total = values.agg(F.sum(col(value)).cast("double")).scalar()
    v = col(value).cast("double")
    shown = F.coalesce(col(label).cast("string"), F.lit(""))
    return values.select(
        shown.alias("label"),
        v.alias("value"),
        F.when(total != 0, F.round(F.lit(100.0) * v / total, 1)).alias("pct"),
        total.alias("total"),
        F.concat(shown, F.lit(" ("), F.format_number(F.round(v, 0), 0), F.lit(")")).alias("legend"),
    )


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of a dirty numeric column; empty bins kept, the last bin closed.

    When all values are equal the range is widened by 0.5 on each side.
    """
    require_columns(df, [value])
    v = df.select(extract_number(col(value)).alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).where(F.col("lo0").isNotNull())
    bounds = bounds.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    edges = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = edges["lo"], edges["hi"]
    width = (hi - lo) / F.lit(float(bins))
    counted = v.select(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)).alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    layout = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return layout.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lo"),
        (F.col("lo") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def overlay_series(history: DataFrame, forecast: DataFrame, keys: list[str]) -> DataFrame:
    """History as scatter marks and forecast as a line on shared axes, tagged by series."""
    h = history.select(*keys, F.lit("history").alias("series"), F.lit("scatter").alias("mark"), "x", "y")
    f = forecast.select(*keys, F.lit("forecast").alias("series"), F.lit("line").alias("mark"), "x", "y")
    return h.unionByName(f)
