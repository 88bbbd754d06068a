"""Time-series operators: frequency, calendars, standardisation, grids and linear forecasts.

Per-series work is grouped aggregation, never a window over a whole series: a
series may hold a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.numbers import without_nan
from kpiforge.functions.time import days_since_epoch

# Upper bounds of the modal gap, in seconds, and the frequency they name; above the last it is yearly.
FREQUENCY_LADDER = [
    (60, "T"),
    (3600, "H"),
    (86400, "D"),
    (604800, "W"),
    (2678400, "M"),
]
QUARTER_LIMIT = 31536000  # a modal gap below one 365-day year is quarterly

# Gaps inside one bucket come from a per-bucket window; gaps across buckets from bucket edges.
GAP_BUCKET_SECONDS = 86400


def frequency_name(gap: Column) -> Column:
    expr = F.when(gap.isNull(), F.lit("D"))
    for limit, name in FREQUENCY_LADDER:
        expr = expr.when(gap <= limit, F.lit(name))
    return expr.when(gap < QUARTER_LIMIT, F.lit("Q")).otherwise(F.lit("YE"))


def detect_frequency(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Modal gap in seconds between distinct instants of each series, and its frequency name.

    Distinct instants are bucketed by day: neighbours within a bucket come from a
    window over (series, day), and the gap into each bucket from a window over
    the day edges of the series, which has at most one row per day.
    """
    instants = df.select(
        key, F.timestamp_diff("SECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col(ts)).alias("t")
    ).distinct().withColumn("b", F.floor(F.col("t") / GAP_BUCKET_SECONDS))
    inner = instants.select(
        key, (F.col("t") - F.lag("t").over(Window.partitionBy(key, "b").orderBy("t"))).alias("gap")
    )
    edges = instants.groupBy(key, "b").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    across = edges.select(
        key, (F.col("first") - F.lag("last").over(Window.partitionBy(key).orderBy("b"))).alias("gap")
    )
    gaps = inner.unionByName(across).where(F.col("gap").isNotNull())
    counted = gaps.groupBy(key, "gap").agg(F.count(F.lit(1)).alias("n"))
    modal = counted.groupBy(key).agg(
        F.max_by("gap", F.struct(F.col("n"), -F.col("gap"))).alias("modal_gap_s")
    )
    series = instants.select(key).distinct()
    return series.join(modal, key, "left").select(
        key, F.col("modal_gap_s").cast("long"), frequency_name(F.col("modal_gap_s")).alias("freq")
    )


def step_forward(ts: Column, freq: Column, k: Column) -> Column:
    """``ts`` moved ``k`` periods ahead; months and years keep the day, clipped to the month's end."""
    return (
        F.when(freq == "T", F.timestamp_add("MINUTE", k, ts))
        .when(freq == "H", F.timestamp_add("HOUR", k, ts))
        .when(freq == "D", F.timestamp_add("DAY", k, ts))
        .when(freq == "W", F.timestamp_add("DAY", k * 7, ts))
        .when(freq == "M", F.timestamp_add("MONTH", k, ts))
        .when(freq == "Q", F.timestamp_add("MONTH", k * 3, ts))
        .otherwise(F.timestamp_add("YEAR", k, ts))
    )


def future_calendar(df: DataFrame, key: str, ts: str, periods: int = 12, frequencies: DataFrame | None = None) -> DataFrame:
    """Distinct history instants (step 0) plus ``periods`` future instants at each series' frequency."""
    freqs = frequencies if frequencies is not None else detect_frequency(df, key, ts)
    history = df.select(key, F.col(ts).alias("ds")).distinct().select(
        key, "ds", F.lit(False).alias("is_future"), F.lit(0).alias("step")
    )
    last = df.groupBy(key).agg(F.max(ts).alias("last")).join(freqs.select(key, "freq"), key)
    future = last.select(key, "last", "freq", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    future = future.select(
        key,
        step_forward(F.col("last"), F.col("freq"), F.col("step")).alias("ds"),
        F.lit(True).alias("is_future"),
        F.col("step").cast("int").alias("step"),
    )
    return history.unionByName(future)


def standardize(df: DataFrame, keys: Sequence[str], value: str, name: str = "z") -> DataFrame:
    """Z-score of ``value`` per series with the population standard deviation; 0 when it is 0."""
    v = without_nan(value)
    stats = df.groupBy(*keys).agg(F.avg(v).alias("_mean"), F.stddev_pop(v).alias("_std"))
    return df.join(stats, list(keys), "left").withColumn(
        name,
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.col("_std") == 0, F.lit(0.0))
        .otherwise((v - F.col("_mean")) / F.col("_std")),
    ).drop("_mean", "_std")


def prediction_grid(bounds: DataFrame, keys: Sequence[str], n: int, horizon: float, name: str = "x") -> DataFrame:
    """``n`` evenly spaced points per key from ``lo`` to ``hi + horizon``, both ends included.

    ``bounds`` has one row per key with ``lo`` and ``hi``.
    """
    span = F.col("hi") + F.lit(float(horizon)) - F.col("lo")
    return bounds.select(
        *keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("point")
    ).select(
        *keys,
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + F.col("point") * span / F.lit(float(n - 1))).alias(name),
    )


def linear_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least squares y = a + b x per key, with x range; constant x predicts the mean of y."""
    fit = df.groupBy(*keys).agg(
        F.regr_slope(F.col(y), F.col(x)).alias("_b"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_a"),
        F.avg(y).alias("_mean_y"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    constant_x = F.col("lo") == F.col("hi")
    return fit.select(
        *keys,
        F.when(constant_x | F.col("_b").isNull(), F.col("_mean_y")).otherwise(F.col("_a")).alias("a"),
        F.when(constant_x | F.col("_b").isNull(), F.lit(0.0)).otherwise(F.col("_b")).alias("b"),
        "lo",
        "hi",
    )


def forecast_linear(
    df: DataFrame, keys: Sequence[str], x: str, y: str, horizon: float, n: int = 200,
    x_name: str = "x", y_name: str = "y_hat",
) -> DataFrame:
    """Linear fit per key evaluated on ``n`` grid points from the first x to the last x plus ``horizon``."""
    usable = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = linear_fit(usable, keys, x, y)
    grid = prediction_grid(fit, [*keys, "a", "b"], n, horizon, name=x_name)
    return grid.select(*keys, "point", x_name, (F.col("a") + F.col("b") * F.col(x_name)).alias(y_name))
