"""Per-series boosted-tree and seasonal forecasts whose heavy work is Spark aggregation.

Boosted trees: x is cut into equal-width bins per series and Spark reduces the
points to (count, sum, sum of squares) per bin and split side.  Trees that only
split at bin edges see the data exactly through those sums, so gradient
boosting then runs on at most a few hundred bins per series, however long the
series is.

Seasonal model: y = trend(t) * (1 + season(t)), with a piecewise-linear trend
(hinges at fixed changepoints, ridge on their slope changes) and yearly Fourier
terms fitted to y / trend - 1.  Spark sums the normal equations per series;
only a small matrix per series is solved.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.numbers import without_nan
from kpiforge.functions.time import days_since_epoch
from kpiforge.operators.grouped import spread_apply
from kpiforge.operators.ordering import positions_within
from kpiforge.operators.series import detect_frequency, future_calendar, linear_fit

# ---- boosted trees ---------------------------------------------------------

BINS = 256
LEARNING_RATE = 0.1
MAX_ROUNDS = 300
EARLY_STOP_ROUNDS = 20
MAX_LEAVES = 31
MIN_ROWS_PER_LEAF = 5
L2_LEAF = 0.1
HOLDOUT_SHARE = 0.2
SPLIT_SEED = 42
MIN_POINTS = 10


def _grow_tree(grad: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Leaf value per bin of one regression tree over ordered bins, grown best-first."""
    n_bins = len(grad)
    segments = [(0, n_bins)]

    def best_split(lo: int, hi: int):
        g = np.cumsum(grad[lo:hi])
        c = np.cumsum(count[lo:hi])
        g_tot, c_tot = g[-1], c[-1]
        gl, cl = g[:-1], c[:-1]
        gr, cr = g_tot - gl, c_tot - cl
        ok = (cl >= MIN_ROWS_PER_LEAF) & (cr >= MIN_ROWS_PER_LEAF)
        if not ok.any():
            return None
        gain = gl**2 / (cl + L2_LEAF) + gr**2 / (cr + L2_LEAF) - g_tot**2 / (c_tot + L2_LEAF)
        gain = np.where(ok, gain, -np.inf)
        k = int(np.argmax(gain))
        if gain[k] <= 1e-12:
            return None
        return gain[k], lo + k + 1

    candidates = {}
    candidates[(0, n_bins)] = best_split(0, n_bins)
    while len(segments) < MAX_LEAVES:
        best = None
        for seg in segments:
            cand = candidates.get(seg)
            if cand is not None and (best is None or cand[0] > best[1][0]):
                best = (seg, cand)
        if best is None:
            break
        (lo, hi), (_, cut) = best
        segments.remove((lo, hi))
        segments.extend([(lo, cut), (cut, hi)])
        candidates[(lo, cut)] = best_split(lo, cut)
        candidates[(cut, hi)] = best_split(cut, hi)
    values = np.zeros(n_bins)
    for lo, hi in segments:
        values[lo:hi] = grad[lo:hi].sum() / (count[lo:hi].sum() + L2_LEAF)
    return values


def boost_bins(n_train, s_train, n_test, s_test, q_test) -> np.ndarray:
    """Fitted value per bin after boosting with early stopping on the held-out sums."""
    base = s_train.sum() / max(n_train.sum(), 1.0)
    fitted = np.full(len(n_train), base)
    best, best_rmse, since = fitted.copy(), math.inf, 0
    has_test = n_test.sum() > 0
    for _ in range(MAX_ROUNDS):
        grad = s_train - n_train * fitted
        step = _grow_tree(grad, n_train)
        if not np.any(step):
            break
        fitted = fitted + LEARNING_RATE * step
        if not has_test:
            best = fitted.copy()
            continue
        sse = (q_test - 2 * fitted * s_test + n_test * fitted**2).sum()
        rmse = math.sqrt(max(sse, 0.0) / n_test.sum())
        if rmse < best_rmse - 1e-12:
            best, best_rmse, since = fitted.copy(), rmse, 0
        else:
            since += 1
            if since >= EARLY_STOP_ROUNDS:
                break
    return best


def forecast_boosted(df: DataFrame, key: str, ts: str, y: str, horizon_days: float = 30.0, n_points: int = 100) -> DataFrame:
    """Boosted regression trees per series on days since 1970, evaluated on an even grid to a horizon."""
    pts = df.select(key, days_since_epoch(ts).alias("x"), without_nan(y).alias("y"))
    # Every distinct instant counts towards the minimum and the range; instants without a value are not fitted.
    instants = pts.groupBy(key, "x").agg(F.avg("y").alias("y"))
    stats = instants.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.avg("x").alias("mx"), F.stddev_pop("x").alias("sx"),
    ).where(F.col("n") >= MIN_POINTS)
    means = instants.where(F.col("y").isNotNull())
    z = (F.col("x") - F.col("mx")) / F.col("sx")
    z_lo = (F.col("lo") - F.col("mx")) / F.col("sx")
    z_hi = (F.col("hi") - F.col("mx")) / F.col("sx")
    binned = means.join(stats, key).select(
        key,
        F.least(F.floor((z - z_lo) / (z_hi - z_lo) * BINS).cast("int"), F.lit(BINS - 1)).alias("bin"),
        (F.pmod(F.xxhash64(F.col(key), F.col("x"), F.lit(SPLIT_SEED)), F.lit(1000)) < int(HOLDOUT_SHARE * 1000)).alias("test"),
        "y",
    )
    sums = binned.groupBy(key, "bin").agg(
        F.count_if(~F.col("test")).cast("double").alias("n_train"),
        F.coalesce(F.sum(F.when(~F.col("test"), F.col("y"))), F.lit(0.0)).alias("s_train"),
        F.count_if(F.col("test")).cast("double").alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("test"), F.col("y"))), F.lit(0.0)).alias("s_test"),
        F.coalesce(F.sum(F.when(F.col("test"), F.col("y") * F.col("y"))), F.lit(0.0)).alias("q_test"),
    )
    with_range = sums.join(stats.select(key, "lo", "hi", "mx", "sx"), key)
    key_type = df.schema[key].dataType.simpleString()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        arrays = {c: np.zeros(BINS) for c in ("n_train", "s_train", "n_test", "s_test", "q_test")}
        idx = pdf["bin"].to_numpy()
        for c in arrays:
            arrays[c][idx] = pdf[c].to_numpy()
        fitted = boost_bins(arrays["n_train"], arrays["s_train"], arrays["n_test"], arrays["s_test"], arrays["q_test"])
        lo, hi, mx, sx = (float(pdf[c].iloc[0]) for c in ("lo", "hi", "mx", "sx"))
        k = np.arange(n_points)
        grid = lo + k * (hi + horizon_days - lo) / (n_points - 1)
        zg, zl, zh = (grid - mx) / sx, (lo - mx) / sx, (hi - mx) / sx
        bins = np.clip(np.floor((zg - zl) / (zh - zl) * BINS).astype(int), 0, BINS - 1)
        return pd.DataFrame({key: pdf[key].iloc[0], "point": k.astype("int32"), "x_days": grid, "y_hat": fitted[bins]})

    # Bin sums are small but each fit is CPU work, so the series are spread over a fixed number of tasks.
    return spread_apply(with_range, key, fit, f"{key} {key_type}, point int, x_days double, y_hat double")


# ---- seasonal model -------------------------------------------------------

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASON_PERIOD_DAYS = 365.25
SEASON_ORDER = 10
SEASON_RIDGE = 1e-3
MIN_SEASON_SPAN_DAYS = 2 * 365.0
FREQ_DAYS = {"T": 1 / 1440, "H": 1 / 24, "D": 1.0, "W": 7.0, "M": 30.44, "Q": 91.31, "YE": 365.25}


def _trend_features(u: Column) -> Column:
    hinges = [
        F.greatest(u - F.lit(CHANGEPOINT_RANGE * (j + 1) / CHANGEPOINTS), F.lit(0.0)) for j in range(CHANGEPOINTS)
    ]
    return F.array(F.lit(1.0), u, *hinges)


def _season_features(days: Column, order: Column) -> Column:
    terms = []
    for k in range(1, SEASON_ORDER + 1):
        angle = F.lit(2 * math.pi * k / SEASON_PERIOD_DAYS) * days
        on = F.lit(k) <= order
        terms.append(F.when(on, F.sin(angle)).otherwise(F.lit(0.0)))
        terms.append(F.when(on, F.cos(angle)).otherwise(F.lit(0.0)))
    return F.array(*terms)


def _normal_sums(rows: DataFrame, key: str, x: str, target: str, name: str) -> DataFrame:
    """Per key: X'X and X'y flattened into one vector and summed by MLlib's Summarizer."""
    outer = F.flatten(F.transform(F.col(x), lambda a: F.transform(F.col(x), lambda b: a * b)))
    xy = F.transform(F.col(x), lambda a: a * F.col(target))
    vec = array_to_vector(F.concat(outer, xy))
    return rows.select(key, vec.alias("_v")).groupBy(key).agg(Summarizer.sum(F.col("_v")).alias("_s")).select(
        key, vector_to_array("_s").alias(name)
    )


def _solve(sums: DataFrame, key: str, name: str, p: int, penalty: list[float], out: str) -> DataFrame:
    key_type = sums.schema[key].dataType.simpleString()
    pen = np.diag(np.asarray(penalty, dtype=float))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        coefs = []
        for v in pdf[name]:
            v = np.asarray(v, dtype=float)
            xtx = v[: p * p].reshape(p, p)
            xty = v[p * p:]
            scale = max(np.trace(xtx) / p, 1e-12)
            try:
                beta = np.linalg.solve(xtx + pen * scale, xty)
            except np.linalg.LinAlgError:
                beta = np.linalg.lstsq(xtx + pen * scale, xty, rcond=None)[0]
            coefs.append(np.nan_to_num(beta).tolist())
        return pd.DataFrame({key: pdf[key], out: coefs})

    return sums.groupBy(key).applyInPandas(solve, f"{key} {key_type}, {out} array<double>")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, w: acc + w)


def forecast_seasonal(df: DataFrame, key: str, ts: str, y: str, periods: int = 12, at: DataFrame | None = None) -> DataFrame:
    """History and ``periods`` future instants per series with at least two distinct instants, and their fit.

    ``at`` (key, ds, is_future) asks for other instants instead.
    """
    # One row per series, reused by the calendar, the setup and the fits.
    freqs = detect_frequency(df, key, ts).persist(StorageLevel.MEMORY_AND_DISK)
    calendar = at if at is not None else future_calendar(df, key, ts, periods, frequencies=freqs)
    pts = df.select(key, F.col(ts).alias("ds"), without_nan(y).alias("y")).where(F.col("y").isNotNull())
    means = pts.groupBy(key, "ds").agg(F.avg("y").alias("y"))
    spans = df.groupBy(key).agg(
        F.countDistinct(ts).alias("n_ds"), F.min(ts).alias("first"), F.max(ts).alias("last")
    ).where(F.col("n_ds") >= 2)
    scales = means.groupBy(key).agg(F.max(F.abs("y")).alias("y_scale"), F.avg("y").alias("y_mean"))
    setup = spans.join(freqs.select(key, "freq"), key).join(scales, key, "left").select(
        key,
        days_since_epoch("first").alias("t0"),
        (days_since_epoch("last") - days_since_epoch("first")).alias("span"),
        F.coalesce(F.nullif(F.col("y_scale"), F.lit(0.0)), F.lit(1.0)).alias("y_scale"),
        F.coalesce(F.col("y_mean"), F.lit(0.0)).alias("y_mean"),
        "freq",
    )
    gap_days = F.coalesce(*[F.when(F.col("freq") == f, F.lit(d)) for f, d in FREQ_DAYS.items()], F.lit(1.0))
    order = F.when(
        F.col("span") >= MIN_SEASON_SPAN_DAYS,
        F.least(F.lit(SEASON_ORDER), F.ceil(F.lit(SEASON_PERIOD_DAYS) / (F.lit(2.0) * gap_days)) - 1),
    ).otherwise(F.lit(0))
    setup = setup.withColumn("order", F.greatest(order, F.lit(0)).cast("int")).persist(StorageLevel.MEMORY_AND_DISK)

    def features(rows: DataFrame) -> DataFrame:
        days = days_since_epoch("ds")
        u = (days - F.col("t0")) / F.col("span")
        return rows.withColumns({"_trend_x": _trend_features(u), "_season_x": _season_features(days, F.col("order"))})

    hist = features(means.join(setup, key)).withColumn("_ys", F.col("y") / F.col("y_scale"))
    p_trend = 2 + CHANGEPOINTS
    # Slope changes are shrunk towards zero, as a tight prior on changepoints does.
    trend_penalty = [0.0, 0.0] + [1.0 / (CHANGEPOINTS * CHANGEPOINT_PRIOR * 20)] * CHANGEPOINTS
    trend_beta = _solve(
        _normal_sums(hist, key, "_trend_x", "_ys", "_s"), key, "_s", p_trend, trend_penalty, "_bt"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    hist = hist.join(trend_beta, key).withColumn("_trend", _dot(F.col("_trend_x"), F.col("_bt")))
    ratio = hist.where(F.abs("_trend") > F.lit(1e-6)).withColumn("_r", F.col("_ys") / F.col("_trend") - F.lit(1.0))
    p_season = 2 * SEASON_ORDER
    season_beta = _solve(
        _normal_sums(ratio, key, "_season_x", "_r", "_s"), key, "_s", p_season, [SEASON_RIDGE] * p_season, "_bs"
    )
    rows = features(calendar.join(setup, key)).join(trend_beta, key, "left").join(season_beta, key, "left")
    trend = _dot(F.col("_trend_x"), F.col("_bt"))
    season = F.coalesce(_dot(F.col("_season_x"), F.col("_bs")), F.lit(0.0))
    y_hat = F.when(F.col("_bt").isNull(), F.col("y_mean")).otherwise(trend * (F.lit(1.0) + season) * F.col("y_scale"))
    return rows.select(key, "ds", "is_future", F.coalesce(y_hat, F.lit(0.0)).alias("y_hat"))


# ---- comparison ------------------------------------------------------------

LEAST_POINTS = 12
HELD_OUT = 5  # one in so many points, the latest ones


def compare_forecasts(df: DataFrame, key: str, ts: str, y: str) -> DataFrame:
    """Mean absolute error of each method on the latest fifth of every series, from models of the earlier part.

    Points are the means of distinct instants; series with fewer than LEAST_POINTS give
    nothing.  Columns: ``key``, method, n_test, mae and best, true for the smallest error.
    """
    value = without_nan(y)
    points = df.where(value.isNotNull()).groupBy(key, F.col(ts).alias("ds")).agg(F.avg(value).alias("y"))
    counts = points.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_POINTS)
    placed = positions_within(points.join(counts, key), [key], ["ds"]).withColumn("held_out", F.col("pos") >= F.col("n") - F.floor(F.col("n") / HELD_OUT))
    placed = placed.select(key, "ds", "y", "held_out").persist(StorageLevel.MEMORY_AND_DISK)
    train, test = placed.where("NOT held_out").drop("held_out"), placed.where("held_out").drop("held_out")

    x = days_since_epoch("ds")
    fit = linear_fit(train.withColumn("x", x), [key], "x", "y").select(key, "a", "b")
    linear = test.join(fit, key).select(key, "ds", "y", (F.col("a") + F.col("b") * x).alias("y_hat"))
    # Trees are flat beyond the last instant they have seen, which is before all held-out ones.
    beyond = forecast_boosted(train, key, "ds", "y", n_points=2).where("point = 1").select(key, "y_hat")
    boosted = test.join(beyond, key).select(linear.columns)
    ahead = forecast_seasonal(train, key, "ds", "y", at=test.select(key, "ds", F.lit(True).alias("is_future")))
    seasonal = test.join(ahead.select(key, "ds", "y_hat"), [key, "ds"]).select(linear.columns)

    methods = {"linear": linear, "boosted": boosted, "seasonal": seasonal}
    every = reduce(DataFrame.unionByName, [rows.withColumn("method", F.lit(name)) for name, rows in methods.items()])
    errors = every.groupBy(key, "method").agg(F.count("*").cast("int").alias("n_test"), F.avg(F.abs(F.col("y") - F.col("y_hat"))).alias("mae"))
    # Three rows per series.
    order = Window.partitionBy(key).orderBy("mae", "method")
    return errors.withColumn("best", F.row_number().over(order) == 1)
