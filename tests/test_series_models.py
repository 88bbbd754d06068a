"""Frequency naming, boosted and seasonal forecasts: worked examples, planted signals and laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kpiforge.operators import forecast, series
from kpiforge.plans import series as series_jobs


def _series(spark, rows):
    return spark.createDataFrame(rows, "series_id long, ds timestamp_ntz, y double")


@pytest.mark.parametrize("gap,freq", [
    (60, "T"), (61, "H"), (7200, "D"), (2 * 86400, "W"), (8 * 86400, "M"), (32 * 86400, "Q"), (365 * 86400, "YE"),
])
def test_frequency_ladder(spark, gap, freq):
    start = dt.datetime(2020, 1, 1)
    rows = [(1, start + dt.timedelta(seconds=gap * k), 1.0) for k in range(5)]
    rows.append((1, start, 2.0))  # a repeated instant does not make a zero gap
    out = series.detect_frequency(_series(spark, rows), "series_id", "ds").collect()
    assert [(r.modal_gap_s, r.freq) for r in out] == [(gap, freq)]


def test_single_instant_is_daily(spark):
    out = series.detect_frequency(_series(spark, [(3, dt.datetime(2021, 5, 1), None)]), "series_id", "ds").collect()
    assert [(r.modal_gap_s, r.freq) for r in out] == [(None, "D")]


def test_gaps_across_day_buckets_count(spark):
    # Hourly points spanning several days: gaps at midnight come from bucket edges.
    start = dt.datetime(2020, 3, 1, 20)
    rows = [(5, start + dt.timedelta(hours=k), float(k)) for k in range(60)]
    out = series.detect_frequency(_series(spark, rows), "series_id", "ds").first()
    assert (out.modal_gap_s, out.freq) == (3600, "H")


def test_month_steps_keep_the_day_clipped(spark):
    rows = [(1, dt.datetime(2023, 1, 31), 1.0), (1, dt.datetime(2023, 3, 3), 1.0), (1, dt.datetime(2023, 4, 2), 1.0),
            (1, dt.datetime(2023, 5, 3), 1.0), (1, dt.datetime(2023, 5, 31), 1.0)]
    cal = series.future_calendar(_series(spark, rows), "series_id", "ds", 3).where("is_future").orderBy("step").collect()
    assert [r.ds for r in cal] == [dt.datetime(2023, 6, 30), dt.datetime(2023, 7, 31), dt.datetime(2023, 8, 31)]


def _planted(n_series=3, days=900, step=7):
    rows = []
    rng = np.random.default_rng(7)
    start = dt.datetime(2019, 1, 6)
    for s in range(n_series):
        for k in range(0, days, step):
            t = start + dt.timedelta(days=k)
            doy = t.timetuple().tm_yday
            trend = 100 + 0.05 * k + 20 * s
            y = trend * (1 + 0.2 * math.sin(2 * math.pi * doy / 365.25)) + rng.normal(0, 1.0)
            rows.append((s, t, float(y)))
    return rows


def test_seasonal_recovers_planted_trend_and_season(spark):
    df = _series(spark, _planted())
    out = forecast.forecast_seasonal(df, "series_id", "ds", "y", periods=12).toPandas()
    cal = series.future_calendar(df, "series_id", "ds", 12).toPandas()
    assert len(out) == len(cal)
    assert np.isfinite(out["y_hat"]).all()
    hist = out[~out["is_future"]].merge(df.toPandas(), on=["series_id", "ds"])
    mape = (abs(hist["y"] - hist["y_hat"]) / hist["y"]).groupby(hist["series_id"]).mean()
    assert (mape < 0.05).all()


def test_boosted_laws_on_planted_curve(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(9, start + dt.timedelta(days=k), float(50 + 30 * math.sin(k / 20.0))) for k in range(200)]
    rows += [(9, start + dt.timedelta(days=5), 60.0), (9, start + dt.timedelta(days=6), None)]
    rows += [(8, start + dt.timedelta(days=k), 1.0) for k in range(5)]  # too short: no output
    df = _series(spark, rows)
    out = forecast.forecast_boosted(df, "series_id", "ds", "y", horizon_days=30.0, n_points=100).toPandas()
    assert set(out["series_id"]) == {9}
    assert len(out) == 100 and list(sorted(out["point"])) == list(range(100))
    ys = pd.Series([r[2] for r in rows if r[0] == 9 and r[2] is not None])
    lo, hi = ys.min(), ys.max()
    w = hi - lo
    assert out["y_hat"].between(lo - 0.1 * w, hi + 0.1 * w).all()
    last_x = (dt.datetime(2020, 1, 1) + dt.timedelta(days=199) - dt.datetime(1970, 1, 1)).total_seconds() / 86400
    beyond = out[out["x_days"] > last_x]["y_hat"]
    assert beyond.nunique() == 1


def test_series_jobs_meet_their_laws(spark, mid_dir):
    pts = spark.read.parquet(f"{mid_dir}/series_points.parquet")
    boosted = series_jobs.series_boosted_forecast(spark, mid_dir)
    counts = pts.groupBy("series_id").agg(F.countDistinct("ds").alias("n"))
    assert {r.series_id for r in boosted.select("series_id").distinct().collect()} == {
        r.series_id for r in counts.where("n >= 10").collect()}
    seasonal = series_jobs.series_seasonal_forecast(spark, mid_dir)
    cal = series_jobs.series_calendar(spark, mid_dir).join(counts.where("n >= 2"), "series_id", "left_semi")
    assert seasonal.count() == cal.count()
    assert seasonal.join(cal, ["series_id", "ds", "is_future"], "left_anti").count() == 0
    assert seasonal.where(F.isnan("y_hat") | F.col("y_hat").isNull()).count() == 0
