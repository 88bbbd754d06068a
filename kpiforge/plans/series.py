"""Jobs over series points: per-series frequency, calendars, standardisation and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.time import days_since_epoch, format_time
from kpiforge.operators import aggregate, series
from kpiforge.tables import read_table

SERIES_KEY = "series_id"
LINEAR_HORIZON_DAYS = 30.0
FUTURE_PERIODS = 12


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_points")


def series_mean_by_instant(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of non-null y per series and distinct instant, with the number of rows there."""
    out = aggregate.mean_by_x(points(spark, folder), [SERIES_KEY], "ds", "y")
    return out.select(SERIES_KEY, "ds", F.col("y_mean"), "n")


SERIES_MEAN_BY_INSTANT_SQL = (
    "SELECT series_id, ds, avg(CASE WHEN isnan(y) THEN NULL ELSE y END) AS y_mean, count(*) AS n "
    "FROM series_points GROUP BY series_id, ds"
)


def series_zscores(spark: SparkSession, folder: str) -> DataFrame:
    df = points(spark, folder).select(SERIES_KEY, "ds", "y")
    return series.standardize(df, [SERIES_KEY], "y").select(SERIES_KEY, "ds", "y", "z")


SERIES_ZSCORES_SQL = (
    "WITH s AS (SELECT series_id, avg(y) AS m, stddev_pop(y) AS sd FROM series_points GROUP BY series_id) "
    "SELECT p.series_id, p.ds, p.y, CASE WHEN p.y IS NULL THEN NULL WHEN s.sd = 0 THEN 0.0 "
    "ELSE (p.y - s.m) / s.sd END AS z FROM series_points p JOIN s USING (series_id)"
)


def series_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return series.detect_frequency(points(spark, folder), SERIES_KEY, "ds")


SERIES_FREQUENCY_SQL = (
    "WITH d AS (SELECT DISTINCT series_id, ds FROM series_points), "
    "g AS (SELECT series_id, epoch(ds) - epoch(lag(ds) OVER (PARTITION BY series_id ORDER BY ds)) AS gap FROM d), "
    "c AS (SELECT series_id, CAST(gap AS BIGINT) AS gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY 1, 2), "
    "m AS (SELECT series_id, arg_max(gap, n * 1e12 - gap) AS modal_gap_s FROM c GROUP BY series_id), "
    "s AS (SELECT DISTINCT series_id FROM d) "
    "SELECT s.series_id, m.modal_gap_s, CASE WHEN m.modal_gap_s IS NULL THEN 'D' WHEN modal_gap_s <= 60 THEN 'T' "
    "WHEN modal_gap_s <= 3600 THEN 'H' WHEN modal_gap_s <= 86400 THEN 'D' WHEN modal_gap_s <= 604800 THEN 'W' "
    "WHEN modal_gap_s <= 2678400 THEN 'M' WHEN modal_gap_s < 31536000 THEN 'Q' ELSE 'YE' END AS freq "
    "FROM s LEFT JOIN m USING (series_id)"
)


def series_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's instant written in its series' style."""
    df = points(spark, folder)
    freq = series.detect_frequency(df, SERIES_KEY, "ds")
    return df.select(SERIES_KEY, "ds").join(freq.select(SERIES_KEY, "freq"), SERIES_KEY).select(
        SERIES_KEY, "ds", format_time(F.col("ds"), F.col("freq")).alias("label")
    )


SERIES_LABELS_SQL = (
    "WITH f AS (" + SERIES_FREQUENCY_SQL + ") SELECT p.series_id, p.ds, CASE WHEN f.freq = 'YE' THEN strftime(p.ds, '%Y') "
    "WHEN f.freq IN ('T', 'H') THEN strftime(p.ds, '%Y-%m-%d %H:%M:%S') ELSE strftime(p.ds, '%Y-%m-%d') END AS label "
    "FROM series_points p JOIN f USING (series_id)"
)


def series_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return series.future_calendar(points(spark, folder), SERIES_KEY, "ds", FUTURE_PERIODS)


SERIES_CALENDAR_SQL = (
    "WITH f AS (" + SERIES_FREQUENCY_SQL + "), l AS (SELECT series_id, max(ds) AS last FROM series_points GROUP BY 1) "
    "SELECT DISTINCT series_id, ds, false AS is_future, 0 AS step FROM series_points UNION ALL "
    "SELECT l.series_id, CASE f.freq WHEN 'T' THEN l.last + to_minutes(k) WHEN 'H' THEN l.last + to_hours(k) "
    "WHEN 'D' THEN l.last + to_days(k) WHEN 'W' THEN l.last + to_days(7 * k) WHEN 'M' THEN l.last + to_months(k) "
    "WHEN 'Q' THEN l.last + to_months(3 * k) ELSE l.last + to_years(k) END AS ds, true, CAST(k AS INTEGER) "
    "FROM l JOIN f USING (series_id), (SELECT unnest(range(1, 13)) AS k) r"
)


def series_linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line per series over days since 1970, on 200 points up to 30 days ahead."""
    df = points(spark, folder).where(F.col("y").isNotNull() & ~F.isnan("y"))
    df = df.select(SERIES_KEY, days_since_epoch("ds").alias("x_days"), "y")
    return series.forecast_linear(df, [SERIES_KEY], "x_days", "y", LINEAR_HORIZON_DAYS, 200, x_name="x_days", y_name="y_hat")


SERIES_LINEAR_FORECAST_SQL = (
    "WITH q AS (SELECT series_id, epoch_us(ds) / 86400000000.0 AS x, y FROM series_points WHERE y IS NOT NULL AND NOT isnan(y)), "
    "f AS (SELECT series_id, min(x) AS lo, max(x) AS hi, CASE WHEN min(x) = max(x) OR regr_slope(y, x) IS NULL "
    "THEN avg(y) ELSE regr_intercept(y, x) END AS a, CASE WHEN min(x) = max(x) OR regr_slope(y, x) IS NULL "
    "THEN 0.0 ELSE regr_slope(y, x) END AS b FROM q GROUP BY series_id) "
    "SELECT series_id, CAST(k AS INTEGER) AS point, lo + k * (hi + 30.0 - lo) / 199.0 AS x_days, "
    "a + b * (lo + k * (hi + 30.0 - lo) / 199.0) AS y_hat FROM f, (SELECT unnest(range(0, 200)) AS k) r"
)


def series_boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted regression trees per series with ten or more instants, 100 points up to 30 days ahead."""
    from kpiforge.operators.forecast import forecast_boosted

    return forecast_boosted(points(spark, folder), SERIES_KEY, "ds", "y", horizon_days=30.0, n_points=100)


def series_seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Changepoint trend times yearly seasonality per series, over history and twelve periods ahead."""
    from kpiforge.operators.forecast import forecast_seasonal

    return forecast_seasonal(points(spark, folder), SERIES_KEY, "ds", "y", periods=FUTURE_PERIODS)


def series_forecast_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the linear, boosted and seasonal forecast on the latest fifth of every series, and the best of them."""
    from kpiforge.operators.forecast import compare_forecasts

    return compare_forecasts(points(spark, folder), SERIES_KEY, "ds", "y")
