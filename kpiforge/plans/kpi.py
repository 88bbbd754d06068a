"""End-to-end KPI jobs: the saved report models, each as a function of bulletin rows.

* category share: drop grand totals, keep positive weights, sum per area, rank and share;
* trend: recover dirty numbers, describe them and fit a departures-on-arrivals line per area;
* period results: drop subtotal rows by pattern and chart results by year;
* area-year totals: totals per area and year once reloaded batches are removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.numbers import extract_number, without_nan
from kpiforge.operators import aggregate, charts, filters
from kpiforge.operators.ordering import global_rank
from kpiforge.operators.series import forecast_linear
from kpiforge.plans.bulletin import bulletin
from kpiforge.plans.sqlparts import extract_number_sql, no_nan_sql
from kpiforge.session import folder_tag, run_dir

# Area label of grand-total rows, matched exactly.
GRAND_TOTAL = ".TOTAL"
# Pattern of subtotal rows, matched anywhere and ignoring case; the dot matches any character.
SUBTOTAL_PATTERN = ".TOTAL"
TREND_HORIZON = 10.0
TREND_POINTS = 200


@dataclass
class CategoryShare:
    table: DataFrame  # area, cases_sum, weight_kg_sum, share_pct, rank
    bars: DataFrame  # rank, x, height in rank order
    pie: DataFrame  # label, value, pct, total, legend


def category_share(rows: DataFrame) -> CategoryShare:
    kept = filters.filter_equality(rows, "area", "!=", GRAND_TOTAL)
    kept = filters.filter_range(kept, "weight_kg", ">", 0)
    sums = aggregate.group_by(kept, ["area"], [("cases", "sum"), ("weight_kg", "sum")])
    total = sums.agg(F.sum("weight_kg_sum")).scalar()
    shared = sums.withColumn("share_pct", F.lit(100.0) * F.col("weight_kg_sum") / total)
    ranked = global_rank(
        shared, [F.col("weight_kg_sum").asc_nulls_last(), F.col("area").asc_nulls_last()]
    ).withColumn("rank", F.col("rank").cast("int"))
    table = ranked.select("area", "cases_sum", "weight_kg_sum", "share_pct", "rank")
    bars = table.select("rank", F.col("area").alias("x"), F.col("weight_kg_sum").alias("height"))
    pie = charts.pie_shares(table, "area", "weight_kg_sum")
    return CategoryShare(table, bars, pie)


def write_category_share(rows: DataFrame, out: str) -> DataFrame:
    """Write the KPI's ``table``, ``bars`` in rank order and ``pie`` under ``out``; returns the table."""
    share = category_share(rows)
    for name, part in (("table", share.table), ("bars", share.bars.orderBy("rank")), ("pie", share.pie)):
        part.write.parquet(f"{out}/{name}")
    return rows.sparkSession.read.parquet(f"{out}/table")


def kpi_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total weight per area, ranked ascending, after grand totals and empty weights go.

    The chart data are written beside the table in a new run folder.
    """
    return write_category_share(bulletin(spark, folder), run_dir(spark, f"category_share/{folder_tag(folder)}"))


KPI_CATEGORY_SHARE_SQL = (
    "WITH s AS (SELECT area, coalesce(sum(cases), 0)::BIGINT AS cases_sum, sum(weight_kg) AS weight_kg_sum "
    "FROM bulletin_rows WHERE area IS DISTINCT FROM '.TOTAL' AND weight_kg > 0 AND NOT isnan(weight_kg) GROUP BY area) "
    "SELECT area, cases_sum, weight_kg_sum, 100.0 * weight_kg_sum / (SELECT sum(weight_kg_sum) FROM s) AS share_pct, "
    "CAST(row_number() OVER (ORDER BY weight_kg_sum, area) AS INTEGER) AS rank FROM s"
)


class Trend:
    """The trend KPI's outputs.

    ``forecast`` (area, point, arrivals, departures) and ``history`` (area, x, y)
    are plain lazy plans; ``description``, ``balance_line`` and ``overlay`` are
    built on first use, since ordering and exact quantiles checkpoint their input.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.recovered = filters.recover_numbers(rows, ["arrivals_text", "departures_text", "balance_text"])
        self.history = self.recovered.select(
            "area", F.col("arrivals_text").alias("x"), F.col("departures_text").alias("y")
        ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
        self.forecast = forecast_linear(
            self.history, ["area"], "x", "y", TREND_HORIZON, TREND_POINTS, x_name="arrivals", y_name="departures"
        )

    @cached_property
    def description(self) -> DataFrame:
        """Nine statistics of recovered arrivals and departures."""
        return aggregate.describe(
            self.recovered.select(
                F.col("arrivals_text").alias("arrivals"), F.col("departures_text").alias("departures")
            ),
            ["arrivals", "departures"],
        )

    @cached_property
    def balance_line(self) -> DataFrame:
        """Line data of balance by year per document."""
        return charts.line_series(self.rows, "doc_id", "row_idx", "year_text", "balance_text")

    @cached_property
    def overlay(self) -> DataFrame:
        """History points and the forecast line on shared axes."""
        line = self.forecast.select("area", F.col("arrivals").alias("x"), F.col("departures").alias("y"))
        return charts.overlay_series(self.history, line, ["area"])


def trend(rows: DataFrame) -> Trend:
    return Trend(rows)


def write_trend(rows: DataFrame, out: str) -> DataFrame:
    """Write the KPI's ``description`` and ``balance_line`` under ``out``; returns the forecast."""
    result = trend(rows)
    result.description.write.parquet(f"{out}/description")
    result.balance_line.write.parquet(f"{out}/balance_line")
    return result.forecast


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Linear forecast of departures on arrivals per area, 200 points up to 10 past the last arrival.

    The description of both measures and the balance by year are written to a new run folder.
    """
    return write_trend(bulletin(spark, folder), run_dir(spark, f"trend/{folder_tag(folder)}"))


def kpi_trend_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """History points and the forecast line of the trend KPI on shared axes."""
    return trend(bulletin(spark, folder)).overlay


_TREND_FIT_SQL = (
    "p AS (SELECT area, " + extract_number_sql("arrivals_text") + " AS x, " + extract_number_sql("departures_text")
    + " AS y FROM bulletin_rows), q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL), "
    "f AS (SELECT area, min(x) AS lo, max(x) AS hi, CASE WHEN min(x) = max(x) OR regr_slope(y, x) IS NULL "
    "THEN avg(y) ELSE regr_intercept(y, x) END AS a, CASE WHEN min(x) = max(x) OR regr_slope(y, x) IS NULL "
    "THEN 0.0 ELSE regr_slope(y, x) END AS b FROM q GROUP BY area), "
    "g AS (SELECT area, a, b, CAST(k AS INTEGER) AS point, lo + k * (hi + 10.0 - lo) / 199.0 AS arrivals "
    "FROM f, (SELECT unnest(range(0, 200)) AS k) r)"
)

KPI_TREND_SQL = "WITH " + _TREND_FIT_SQL + " SELECT area, point, arrivals, a + b * arrivals AS departures FROM g"

KPI_TREND_OVERLAY_SQL = (
    "WITH " + _TREND_FIT_SQL + " SELECT area, 'history' AS series, 'scatter' AS mark, x, y FROM q "
    "UNION ALL SELECT area, 'forecast', 'line', arrivals, a + b * arrivals FROM g"
)


def period_results(rows: DataFrame) -> DataFrame:
    kept = filters.filter_not_contains(rows, "area", SUBTOTAL_PATTERN, case_sensitive=False)
    year = extract_number("year_text").cast("long")
    missing = F.raise_error(
        F.lit("period results need a year and a result on every kept row")
    ).cast("long")
    return kept.select(
        "doc_id",
        "row_idx",
        F.when(year.isNull() | F.col("result").isNull(), missing).otherwise(year).alias("year"),
        "result",
    )


def kpi_period_results(spark: SparkSession, folder: str) -> DataFrame:
    """Bar data of results by year after subtotal rows are dropped; fails on a row with no year."""
    return period_results(bulletin(spark, folder))


KPI_PERIOD_RESULTS_SQL = (
    "SELECT doc_id, row_idx, CAST(trunc(" + extract_number_sql("year_text") + ") AS BIGINT) AS year, result "
    "FROM bulletin_rows WHERE NOT regexp_matches(coalesce(area, ''), '.TOTAL', 'i')"
)


def area_year_totals(rows: DataFrame) -> DataFrame:
    once = rows.dropDuplicates(["doc_id", "row_idx"])
    kept = filters.filter_not_contains(once, "area", SUBTOTAL_PATTERN, case_sensitive=False)
    return kept.groupBy("area", extract_number("year_text").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("cases"), F.lit(0)).cast("long").alias("cases_sum"),
        F.coalesce(F.sum(without_nan("weight_kg")), F.lit(0.0)).alias("weight_kg_sum"),
        F.sum(extract_number("arrivals_text")).alias("arrivals_sum"),
    )


def kpi_area_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per area and year over bulletin rows without reloads and subtotal rows."""
    return area_year_totals(bulletin(spark, folder))


KPI_AREA_YEAR_TOTALS_SQL = (
    "WITH once AS (SELECT DISTINCT ON (doc_id, row_idx) * FROM bulletin_rows) "
    "SELECT area, CAST(trunc(" + extract_number_sql("year_text") + ") AS BIGINT) AS year, count(*) AS n_rows, "
    "coalesce(sum(cases), 0)::BIGINT AS cases_sum, coalesce(sum(" + no_nan_sql("weight_kg") + "), 0.0) AS weight_kg_sum, "
    "sum(" + extract_number_sql("arrivals_text") + ") AS arrivals_sum FROM once "
    "WHERE NOT regexp_matches(coalesce(area, ''), '.TOTAL', 'i') GROUP BY 1, 2"
)
