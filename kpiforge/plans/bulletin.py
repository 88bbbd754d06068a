"""Jobs over bulletin rows: filters, grouping, checks, number recovery, ordering and charts.

Bulletin rows are tables already extracted from documents, keyed by source
document and row position; reloaded batches repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.numbers import extract_number, to_number
from kpiforge.functions.time import parse_time
from kpiforge.operators import aggregate, charts, checks, filters
from kpiforge.operators.ordering import global_rank
from kpiforge.plans.sqlparts import (
    blank_sql,
    extract_number_sql,
    no_nan_sql,
    numeric_text_sql,
    to_number_sql,
)
from kpiforge.session import folder_tag, run_dir
from kpiforge.tables import read_table

BULLETIN_COLUMNS = (
    "doc_id, row_idx, year_text, period_text, area, category, cases, weight_kg, "
    "arrivals_text, departures_text, balance_text, result, loaded_at"
)
DIRTY_MEASURES = ["arrivals_text", "departures_text", "balance_text"]


def bulletin(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bulletin_rows")


# ---- grouping by category -------------------------------------------------


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category; null and '' are separate groups."""
    return aggregate.group_by(bulletin(spark, folder), ["category"], [("cases", "count")])


GROUP_COUNT_SQL = "SELECT category, count(*) AS cases_count FROM bulletin_rows GROUP BY category"


def group_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null areas per category, compared exactly."""
    return aggregate.group_by(bulletin(spark, folder), ["category"], [("area", "count_distinct")])


GROUP_COUNT_DISTINCT_SQL = (
    "SELECT category, count(DISTINCT area) AS area_distinct FROM bulletin_rows GROUP BY category"
)


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total weight per category, NaN and null ignored, 0 when nothing remains."""
    return aggregate.group_by(bulletin(spark, folder), ["category"], [("weight_kg", "sum")])


GROUP_SUM_SQL = (
    "SELECT category, coalesce(sum(" + no_nan_sql("weight_kg") + "), 0.0) AS weight_kg_sum "
    "FROM bulletin_rows GROUP BY category"
)


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.group_by(bulletin(spark, folder), ["category"], [("weight_kg", "mean")])


GROUP_MEAN_SQL = (
    "SELECT category, avg(" + no_nan_sql("weight_kg") + ") AS weight_kg_mean FROM bulletin_rows GROUP BY category"
)


def group_min(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.group_by(bulletin(spark, folder), ["category"], [("result", "min")])


GROUP_MIN_SQL = (
    "SELECT category, min(" + no_nan_sql("result") + ") AS result_min FROM bulletin_rows GROUP BY category"
)


def group_max(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.group_by(bulletin(spark, folder), ["category"], [("weight_kg", "max")])


GROUP_MAX_SQL = (
    "SELECT category, max(" + no_nan_sql("weight_kg") + ") AS weight_kg_max FROM bulletin_rows GROUP BY category"
)


def group_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Several aggregates per (category, year as written), columns in request order."""
    return aggregate.group_by(
        bulletin(spark, folder),
        ["category", "year_text"],
        [("cases", "sum"), ("weight_kg", "MEAN"), ("result", "max"), ("area", "count_distinct"), ("cases", "count")],
    )


GROUP_BY_CATEGORY_YEAR_SQL = (
    "SELECT category, year_text, coalesce(sum(cases), 0)::BIGINT AS cases_sum, "
    "avg(" + no_nan_sql("weight_kg") + ") AS weight_kg_mean, max(" + no_nan_sql("result") + ") AS result_max, "
    "count(DISTINCT area) AS area_distinct, count(*) AS cases_count "
    "FROM bulletin_rows GROUP BY category, year_text"
)


def merge_area_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per area from bulletins beside case records per area, on either side."""
    left = aggregate.group_by(bulletin(spark, folder), ["area"], [("cases", "sum")])
    right = read_table(spark, folder, "case_records").groupBy("area").agg(
        F.count(F.lit(1)).alias("case_count")
    )
    return aggregate.merge_aggregates(left, right, ["area"])


MERGE_AREA_AGGREGATES_SQL = (
    "WITH l AS (SELECT area, coalesce(sum(cases), 0)::BIGINT AS cases_sum FROM bulletin_rows GROUP BY area), "
    "r AS (SELECT area, count(*) AS case_count FROM case_records GROUP BY area) "
    "SELECT coalesce(l.area, r.area) AS area, l.cases_sum, r.case_count "
    "FROM l FULL OUTER JOIN r ON l.area IS NOT DISTINCT FROM r.area"
)


# ---- projection and filters -------------------------------------------------


def keep_area_year_cases(spark: SparkSession, folder: str) -> DataFrame:
    return filters.keep_columns(bulletin(spark, folder), ["area", "year_text", "cases"])


KEEP_AREA_YEAR_CASES_SQL = "SELECT area, year_text, cases FROM bulletin_rows"


def other_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose category is not exactly 'ESPECIES SILVESTRES', nulls included."""
    return filters.filter_equality(bulletin(spark, folder), "category", "!=", "ESPECIES SILVESTRES")


OTHER_CATEGORIES_SQL = (
    "SELECT " + BULLETIN_COLUMNS + " FROM bulletin_rows "
    "WHERE category IS DISTINCT FROM 'ESPECIES SILVESTRES'"
)


def positive_weight(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_range(bulletin(spark, folder), "weight_kg", ">", 0)


POSITIVE_WEIGHT_SQL = (
    "SELECT " + BULLETIN_COLUMNS + " FROM bulletin_rows WHERE weight_kg > 0 AND NOT isnan(weight_kg)"
)


def subtotal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose area contains '.total' in any case: the subtotal lines."""
    return filters.filter_contains(bulletin(spark, folder), "area", r"\.total", case_sensitive=False)


SUBTOTAL_ROWS_SQL = (
    "SELECT " + BULLETIN_COLUMNS + " FROM bulletin_rows "
    "WHERE regexp_matches(coalesce(area, ''), '\\.total', 'i')"
)


def without_total_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose area has no match of '.TOTAL' ignoring case (the dot matches any character)."""
    return filters.filter_not_contains(bulletin(spark, folder), "area", ".TOTAL", case_sensitive=False)


WITHOUT_TOTAL_PATTERN_SQL = (
    "SELECT " + BULLETIN_COLUMNS + " FROM bulletin_rows "
    "WHERE NOT regexp_matches(coalesce(area, ''), '.TOTAL', 'i')"
)

# Predicates with literals typed as text: column, operator, literal.
TYPED_PREDICATES = [
    ("cases", "==", "3"),
    ("weight_kg", ">=", "10.5"),
    ("loaded_at", "<", "2021-01-01"),
    ("cases", "==", "abc"),
    ("cases", "!=", "abc"),
    ("result", ">", "x"),
]


def typed_literal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by each predicate whose literal is typed from text, in one scan."""
    return filters.count_kept(bulletin(spark, folder), TYPED_PREDICATES)


TYPED_LITERAL_COUNTS_SQL = (
    "SELECT 'cases == ''3''' AS predicate, count(*) FILTER (WHERE cases = 3) AS n_kept FROM bulletin_rows "
    "UNION ALL SELECT 'weight_kg >= ''10.5''', count(*) FILTER (WHERE weight_kg >= 10.5 AND NOT isnan(weight_kg)) FROM bulletin_rows "
    "UNION ALL SELECT 'loaded_at < ''2021-01-01''', count(*) FILTER (WHERE loaded_at < TIMESTAMP '2021-01-01') FROM bulletin_rows "
    "UNION ALL SELECT 'cases == ''abc''', 0 FROM (SELECT 1) "
    "UNION ALL SELECT 'cases != ''abc''', count(*) FROM bulletin_rows "
    "UNION ALL SELECT 'result > ''x''', 0 FROM (SELECT 1)"
)


def recovered_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty arrival, departure and balance text replaced by the first number in each."""
    return filters.recover_numbers(bulletin(spark, folder), DIRTY_MEASURES)


RECOVERED_MEASURES_SQL = (
    "SELECT doc_id, row_idx, year_text, period_text, area, category, cases, weight_kg, "
    + extract_number_sql("arrivals_text") + " AS arrivals_text, "
    + extract_number_sql("departures_text") + " AS departures_text, "
    + extract_number_sql("balance_text") + " AS balance_text, result, loaded_at FROM bulletin_rows"
)


def first_per_area_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """First row in (doc_id, row_idx) order for each (area, year_text, category)."""
    return filters.drop_duplicates(
        bulletin(spark, folder), ["area", "year_text", "category"], ["doc_id", "row_idx"]
    )


FIRST_PER_AREA_YEAR_CATEGORY_SQL = (
    "SELECT " + BULLETIN_COLUMNS + " FROM (SELECT *, row_number() OVER (PARTITION BY area, year_text, category "
    "ORDER BY doc_id, row_idx) AS rn FROM bulletin_rows) WHERE rn = 1"
)


def rows_by_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ranked by cases descending then area, nulls last, ties by document and row."""
    df = bulletin(spark, folder).select("doc_id", "row_idx", "area", "cases")
    ranked = global_rank(
        df,
        [
            F.col("cases").desc_nulls_last(),
            F.col("area").asc_nulls_last(),
            F.col("doc_id").asc_nulls_last(),
            F.col("row_idx").asc_nulls_last(),
        ],
    )
    return ranked.select("rank", "doc_id", "row_idx", "area", "cases")


ROWS_BY_CASES_SQL = (
    "SELECT row_number() OVER (ORDER BY cases DESC NULLS LAST, area ASC NULLS LAST, doc_id, row_idx) AS rank, "
    "doc_id, row_idx, area, cases FROM bulletin_rows"
)


# ---- numbers and times -------------------------------------------------------


def measure_numbers(spark: SparkSession, folder: str) -> DataFrame:
    df = bulletin(spark, folder)
    return df.select(
        "doc_id",
        "row_idx",
        extract_number("year_text").alias("year_num"),
        extract_number("arrivals_text").alias("arrivals"),
        extract_number("departures_text").alias("departures"),
        extract_number("balance_text").alias("balance"),
    )


MEASURE_NUMBERS_SQL = (
    "SELECT doc_id, row_idx, " + extract_number_sql("year_text") + " AS year_num, "
    + extract_number_sql("arrivals_text") + " AS arrivals, " + extract_number_sql("departures_text")
    + " AS departures, " + extract_number_sql("balance_text") + " AS balance FROM bulletin_rows"
)


def arrivals_as_number(spark: SparkSession, folder: str) -> DataFrame:
    return bulletin(spark, folder).select("doc_id", "row_idx", to_number("arrivals_text").alias("arrivals"))


ARRIVALS_AS_NUMBER_SQL = (
    "SELECT doc_id, row_idx, " + to_number_sql("arrivals_text") + " AS arrivals FROM bulletin_rows"
)


def period_times(spark: SparkSession, folder: str) -> DataFrame:
    """Period text read as timestamps; one value that fits no format fails the job."""
    df = bulletin(spark, folder)
    return df.select("doc_id", "row_idx", parse_time("period_text", "period_text").alias("ds"))


# ---- checks -----------------------------------------------------------------

PROFILE_COLUMNS = [
    "year_text", "area", "category", "arrivals_text", "departures_text", "balance_text",
    "cases", "weight_kg", "result",
]
TEXT_COLUMNS = ["year_text", "area", "category", "arrivals_text", "departures_text", "balance_text"]


def column_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return checks.numeric_profile(bulletin(spark, folder), PROFILE_COLUMNS)


def _profile_sql() -> str:
    parts = []
    for c in PROFILE_COLUMNS:
        if c in TEXT_COLUMNS:
            numeric = "coalesce(" + numeric_text_sql(c) + ", false)"
        elif c == "cases":
            numeric = c + " IS NOT NULL"
        else:
            numeric = "(" + c + " IS NOT NULL AND NOT isnan(" + c + ") AND NOT isinf(" + c + "))"
        parts.append(
            "SELECT '" + c + "' AS column_name, count(*) FILTER (WHERE NOT " + blank_sql(c) + ") AS n_nonblank, "
            "count(*) FILTER (WHERE " + numeric + ") AS n_numeric FROM bulletin_rows"
        )
    return (
        "SELECT column_name, n_nonblank, n_numeric, n_nonblank > 0 AND n_numeric >= 0.8 * n_nonblank AS numeric, "
        "n_numeric >= 1 AS any_numeric FROM (" + " UNION ALL ".join(parts) + ")"
    )


COLUMN_NUMERIC_PROFILE_SQL = _profile_sql()


def text_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.infer_column_types(bulletin(spark, folder), TEXT_COLUMNS)


def _types_sql() -> str:
    parts = [
        "SELECT '" + c + "' AS column_name, count(" + c + ") AS n_values, count(*) FILTER (WHERE coalesce("
        + numeric_text_sql(c) + ", false)) AS n_numeric FROM bulletin_rows"
        for c in TEXT_COLUMNS
    ]
    return (
        "SELECT column_name, CASE WHEN n_values > 0 AND n_values = n_numeric THEN 'double' ELSE 'string' END AS type, "
        "n_values, n_numeric FROM (" + " UNION ALL ".join(parts) + ")"
    )


TEXT_COLUMN_TYPES_SQL = _types_sql()


def year_arrivals_plottable(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: can year_text against arrivals_text be charted?"""
    return checks.check_plottable(bulletin(spark, folder), "doc_id", "year_text", "arrivals_text")


YEAR_ARRIVALS_PLOTTABLE_SQL = (
    "SELECT doc_id, count(*) AS n_rows, count(*) FILTER (WHERE " + blank_sql("year_text") + ") AS n_blank_x, "
    "count(*) FILTER (WHERE " + blank_sql("arrivals_text") + ") AS n_blank_y, "
    "count(*) FILTER (WHERE " + extract_number_sql("arrivals_text") + " IS NOT NULL) AS n_numeric_y, "
    "count(*) FILTER (WHERE " + blank_sql("year_text") + ") = 0 AND count(*) FILTER (WHERE "
    + blank_sql("arrivals_text") + ") = 0 AND count(*) FILTER (WHERE " + extract_number_sql("arrivals_text")
    + " IS NOT NULL) >= 1 AS plottable FROM bulletin_rows GROUP BY doc_id"
)


# ---- descriptive statistics ----------------------------------------------------

DESCRIBED = ["cases", "weight_kg", "result"]


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Nine exact statistics of cases, weight and result."""
    return aggregate.describe(bulletin(spark, folder), DESCRIBED, exact=True)


def describe_measures_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same nine statistics with sketch quantiles for very large columns."""
    return aggregate.describe(bulletin(spark, folder), DESCRIBED, exact=False)


def _describe_sql() -> str:
    stats = [
        ("max", "max({v})"), ("min", "min({v})"), ("mean", "avg({v})"), ("std", "stddev_samp({v})"),
        ("variance", "var_samp({v})"), ("median", "quantile_cont({v}, 0.5)"),
        ("q1", "quantile_cont({v}, 0.25)"), ("q3", "quantile_cont({v}, 0.75)"),
        ("iqr", "quantile_cont({v}, 0.75) - quantile_cont({v}, 0.25)"),
    ]
    rows = []
    for i, (name, expr) in enumerate(stats):
        cols = ", ".join(
            "CAST(" + expr.format(v=no_nan_sql(c)) + " AS DOUBLE) AS " + c for c in DESCRIBED
        )
        rows.append("SELECT " + str(i + 1) + " AS ord, '" + name + "' AS stat, " + cols + " FROM bulletin_rows")
    return " UNION ALL ".join(rows)


DESCRIBE_MEASURES_SQL = _describe_sql()


# ---- chart data -------------------------------------------------------------


def balance_line(spark: SparkSession, folder: str) -> DataFrame:
    """Line data per document: balance by year in row order."""
    return charts.line_series(bulletin(spark, folder), "doc_id", "row_idx", "year_text", "balance_text")


BALANCE_LINE_SQL = (
    "WITH b AS (SELECT doc_id, row_idx, year_text, balance_text, "
    "row_number() OVER (PARTITION BY doc_id ORDER BY row_idx) - 1 AS pos FROM bulletin_rows), "
    "f AS (SELECT doc_id, bool_and(" + to_number_sql("year_text") + " IS NOT NULL) AS numeric_x FROM bulletin_rows GROUP BY doc_id) "
    "SELECT b.doc_id, b.row_idx, b.pos, CASE WHEN f.numeric_x THEN " + to_number_sql("b.year_text")
    + " ELSE CAST(b.pos AS DOUBLE) END AS x, b.year_text AS x_label, " + extract_number_sql("b.balance_text")
    + " AS y FROM b JOIN f USING (doc_id)"
)


def write_bars(rows: DataFrame, out: str) -> DataFrame:
    """Arrivals bars of every row; the lowest and highest bar per area are written to ``out``/extent."""
    bars = charts.bar_series(rows, ["doc_id", "row_idx"], "area", "arrivals_text")
    charts.bar_extent(bars).write.parquet(f"{out}/extent")
    return bars


def arrivals_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bar data of arrivals by area, one bar per row; their visible extent goes to a new run folder."""
    return write_bars(bulletin(spark, folder), run_dir(spark, f"arrivals_bars/{folder_tag(folder)}"))


ARRIVALS_BARS_SQL = (
    "SELECT doc_id, row_idx, area AS x, " + extract_number_sql("arrivals_text") + " AS height FROM bulletin_rows"
)


def arrivals_departures_points(spark: SparkSession, folder: str) -> DataFrame:
    return charts.scatter_points(bulletin(spark, folder), ["doc_id", "row_idx"], "arrivals_text", "departures_text")


ARRIVALS_DEPARTURES_POINTS_SQL = (
    "SELECT * FROM (SELECT doc_id, row_idx, " + extract_number_sql("arrivals_text") + " AS x, "
    + extract_number_sql("departures_text") + " AS y FROM bulletin_rows) WHERE x IS NOT NULL AND y IS NOT NULL"
)


def weight_pie(spark: SparkSession, folder: str) -> DataFrame:
    """Pie slices of total weight per category."""
    return charts.pie_shares(group_sum(spark, folder), "category", "weight_kg_sum")


def arrivals_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return charts.histogram(bulletin(spark, folder), "arrivals_text", bins=10)


ARRIVALS_HISTOGRAM_SQL = (
    "WITH v AS (SELECT " + extract_number_sql("arrivals_text") + " AS v FROM bulletin_rows), "
    "v2 AS (SELECT v FROM v WHERE v IS NOT NULL), "
    "b0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v2), "
    "b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
    "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL), "
    "c AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 10.0)) AS INTEGER) + 1, 10) AS bin, count(*) AS n "
    "FROM v2, b GROUP BY 1), "
    "layout AS (SELECT CAST(g.bin AS INTEGER) AS bin, lo, hi FROM b, (SELECT unnest(range(1, 11)) AS bin) g) "
    "SELECT layout.bin, lo + (layout.bin - 1) * ((hi - lo) / 10.0) AS lo, lo + layout.bin * ((hi - lo) / 10.0) AS hi, "
    "coalesce(c.n, 0) AS n FROM layout LEFT JOIN c USING (bin)"
)


def arrivals_grid(spark: SparkSession, folder: str) -> DataFrame:
    """200 prediction points over arrivals, from the smallest to the largest plus 10."""
    from kpiforge.operators.series import prediction_grid

    x = bulletin(spark, folder).select(extract_number("arrivals_text").alias("x"))
    bounds = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    return prediction_grid(bounds, [], 200, 10.0)


ARRIVALS_GRID_SQL = (
    "WITH b AS (SELECT min(x) AS lo, max(x) AS hi FROM (SELECT " + extract_number_sql("arrivals_text")
    + " AS x FROM bulletin_rows)) SELECT CAST(k AS INTEGER) AS point, lo + k * (hi + 10.0 - lo) / 199.0 AS x "
    "FROM b, (SELECT unnest(range(0, 200)) AS k) g WHERE lo IS NOT NULL"
)


def category_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per area and category value, one zero-filled count column per category in sorted order."""
    return aggregate.group_by(bulletin(spark, folder), ["area"], [("category", "count_categories")])


WEIGHT_PIE_SQL = (
    "WITH s AS (" + GROUP_SUM_SQL + "), t AS (SELECT sum(weight_kg_sum) AS total FROM s) "
    "SELECT coalesce(category, '') AS label, weight_kg_sum AS value, "
    "CASE WHEN t.total <> 0 THEN round(100.0 * weight_kg_sum / t.total, 1) END AS pct, t.total AS total, "
    "coalesce(category, '') || ' (' || format('{:,}', CAST(round(weight_kg_sum, 0) AS BIGINT)) || ')' AS legend "
    "FROM s, t"
)

PERIOD_TIMES_SQL = (
    "WITH p AS (SELECT doc_id, row_idx, regexp_replace(period_text, '^\\s+|\\s+$', '', 'g') AS t FROM bulletin_rows) "
    "SELECT doc_id, row_idx, CAST(coalesce(try_strptime(t, '%Y'), try_strptime(t, '%Y-%m-%d'), "
    "try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) AS ds FROM p"
)
