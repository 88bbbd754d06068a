"""Bulletin jobs against SQL statements of their results, on the regular tables and on the odd copy."""

from __future__ import annotations

import pytest

from kpiforge.plans import bulletin, kpi
from tests.oracle import assert_same

CASES = [
    (bulletin.group_count, bulletin.GROUP_COUNT_SQL),
    (bulletin.group_count_distinct, bulletin.GROUP_COUNT_DISTINCT_SQL),
    (bulletin.group_sum, bulletin.GROUP_SUM_SQL),
    (bulletin.group_mean, bulletin.GROUP_MEAN_SQL),
    (bulletin.group_min, bulletin.GROUP_MIN_SQL),
    (bulletin.group_max, bulletin.GROUP_MAX_SQL),
    (bulletin.group_by_category_year, bulletin.GROUP_BY_CATEGORY_YEAR_SQL),
    (bulletin.merge_area_aggregates, bulletin.MERGE_AREA_AGGREGATES_SQL),
    (bulletin.keep_area_year_cases, bulletin.KEEP_AREA_YEAR_CASES_SQL),
    (bulletin.other_categories, bulletin.OTHER_CATEGORIES_SQL),
    (bulletin.positive_weight, bulletin.POSITIVE_WEIGHT_SQL),
    (bulletin.subtotal_rows, bulletin.SUBTOTAL_ROWS_SQL),
    (bulletin.without_total_pattern, bulletin.WITHOUT_TOTAL_PATTERN_SQL),
    (bulletin.typed_literal_counts, bulletin.TYPED_LITERAL_COUNTS_SQL),
    (bulletin.recovered_measures, bulletin.RECOVERED_MEASURES_SQL),
    (bulletin.first_per_area_year_category, bulletin.FIRST_PER_AREA_YEAR_CATEGORY_SQL),
    (bulletin.rows_by_cases, bulletin.ROWS_BY_CASES_SQL),
    (bulletin.measure_numbers, bulletin.MEASURE_NUMBERS_SQL),
    (bulletin.arrivals_as_number, bulletin.ARRIVALS_AS_NUMBER_SQL),
    (bulletin.column_numeric_profile, bulletin.COLUMN_NUMERIC_PROFILE_SQL),
    (bulletin.text_column_types, bulletin.TEXT_COLUMN_TYPES_SQL),
    (bulletin.year_arrivals_plottable, bulletin.YEAR_ARRIVALS_PLOTTABLE_SQL),
    (bulletin.describe_measures, bulletin.DESCRIBE_MEASURES_SQL),
    (bulletin.balance_line, bulletin.BALANCE_LINE_SQL),
    (bulletin.arrivals_bars, bulletin.ARRIVALS_BARS_SQL),
    (bulletin.arrivals_departures_points, bulletin.ARRIVALS_DEPARTURES_POINTS_SQL),
    (bulletin.arrivals_histogram, bulletin.ARRIVALS_HISTOGRAM_SQL),
    (bulletin.arrivals_grid, bulletin.ARRIVALS_GRID_SQL),
    (bulletin.weight_pie, bulletin.WEIGHT_PIE_SQL),
    (bulletin.period_times, bulletin.PERIOD_TIMES_SQL),
    (kpi.kpi_category_share, kpi.KPI_CATEGORY_SHARE_SQL),
    (kpi.kpi_trend, kpi.KPI_TREND_SQL),
    (kpi.kpi_trend_overlay, kpi.KPI_TREND_OVERLAY_SQL),
    (kpi.kpi_area_year_totals, kpi.KPI_AREA_YEAR_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_kpi_jobs_write_their_chart_data(spark, mid_dir, tmp_path):
    rows, read = bulletin.bulletin(spark, mid_dir), lambda name: spark.read.parquet(str(tmp_path / name))
    table = {r.area: r for r in kpi.write_category_share(rows, str(tmp_path / "share")).collect()}
    bars = {r.x: (r["rank"], r.height) for r in read("share/bars").collect()}
    assert bars == {a: (r["rank"], r.weight_kg_sum) for a, r in table.items()}
    assert read("share/pie").count() == len(table)

    kpi.write_trend(rows, str(tmp_path / "trend"))
    assert read("trend/description").count() == 9
    assert read("trend/balance_line").count() == rows.count()

    heights = {}
    for r in bulletin.write_bars(rows, str(tmp_path / "bars")).collect():
        heights.setdefault(r.x, []).append(r.height)
    known = {x: [h for h in hs if h is not None] or [None] for x, hs in heights.items()}
    assert {r.x: (r.low, r.high) for r in read("bars/extent").collect()} == {x: (min(h), max(h)) for x, h in known.items()}
