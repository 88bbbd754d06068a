"""Plan shape: filters reach the scan, scalar work stays in the JVM, no single-partition windows."""

from __future__ import annotations

from kpiforge.plans import bulletin, kpi


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, mid_dir):
    text = plan_text(bulletin.positive_weight(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(weight_kg), GreaterThan(weight_kg,0.0)]" in text
    text = plan_text(bulletin.keep_area_year_cases(spark, mid_dir))
    assert "ReadSchema: struct<year_text:string,area:string,cases:bigint>" in text


def test_scalar_operators_have_no_python(spark, mid_dir):
    for job in (bulletin.measure_numbers, bulletin.recovered_measures, bulletin.arrivals_as_number,
                bulletin.column_numeric_profile, kpi.kpi_period_results, kpi.kpi_area_year_totals):
        text = plan_text(job(spark, mid_dir))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_ranked_outputs_avoid_unpartitioned_windows(spark, mid_dir):
    df = bulletin.rows_by_cases(spark, mid_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    for line in text.splitlines():
        if "Window" in line and "row_number()" in line:
            assert "_range_part" in line
