"""Laws the operators keep whatever the data: partitions, idempotence, totals and repartitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.functions import extract_number, to_number
from kpiforge.operators import charts, filters
from kpiforge.operators.ordering import global_rank, positions_within
from kpiforge.plans import bulletin

# Dirty numbers and the first number found in each.
EXTRACT_CASES = [
    (" 1,064,298 ", 1064298.0), ("-3,502", -3502.0), ("2022?", 2022.0), ("45.67!", 45.67), ("A-12", -12.0),
    ("1234,567", 123.0), ("12,5", 12.0), ("1.234,56", 1.234), ("1.2.3", 1.2), (".5", 0.5), ("007", 7.0),
    ("1e5", 1.0), ("-", None), ("abc", None), ("", None), (None, None), ("—", None), ("1.234.567", 1.234),
]


def test_extract_number_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in EXTRACT_CASES], "t string")
    got = [r[0] for r in df.select(extract_number("t")).collect()]
    assert got == [v for _, v in EXTRACT_CASES]


def test_to_number_is_whole_value(spark):
    cases = [(" 12 ", 12.0), ("1,234", None), ("", None), ("-", None), ("+1.5e3", 1500.0), (".5", 0.5), ("5.", 5.0),
             ("1.2.3", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [v for _, v in cases]


@pytest.mark.parametrize("pattern,case_sensitive", [(".TOTAL", False), (r"\.total", True), ("ñ|é", False)])
def test_contains_and_not_contains_partition(spark, odd_dir, pattern, case_sensitive):
    rows = bulletin.bulletin(spark, odd_dir)
    kept = filters.filter_contains(rows, "area", pattern, case_sensitive)
    dropped = filters.filter_not_contains(rows, "area", pattern, case_sensitive)
    assert kept.count() + dropped.count() == rows.count()
    assert kept.unionAll(dropped).exceptAll(rows).count() == 0


def test_equality_operators_partition(spark, odd_dir):
    rows = bulletin.bulletin(spark, odd_dir)
    eq = filters.filter_equality(rows, "category", "==", "ESPECIES SILVESTRES")
    ne = filters.filter_equality(rows, "category", "!=", "ESPECIES SILVESTRES")
    assert eq.count() + ne.count() == rows.count()


def test_accented_letters_ignore_case(spark):
    df = spark.createDataFrame([("ÑEQUE",), ("ñeque",), ("neque",)], "area string")
    assert filters.filter_contains(df, "area", "ñ", case_sensitive=False).count() == 2


def test_drop_duplicates_is_idempotent(spark, odd_dir):
    rows = bulletin.bulletin(spark, odd_dir)
    keys, order = ["area", "year_text", "category"], ["doc_id", "row_idx"]
    once = filters.drop_duplicates(rows, keys, order)
    twice = filters.drop_duplicates(once, keys, order)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_histogram_counts_every_value(spark, odd_dir):
    rows = bulletin.bulletin(spark, odd_dir)
    bins = charts.histogram(rows, "arrivals_text").collect()
    n = rows.where(extract_number("arrivals_text").isNotNull()).count()
    assert len(bins) == 10 and sum(b.n for b in bins) == n


def test_constant_histogram_spans_half_units(spark):
    df = spark.createDataFrame([("7",), ("7",), ("x",)], "v string")
    bins = charts.histogram(df, "v").orderBy("bin").collect()
    assert (bins[0].lo, bins[-1].hi) == (6.5, 7.5) and sum(b.n for b in bins) == 2


def test_ranks_survive_repartitioning(spark, odd_dir):
    rows = bulletin.bulletin(spark, odd_dir).select("doc_id", "row_idx", "area", "cases")
    order = [F.col("cases").desc_nulls_last(), F.col("area").asc_nulls_last(), "doc_id", "row_idx"]
    a = global_rank(rows, order).select("rank", "doc_id", "row_idx")
    b = global_rank(rows.repartition(7), order).select("rank", "doc_id", "row_idx")
    assert a.exceptAll(b).count() == 0
    ranks = sorted(r[0] for r in a.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_positions_within_groups_are_dense(spark, odd_dir):
    rows = bulletin.bulletin(spark, odd_dir).select("doc_id", "row_idx")
    pos = positions_within(rows, ["doc_id"], ["row_idx"])
    check = pos.groupBy("doc_id").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count("*").alias("n"))
    assert check.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)).count() == 0


def test_category_count_columns_match_a_crosstab(spark, odd_dir):
    got = bulletin.category_counts_by_area(spark, odd_dir).toPandas().set_index("area").sort_index()
    pdf = bulletin.bulletin(spark, odd_dir).toPandas()
    want = pdf.dropna(subset=["category"]).groupby(["area", "category"]).size().unstack(fill_value=0)
    want = want.reindex(sorted(pdf["area"].dropna().unique()), fill_value=0).sort_index()
    assert list(got.columns) == sorted(want.columns)
    assert (got[sorted(want.columns)].values == want[sorted(want.columns)].values).all()


def test_jobs_fail_instead_of_returning_partial_rows(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from kpiforge.functions import parse_time, strict_number
    from kpiforge.plans.kpi import period_results

    bad_period = spark.createDataFrame([("2022",), ("15/03/2022",), ("marzo",)], "p string")
    with pytest.raises((CapturedException, PySparkException), match="period_text"):
        bad_period.select(parse_time("p", "period_text")).collect()
    good = spark.createDataFrame([(" 2022 ",), ("2022-03-15 08:30:00",), (None,)], "p string")
    assert [r[0] for r in good.select(parse_time("p", "period_text")).collect()] == [
        dt.datetime(2022, 1, 1), dt.datetime(2022, 3, 15, 8, 30), None]
    with pytest.raises((CapturedException, PySparkException), match="arrivals"):
        spark.createDataFrame([("12",), ("1,234",)], "a string").select(strict_number("a", "arrivals")).collect()
    rows = spark.createDataFrame(
        [(1, 0, "sin año", "Norte", 5.0), (1, 1, "2021", ".TOTAL", None)],
        "doc_id long, row_idx long, year_text string, area string, result double",
    )
    with pytest.raises((CapturedException, PySparkException), match="year"):
        period_results(rows).collect()


def test_describe_edge_columns(spark):
    from kpiforge.operators.aggregate import describe

    df = spark.createDataFrame(
        [(1.0, None, 2.0), (None, None, 4.0), (float("nan"), None, 6.0), (None, None, 8.0)],
        "one double, none double, four double",
    )
    out = {r.stat: r for r in describe(df, ["one", "none", "four"]).collect()}
    assert sorted(out) == sorted(["max", "min", "mean", "std", "variance", "median", "q1", "q3", "iqr"])
    assert out["max"].one == 1.0 and out["median"].one == 1.0 and out["std"].one is None and out["variance"].one is None
    assert all(out[s].none is None for s in out)
    assert (out["q1"].four, out["median"].four, out["q3"].four, out["iqr"].four) == (3.5, 5.0, 6.5, 3.0)
