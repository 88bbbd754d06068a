"""Cases scored by models that haven't seen them, and forecasts compared on held-out points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.operators import classify, forecast
from kpiforge.plans import series

CASES = "case_id long, area string, n double, outcome string"


def scores(df):
    rows = classify.score_unseen(df, "case_id", "outcome", ["area"], ["n"]).collect()
    assert all(0 < r.confidence <= 1 for r in rows)
    return {r.case_id: (r.is_open, r.predicted, round(r.confidence, 6)) for r in rows}


def test_no_case_is_judged_by_its_own_outcome(spark):
    # Areas of one case each: only a model that has seen the case could know its outcome.
    rng = np.random.default_rng(5)
    rows = [(i, f"only {i}", None if i % 7 == 0 else 1.0, str(rng.choice(["A", "B"]))) for i in range(400)]
    rows += [(1000, None, float("nan"), None), (1001, "new", None, None)]
    df = spark.createDataFrame(rows, CASES)
    found = scores(df)
    right = np.mean([found[i][1] == outcome for i, _, _, outcome in rows if outcome])
    assert right < 0.65 and found[1000][0] and not found[1][0]
    assert scores(df.repartition(7, "n").orderBy(F.desc("case_id"))) == found


def test_few_cases(spark):
    two = scores(spark.createDataFrame([(1, "a", 1.0, "X"), (2, "b", 2.0, "X"), (3, "c", None, None)], CASES))
    assert {v[:2] for v in two.values()} == {(False, "X"), (True, "X")}
    with pytest.raises(ValueError, match="at least 2"):
        scores(spark.createDataFrame([(1, "a", 1.0, "X"), (3, "c", None, None)], CASES))


def test_many_levels(spark):
    """A column with very many levels keeps its rows small."""
    df = spark.range(300_000).select(F.col("id").alias("case_id"), F.concat(F.lit("a"), "id").alias("area"), F.lit(1.0).alias("n"))
    vectors = classify.with_sparse_features(df, ["area"], ["n"]).select("features").take(2)
    assert all(v.features.size == 300_001 and len(v.features.indices) == 2 for v in vectors)


def test_forecasts_on_held_out_points(spark, small_dir):
    points = spark.read.parquet(f"{small_dir}/series_points.parquet")
    got = series.series_forecast_comparison(spark, small_dir).toPandas()
    means = points.where("y IS NOT NULL AND NOT isnan(y)").groupBy("series_id", "ds").agg(F.avg("y").alias("y")).toPandas()
    want = {}
    for key, rows in means.sort_values("ds").groupby("series_id"):
        n = len(rows)
        if n < 12:
            continue
        x, y, cut = rows.ds.astype("datetime64[us]").astype("int64").to_numpy() / 86400e6, rows.y.to_numpy(), n - n // 5
        mid = x[:cut].mean()
        b = ((x[:cut] - mid) * (y[:cut] - y[:cut].mean())).sum() / ((x[:cut] - mid) ** 2).sum()
        want[key] = n // 5, np.abs(y[cut:] - (y[:cut].mean() + b * (x[cut:] - mid))).mean()
    assert set(got.series_id) == set(want) and len(got) == 3 * len(want)
    assert (got.mae >= 0).all() and np.isfinite(got.mae).all()
    for r in got[got.method == "linear"].itertuples():
        assert r.n_test == want[r.series_id][0] and r.mae == pytest.approx(want[r.series_id][1], rel=1e-6)
    best = got[got.best].set_index("series_id")
    assert len(best) == len(want) and (got.groupby("series_id").mae.min() == best.mae.sort_index()).all()


def test_held_out_values_change_no_prediction(spark):
    days = [(1, i, 10.0 + i % 5 + 0.1 * i) for i in range(60)]
    later = lambda change: [(k, i, y + (change if i >= 48 else 0)) for k, i, y in days]
    error = []
    for change in (0.0, 1e6):
        df = spark.createDataFrame(later(change), "k long, i int, y double").select("k", F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(i)").alias("ds"), "y")
        error.append({r.method: r.mae for r in forecast.compare_forecasts(df, "k", "ds", "y").collect()})
    # All predictions lie below the raised values, so each error grows by the change less twice what was predicted too high.
    assert all(abs(error[1][m] - 1e6) < 50 for m in error[0]) and len(error[0]) == 3
