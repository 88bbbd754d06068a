"""Case jobs: label checks and scores against SQL, the worked scoring example, and model laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import classify
from tests.oracle import assert_same


def test_scores_of_worked_example(spark):
    pairs = spark.createDataFrame(
        [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "c")], "actual string, predicted string"
    )
    report = {r.label: (round(r.precision, 2), round(r.recall, 2), round(r.f1, 2), r.support)
              for r in classify.class_report(pairs).collect()}
    assert report == {"a": (100.0, 66.67, 80.0, 3), "b": (50.0, 50.0, 50.0, 2), "c": (0.0, 0.0, 0.0, 0)}
    metrics = {r.metric: round(r.value, 2) for r in classify.global_metrics(pairs).collect()}
    assert metrics == {
        "accuracy": 60.0, "macro_precision": 50.0, "macro_recall": 38.89, "macro_f1": 43.33,
        "weighted_precision": 80.0, "weighted_recall": 60.0, "weighted_f1": 68.0,
    }


def test_feature_slots_follow_columns_and_code_points(spark):
    rows = spark.createDataFrame([(1, "b", "x", 5), (2, None, "x", 6), (3, "B", None, 7)], "id int, p string, q string, n int")
    got = {r.id: r.features for r in classify.encode_features(rows, "id", ["p", "q"], ["n"]).collect()}
    assert got == {1: [0, 1, 0, 1, 0, 5], 2: [0, 0, 1, 1, 0, 6], 3: [1, 0, 0, 0, 1, 7]}


def test_columns_with_many_levels(spark):
    rows = spark.range(10_050).select("id", F.format_string("%05d", "id").alias("p"))
    wide = classify.encode_features(rows, "id", ["p"], ["id"]).where("id in (0, 10049)")
    got = {r.id: (r.n, r.at) for r in wide.select("id", F.size("features").alias("n"), F.array_position("features", 1.0).alias("at")).collect()}
    assert got == {0: (10_051, 1), 10_049: (10_051, 10_050)}
