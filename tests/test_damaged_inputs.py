"""Damaged or unusual input costs its own rows only, and results don't depend on the session's time zone."""

from __future__ import annotations

import datetime
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F
from kpiforge.operators import filters, models


def test_graphs_that_hold_no_nodes(spark):
    rows = [(i, g) for i, g in enumerate(['"[]"', '"[[]]"', "broken", None])]
    assert models.saved_model_nodes(spark.createDataFrame(rows, "model_id long, graph string")).count() == 0


def test_literals_stay_text_for_text_columns(spark):
    df = spark.createDataFrame([("2020",), ("2021",)], "year_text string")
    assert filters.filter_typed_literal(df, "year_text", "==", "2020").count() == 1
