"""The spread grouped apply keeps every key's rows together, also across Arrow batches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from kpiforge.operators.grouped import spread_apply


def test_groups_are_whole_across_batches(spark):
    big = spark.range(0, 25_000).select(F.lit(1).cast("long").alias("k"), F.col("id").cast("double").alias("v"))
    small = spark.range(0, 3).select(F.lit(2).cast("long").alias("k"), F.col("id").cast("double").alias("v"))
    many = spark.range(0, 500).select((F.col("id") % 97 + 10).alias("k"), F.col("id").cast("double").alias("v"))
    df = big.unionByName(small).unionByName(many)

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "s": [pdf["v"].sum()]})

    got = {r.k: (r.n, r.s) for r in spread_apply(df, "k", summary, "k long, n long, s double", slots=3).collect()}
    want = {r.k: (r.n, r.s) for r in df.groupBy("k").agg(F.count("*").alias("n"), F.sum("v").alias("s")).collect()}
    assert got == want


def test_every_task_gets_its_share_of_the_keys(spark):
    df = spark.range(0, 1200).select(F.col("id").alias("k"))

    def own(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[["k"]]

    dealt = spread_apply(df, "k", own, "k long", slots=12).groupBy(F.spark_partition_id()).count()
    sizes = [r["count"] for r in dealt.collect()]
    assert len(sizes) == 12 and max(sizes) < 150
