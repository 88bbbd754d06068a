"""Distributed table recovery against the brute-force rules, grid by grid."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import recover
from kpiforge.tables import read_table
from tests.grid_rules import clean, recover_all


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    grid = read_table(spark, folder, "grid_rows")
    return grid, recover_all(grid.toPandas())


def test_clean_cell_examples(spark):
    rows = [(" 1,064,298 ",), ("-3,502",), ("2022?",), ("1234,567",), ("12,5",), ("1.234,56",),
            ("1.2.3",), (".5",), ("007",), ("1e5",), ("-",), ("abc",), ("",), (None,), ("1.234.567",)]
    df = spark.createDataFrame(rows, "t string").selectExpr("named_struct('text', t, 'num', CAST(NULL AS DOUBLE)) AS c")
    got = [tuple(r[0]) for r in df.select(recover.F.transform(recover.F.array("c"), recover.clean_cell)[0]).collect()]
    want = [clean((r[0], None)) for r in rows]
    assert got == want


def test_main_block(case):
    grid, ref = case
    got = {(r.doc_id, r.table_idx): (r.first_row, r.last_row, r.n_rows, r.first_col, r.last_col)
           for r in recover.main_block(grid).collect()}
    want = {k: v["block"] for k, v in ref.items() if v["block"] is not None}
    assert got == want


def test_header_depth(case):
    grid, ref = case
    got = {(r.doc_id, r.table_idx): r.depth for r in recover.header_depth(grid).collect()}
    want = {k: v["depth"] for k, v in ref.items() if v["block"] is not None}
    assert got == want


def test_names(case):
    grid, ref = case
    rec = recover.Recovered(grid)
    got = {}
    for r in rec.names.collect():
        got.setdefault((r.doc_id, r.table_idx), {})[r.col_pos] = (r.original, r.name)
    want = {}
    for k, v in ref.items():
        if v.get("names") is not None:
            want[k] = {j: (v["flat"][j], v["names"][j]) for j in range(len(v["names"]))}
    assert got == want


def test_body_cells_and_catalog(case):
    grid, ref = case
    rec = recover.Recovered(grid)
    got = sorted(
        (r.doc_id, r.table_idx, r.row_idx, r.col_pos, r.column_name, r.text,
         None if r.num is None or math.isnan(r.num) else r.num)
        for r in rec.cells().collect()
    )
    want = sorted(
        (k[0], k[1], row, j, name, text, None if num is None or math.isnan(num) else num)
        for k, v in ref.items() if v.get("body")
        for row, j, name, text, num in v["body"]
    )
    assert got == want
    cat = {(r.doc_id, r.table_idx): (list(r.columns), r.n_rows, r.n_cols) for r in rec.catalog().collect()}
    want_cat = {}
    for k, v in ref.items():
        if v.get("names") and v.get("body"):
            n_body = len(v["body"]) // len(v["names"])
            want_cat[k] = (v["names"], n_body, len(v["names"]))
    assert cat == want_cat


def test_rows_of_one_grid_are_spread(spark, monkeypatch):
    """A grid longer than a chunk isn't gathered in one task, and chunks leave the result as it is."""
    rows = [(1, 0, i, "csv", [("Zona" if i == 0 else f"z{i}", None), ("Casos" if i == 0 else None, float(i) if i else None), (None, 2.0 if i else None)]) for i in range(60)]
    grid = spark.createDataFrame(rows, "doc_id long, table_idx int, row_idx long, ext string, cells array<struct<text:string,num:double>>")
    whole = sorted(recover.promote_table(grid).collect())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    monkeypatch.setattr(recover, "CHUNK_BITS", 2)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        body = recover.Recovered(grid).rows()
        assert body.select(F.spark_partition_id()).distinct().count() > 1
        assert sorted(recover.promote_table(grid).collect()) == whole and len(whole) > 59
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_of_one_run_are_spread(spark, monkeypatch):
    """The block of a long run is found without gathering the run, and whole rows go to more tasks when there are more."""
    rows = [(1, 0, i, "csv", [(None if i < 6 else f"z{i}", 1.0), (None, 2.0)]) for i in range(60)] + [(2, 0, i, "csv", [("a", None)]) for i in range(3)]
    grid = spark.createDataFrame(rows, "doc_id long, table_idx int, row_idx long, ext string, cells array<struct<text:string,num:double>>")
    whole = sorted(recover.unique_names(grid).collect())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    monkeypatch.setattr(recover, "CHUNK_BITS", 2)
    monkeypatch.setattr(recover, "ROWS_PER_TASK", 5)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        numbered = recover._numbered_rows(grid, recover._tasks(grid))
        assert numbered.rdd.getNumPartitions() == 13
        run = recover._candidates(numbered).where("doc_id = 1")
        assert run.count() == 54 and run.select(F.spark_partition_id()).distinct().count() > 1
        assert {tuple(r)[:5] for r in recover.main_block(grid).collect()} == {(1, 0, 6, 59, 54), (2, 0, 0, 2, 3)}
        assert sorted(recover.unique_names(grid).collect()) == whole and whole
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
