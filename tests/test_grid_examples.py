"""Worked header examples and table recovery on small hand-made grids."""

from __future__ import annotations

import pytest

from kpiforge.operators import recover

SCHEMA = "doc_id long, table_idx int, row_idx long, ext string, cells array<struct<text:string,num:double>>"


def grid_df(spark, rows, ext="csv"):
    data = [(1, 0, i, ext, [{"text": c, "num": None} for c in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("rows,depth,names", [
    ([["name", "qty", "qty"], ["pen", "1", "2"]], 1, ["name", "qty", "qty_1"]),
    ([["", "Sales", "Sales"], ["zone", "low", "high"], ["north", "1", "2"]], 2,
     ["Columna_0_zone", "Sales_low", "Sales_high"]),
    ([["zone", "2023", "2024"], ["north", "1", "2"]], 1, ["zone", "2023", "2024"]),
    ([["Sales", "", ""], ["zone", "2023", "2024"], ["north", "1", "2"]], 1, ["Sales", "Columna_1", "Columna_2"]),
    ([["name", ""], ["pen", "1"], ["ink", "2"]], 0, None),
])
def test_header_examples(spark, rows, depth, names):
    rec = recover.Recovered(grid_df(spark, rows))
    assert [r.depth for r in rec.depths.collect()] == [depth]
    got = [r.name for r in rec.names.orderBy("col_pos").collect()]
    assert got == (names or [])


def test_title_blank_rows_and_edge_columns(spark):
    rows = [
        ["", "Informe anual", "", "", ""],
        ["", "", "", "", ""],
        ["", "Zona", "", "Casos", "Peso"],
        ["", "Norte", "", "1,234", "5"],
        ["", "Sur", "", "-", "7"],
        ["", " ", "", "", ""],
        ["", "Nota", "", "", ""],
    ]
    rec = recover.Recovered(grid_df(spark, rows))
    block = rec.blocks.first()
    assert (block.first_row, block.last_row, block.n_rows, block.first_col, block.last_col) == (2, 4, 3, 1, 4)
    cat = rec.catalog().first()
    assert list(cat.columns) == ["Zona", "Columna_1", "Casos", "Peso"]
    assert (cat.n_rows, cat.n_cols) == (2, 4)
    cells = {(r.row_idx, r.column_name): (r.text, r.num) for r in rec.cells().collect()}
    assert cells[(3, "Casos")] == (None, 1234.0)
    assert cells[(4, "Casos")] == (None, 0.0)
