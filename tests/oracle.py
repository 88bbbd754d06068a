"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (2, float(f"{float(v):.9g}"))
    return (4, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    a, b = rows_of(got), rows_of(want)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == 2 and v[0] == 2:
                assert math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
