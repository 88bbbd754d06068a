"""Cell cleaning, blank flags, row profiles and schema matching against plain-Python rules."""

from __future__ import annotations

import math

import pytest

from kpiforge.operators import aggregate
from kpiforge.plans import bulletin
from tests.grid_rules import blank


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_sketch_quartiles_rank_within_one_percent(spark, mid_dir):
    rows = bulletin.bulletin(spark, mid_dir)
    approx = {r.stat: r for r in aggregate.describe(rows, ["cases", "weight_kg", "result"], exact=False).collect()}
    pdf = rows.toPandas()
    for c in ("cases", "weight_kg", "result"):
        vals = sorted(v for v in pdf[c].tolist() if v is not None and not (isinstance(v, float) and math.isnan(v)))
        n = len(vals)
        for stat, p in (("median", 0.5), ("q1", 0.25), ("q3", 0.75)):
            q = approx[stat][c]
            assert q in vals
            lo = vals.index(q)
            hi = n - 1 - vals[::-1].index(q)
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, stat)
        assert math.isclose(approx["iqr"][c], approx["q3"][c] - approx["q1"][c], abs_tol=1e-9)
