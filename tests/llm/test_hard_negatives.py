"""Hard negatives equal those found by comparing every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, score string, part int"


def compared_with_all(rows, positives=5, negatives=10):
    able = [(i, [int(np.floor(np.float64(x) * 256)) for x in v], label) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, va, la in able:
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(va, v)), i, label) for i, v, label in able if i != a)
        for s, p, _ in [x for x in scored if x[2] == la][:positives]:
            fit = [(i, -t) for t, i, label in scored if label != la and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out += [(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_comparison_with_all(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 12))
    rows = [(i, [float(np.float32(x)) for x in (centres[i % 6] + rng.normal(size=12) * 0.5) / 4], int(rng.integers(4)), "x", 3) for i in range(400)]
    rows += [(500 + i, rows[0][1], i % 3, "x", 3) for i in range(60)]  # copies: ties in score
    rows += [(600, None, 1, "", 0), (610, [1.0], None, "", 0), (620, [None] * 12, 1, "", 0), (630, [float("nan")] * 12, 1, "", 0),
             (640, [float("inf")] * 12, 1, "", 0), (650, [], 1, "", 0), (660, [0.0] * 12, 2, "", 0), (670, [0.5], 2, "", 0)]
    got = hn.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(5), F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == compared_with_all(rows)


def test_bounds_skip_rows():
    rng = np.random.default_rng(7)
    points = np.floor(np.repeat(rng.normal(size=(20, 8)) * 100, 20, axis=0) + rng.normal(size=(400, 8)) * 3)
    anchors, labels = points[::10], np.arange(400) % 2
    walk = hn.Walk(list(range(40)), np.arange(0, 400, 10), labels[::10], anchors, [[hn.Best(3)] for _ in range(40)], False)
    order = rng.permutation(400)
    for some in np.array_split(order, 8):  # the first batch sets what the others have to beat
        walk.score(some, labels[some], points[some])
    assert walk.scored < 40 * 200 * 0.6
    assert len(walk.order) == 40 and all(walk.order.index(p) < walk.order.index(i) for i, p in enumerate(walk.parent) if p >= 0)


def test_small_tables(spark):
    none = spark.createDataFrame([], ROWS)
    assert hn.hard_negatives(none, F.col("id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(10, [1.0], 1, "", 0)] * 2, ROWS)
    assert hn.hard_negatives(one, F.col("id") % 10 == 0).count() == 0
