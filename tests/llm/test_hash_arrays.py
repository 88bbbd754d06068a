"""Counts come back from the arrays as they went in."""

import numpy as np

from kpiforge.llm.hash_arrays import HashArrays, with_arrays


def test_counts_over_32_bits(spark, tmp_path):
    rows = [(-5, 1), (3, 2**32 + 5), (9, 2**40)]
    table = spark.createDataFrame(rows, "key long, c long").coalesce(1)
    assert with_arrays(table, str(tmp_path), ["c"]).count() == 3
    found = HashArrays(str(tmp_path), 1).find(np.array([-5, 0, 3, 9]))
    assert found[:, 0].tolist() == [1, 0, 2**32 + 5, 2**40]
