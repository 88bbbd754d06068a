"""A CSV file gives the same grid however it is divided for reading."""

import random

import pytest
from kpiforge.sources.large_csv import read_csv_file


def test_empty_file(spark, tmp_path):
    (tmp_path / "none.csv").write_bytes(b"\n\n")
    assert read_csv_file(spark, str(tmp_path / "none.csv")).count() == 0
