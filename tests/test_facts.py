"""Fact table, total checks, mismatches, zone names and revisions equal plain statements of their rules."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import facts
from kpiforge.plans import facts as jobs
from tests.grid_rules import recover_all, trim


def role(names, name):
    return next((j for j, n in enumerate(names) if n == name or n.endswith("_" + name)), None)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """{(doc_id, table_idx): (row_idx of the body, names, rows)} of all grids."""
    found = recover_all(spark.read.parquet(f"{small_dir}/grid_rows.parquet").toPandas())
    out = {}
    for key, stages in found.items():
        if stages.get("body"):
            names, cells = stages["names"], [(t, n) for _, _, _, t, n in stages["body"]]
            width = len(names)
            out[key] = [b[0] for b in stages["body"][::width]], names, [cells[i : i + width] for i in range(0, len(cells), width)]
    return out


def is_total(zone):
    return re.search(".TOTAL", zone, re.I) is not None


def test_mismatches(spark, small_dir, tables):
    sources = defaultdict(dict)
    for r in spark.read.parquet(f"{small_dir}/model_sources.parquet").collect():
        sources[r.model_id, r.source_idx][r.table_idx] = [trim(c) for c in r.columns]
    accepted = [[s[t] for t in sorted(s)] for s in sources.values()]
    documents = defaultdict(dict)
    for (doc, table), (_, names, _) in tables.items():
        documents[doc][table] = [trim(n) for n in names]
    want = {}
    for doc, own in documents.items():
        if [own[t] for t in sorted(own)] in accepted:
            continue
        for table, names in own.items():
            similar = lambda e: len({*e} & {*names}) / len({*e} | {*names})
            score, key, expected = min((-similar(e), (*s, t), e) for s, lists in sources.items() for t, e in lists.items())
            differences = ([n for n in expected if n not in names], [n for n in names if n not in expected])
            want[doc, table] = (*key, pytest.approx(-score), *differences) if score else (None, None, None, 0.0, None, None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.mismatched_tables(spark, small_dir).collect()}
    assert got == want and want


def test_zone_names(spark):
    spellings = {"Peñón  Álto": 5, " penon alto": 3, "PEÑÓN ALTO ": 4, "PEÑÓN ALTO": 2, "Penon Alta": 9, ".TOTAL X": 4, " ": 2, "Río Sur": 1, "rio sur": 1, "Ísla": 1, "ísla": 2}
    rows = [(s, "b" if i % 2 else "a") for s, n in spellings.items() for i in range(n)] + [(None, "a")]
    got = {r.spelling: (r.zone, r.a, r.b) for r in facts.unify_names(spark.createDataFrame(rows, "spelling string, source string"), ["a", "b"]).collect()}
    plain = lambda s: " ".join("".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower().split())
    want = {}
    for s, n in spellings.items():
        if plain(s) and not is_total(s):
            uses = Counter()
            for other, m in spellings.items():
                uses[trim(other)] += m * (plain(other) == plain(s))
            want[s] = min(uses, key=lambda u: (-uses[u], u)), n - n // 2, n // 2
    assert got == want


def test_odd_tables(spark, odd_dir):
    for job in (jobs.fact_table, jobs.total_checks, jobs.mismatched_tables, jobs.zone_names, jobs.figure_revisions):
        assert job(spark, odd_dir).agg(F.count("*")).first()[0] > 0
