"""Column JSON and workbook exports, URL fetching from local files, and the two streams."""

from __future__ import annotations

import io
import json
import math
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from kpiforge.sources import  fetch, sinks
from kpiforge.streaming import upsert


def test_column_json_round_trip(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/bulletin_rows.parquet")
    got = {r.doc_id: json.loads(r.json) for r in sinks.column_json(rows, "doc_id", "row_idx").collect()}
    pdf = rows.toPandas().sort_values(["doc_id", "row_idx"], kind="stable")
    assert set(got) == set(pdf["doc_id"].unique())
    for doc_id, g in pdf.groupby("doc_id"):
        obj = got[doc_id]
        assert list(obj) == [c for c in rows.columns if c != "doc_id"]
        assert obj["row_idx"] == sorted(g["row_idx"].tolist())
        for c in ("area", "cases", "weight_kg"):
            want = []
            for _, part in g.groupby("row_idx", sort=True):
                want.extend(part[c].tolist())
            norm = [None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in want]
            assert [x for x in obj[c]] == norm or sorted(map(str, obj[c])) == sorted(map(str, norm))


def test_fetch_from_local_files(spark):
    folder = tempfile.mkdtemp(prefix="kpiforge-fetch-")
    path = os.path.join(folder, "t.csv")
    with open(path, "wb") as fh:
        fh.write(b"a,b\n1,2\n")
    urls = spark.createDataFrame([(1, f"file://{path}"), (2, f"file://{folder}/missing.csv"), (3, "notaurl")],
                                 "doc_id long, url string")
    got = {r.doc_id: r for r in fetch.fetch_urls(urls).collect()}
    assert got[1].status == 200 and got[1].content == b"a,b\n1,2\n" and got[1].ext == "csv"
    assert got[2].content is None and got[2].error
    assert got[3].content is None and got[3].error


def test_fetch_keeps_large_bodies(tmp_path):
    with open(tmp_path / "large.csv", "wb") as fh:
        fh.truncate(1_000_000_001)
    status, error, body = fetch._fetch(f"file://{tmp_path}/large.csv")
    assert (status, error, len(body)) == (200, None, 1_000_000_001)


def _split_files(spark, src, folder, n):
    df = spark.read.parquet(src)
    parts = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(n)))
    for i in range(n):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/load_{i}")
    return df


def test_upsert_stream_keeps_one_row_per_key(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="kpiforge-upsert-")
    rows = _split_files(spark, f"{odd_dir}/bulletin_rows.parquet", f"{scratch}/in", 3)
    q = upsert.start_upsert(spark, f"{scratch}/in/*", f"{scratch}/target", f"{scratch}/ckpt")
    q.awaitTermination()
    q = upsert.start_upsert(spark, f"{scratch}/in/*", f"{scratch}/target", f"{scratch}/ckpt")
    q.awaitTermination()
    target = upsert.target_table(spark, f"{scratch}/target")
    want = rows.dropDuplicates(["doc_id", "row_idx"])
    assert target.count() == want.count()
    assert target.select("doc_id", "row_idx").distinct().count() == target.count()
    assert target.exceptAll(want).count() == 0


def test_later_loads_replace_rows_and_touch_only_their_buckets(spark, odd_dir, tmp_path):
    """Two loads with one key in common, a load that stops before its commit, and one that is repeated."""
    rows = spark.read.parquet(f"{odd_dir}/bulletin_rows.parquet").dropDuplicates(["doc_id", "row_idx"]).limit(300).persist()
    target, later = str(tmp_path), "timestamp_ntz'2030-01-01'"
    spark.createDataFrame([], upsert.COMMIT_SCHEMA).write.parquet(f"{target}/commits")
    upsert.merge_load(target, rows, 0)
    first = upsert.committed_paths(spark, target)
    one = rows.orderBy("doc_id", "row_idx").limit(1).withColumns({"area": F.lit("new"), "loaded_at": F.expr(later)})
    rows.limit(5).withColumn("bucket", F.lit(0)).write.parquet(f"{target}/data/batch=1-stopped")
    for _ in range(2):
        upsert.merge_load(target, one, 1)
    second = upsert.committed_paths(spark, target)
    assert len(first) > 1 and sum(first[b] != second[b] for b in first) == 1
    got = upsert.target_table(spark, target)
    assert got.count() == rows.count() and got.where("area = 'new'").count() == 1
    assert got.exceptAll(rows).count() == 1
