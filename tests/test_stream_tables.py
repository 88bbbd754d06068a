"""Streams read tables that are one file or a folder of files, and notice new and replaced input."""

from __future__ import annotations

import os
import shutil

from kpiforge.plans import streams
from kpiforge.tables import read_table


def test_single_file_then_folder_table(spark, odd_dir, tmp_path):
    rows = read_table(spark, odd_dir, "bulletin_rows")
    keys = rows.select("doc_id", "row_idx").distinct().count()
    single = tmp_path / "single"
    single.mkdir()
    half = rows.where("row_idx % 2 = 0")
    half.coalesce(1).write.parquet(str(tmp_path / "half"))
    shutil.copyfile(next((tmp_path / "half").glob("part-*")), single / "bulletin_rows.parquet")
    assert streams.upserted_bulletins(spark, str(single)).count() == half.select("doc_id", "row_idx").distinct().count()
    shutil.copyfile(os.path.join(odd_dir, "bulletin_rows.parquet"), single / "bulletin_rows.parquet")
    assert streams.upserted_bulletins(spark, str(single)).count() == keys

    folder = str(tmp_path / "folder")
    half.write.parquet(f"{folder}/bulletin_rows.parquet")
    streams.upserted_bulletins(spark, folder)
    rows.where("row_idx % 2 <> 0").write.mode("append").parquet(f"{folder}/bulletin_rows.parquet")
    assert streams.upserted_bulletins(spark, folder).count() == keys
