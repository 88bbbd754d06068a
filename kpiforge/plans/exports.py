"""Jobs that write tables out or fetch documents: column JSON, workbooks and URL downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import folder_tag, run_dir, work_dir
from kpiforge.sources import fetch, sinks
from kpiforge.tables import read_table


def bulletin_column_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each source document's bulletin rows as one column-oriented JSON object, rows in row order.

    The objects are written once as a table and once as one text line per
    document; the table is returned.
    """
    rows = read_table(spark, folder, "bulletin_rows")
    out = run_dir(spark, f"column_json/{folder_tag(folder)}")
    sinks.column_json(rows, "doc_id", "row_idx").write.parquet(f"{out}/objects")
    objects = spark.read.parquet(f"{out}/objects")
    sinks.write_column_json(objects, f"{out}/lines")
    return objects


def bulletin_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Each source document's bulletin rows written as workbooks with one sheet named Datos."""
    rows = read_table(spark, folder, "bulletin_rows")
    out = work_dir(spark, f"exports/bulletin_xlsx/{folder_tag(folder)}")
    return sinks.export_workbooks(rows, "doc_id", "row_idx", out)


def fetched_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Download every document named by URL; content only for status 200, errors recorded."""
    urls = read_table(spark, folder, "doc_files").where(F.col("source") == "url")
    return fetch.fetch_urls(urls)
