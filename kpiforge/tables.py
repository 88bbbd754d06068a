"""Access to the input tables of a data folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The service's own tables and what each holds.
TABLES = {
    "doc_files": "uploaded or fetched documents, one row per file",
    "grid_rows": "rows of grids decoded from documents",
    "bulletin_rows": "rows of bulletin tables after extraction",
    "series_points": "measurements of many time series",
    "case_records": "closed enforcement cases with their outcome",
    "kpi_runs": "requests to replay a saved model on a document",
    "kpi_models": "saved models",
    "model_sources": "tables each saved model expects",
    "report_templates": "Word report templates",
    "field_bindings": "field-to-result bindings per template and model",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
