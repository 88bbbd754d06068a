"""Jobs over the figures of recovered tables: the fact table, total checks, zone names and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.numbers import trim_ws
from kpiforge.operators import facts, recover
from kpiforge.plans.documents import doc_files
from kpiforge.session import folder_tag, run_dir
from kpiforge.sources import documents
from kpiforge.tables import read_table


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, f"{name}/{folder_tag(folder)}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def grid_figures(spark: SparkSession, folder: str) -> DataFrame:
    return facts.table_figures(recover.Recovered(read_table(spark, folder, "grid_rows")).rows())


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Zone, year, measure and value of all recovered tables; written as a table and returned."""
    return _written(facts.fact_table(grid_figures(spark, folder)), folder, "facts")


def total_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every total that a recovered table states, beside the sum of its rows."""
    return facts.check_totals(_written(grid_figures(spark, folder), folder, "figures"))


def mismatched_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Why documents fit no saved model: the closest expected table, with missing and extra columns."""
    catalog = recover.table_catalog(read_table(spark, folder, "grid_rows"))
    return recover.explain_mismatch(read_table(spark, folder, "model_sources"), _written(catalog, folder, "catalog"))


def zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """One name for all spellings of a zone in bulletins, cases and recovered tables; written as a table and returned."""
    uses = [
        read_table(spark, folder, "bulletin_rows").select(F.col("area").alias("spelling"), F.lit("n_bulletins").alias("source")),
        read_table(spark, folder, "case_records").select(F.col("area").alias("spelling"), F.lit("n_cases").alias("source")),
        facts.detail_rows(grid_figures(spark, folder)).select(F.col("zone").alias("spelling"), F.lit("n_tables").alias("source")),
    ]
    names = facts.unify_names(uses[0].unionByName(uses[1]).unionByName(uses[2]), ["n_bulletins", "n_cases", "n_tables"])
    return _written(names, folder, "zones")


def figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Which value each uploaded file gave every figure; the current values are written as a table of their own."""
    files = doc_files(spark, folder)
    path = run_dir(spark, f"revisions/{folder_tag(folder)}")
    documents.decode_documents(files).write.partitionBy("kind").parquet(f"{path}/decoded")
    grids = spark.read.parquet(f"{path}/decoded").where("kind = 'grid'")
    file_of = grids.select("document", F.col("doc_id").alias("file")).distinct()
    tables = recover.Recovered(grids.where("names IS NULL").select(F.col("document").alias("doc_id"), "table_idx", "row_idx", F.col("format").alias("ext"), "cells"))
    recovered = facts.table_figures(tables.rows()).withColumnRenamed("doc_id", "document").join(file_of, "document")
    named = grids.where("names IS NOT NULL").select(F.col("doc_id").alias("file"), F.transform("names", trim_ws).alias("names"), "cells")
    columns = [F.col("file").alias("doc_id"), "zone", "year", "measures"]
    figures = recovered.select(columns).unionByName(facts.table_figures(named, facts.json_value).select(columns))
    published = files.select("doc_id", F.col("modified_at").alias("published_at"))
    facts.track_revisions(figures, published).write.parquet(f"{path}/revisions")
    revisions = spark.read.parquet(f"{path}/revisions")
    revisions.where("is_current").select("zone", "year", "measure", "value", "doc_id").write.parquet(f"{path}/current")
    return revisions
