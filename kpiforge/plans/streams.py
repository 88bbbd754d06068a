"""Streaming jobs run to completion over the files present in a data folder.

Both keep their progress under the checkpoint root, named after the input
table, so running a job again resumes where it stopped instead of repeating work.
A table may be one file or a folder of files.  New files in a folder are added; a
single file that was replaced is read anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.session import folder_tag, work_dir
from kpiforge.streaming import ingest, upsert
from kpiforge.tables import table_path


def _source(spark: SparkSession, job: str, folder: str, name: str) -> tuple[str, str, str]:
    """Folder and file pattern to stream a table from, and where its progress is kept.

    The latter is another place once a single file has changed.
    """
    table = table_path(folder, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    single = status.isFile()
    version = f"@{status.getModificationTime()}-{status.getLen()}" if single else ""
    state = work_dir(spark, f"streams/{job}/{folder_tag(table + version)}")
    return (folder, f"{name}.parquet", state) if single else (table, "*.parquet", state)


def streamed_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion outcomes of every document file, decoded by a restartable stream."""
    source, pattern, base = _source(spark, "ingest", folder, "doc_files")
    query = ingest.start_ingestion(spark, source, f"{base}/out", f"{base}/checkpoint", pattern)
    query.awaitTermination()
    return ingest.ingested(spark, f"{base}/out")


def upserted_bulletins(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed bulletin target after every load has been merged by the upsert stream."""
    source, pattern, base = _source(spark, "upsert", folder, "bulletin_rows")
    query = upsert.start_upsert(spark, source, f"{base}/target", f"{base}/checkpoint", pattern)
    query.awaitTermination()
    return upsert.target_table(spark, f"{base}/target")
