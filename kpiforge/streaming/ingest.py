"""Decode documents continuously as files arrive, restartable from a checkpoint.

The stream reads document rows from Parquet files in a folder, decodes each
micro-batch exactly as the batch ingestion does, and appends raw grids and outcome
rows to a Parquet file sink, split by kind.  The sink's commit log and the stream checkpoint make a
restart neither lose a file nor write any (doc_id, member) twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kpiforge.sources import documents

DOC_FILES_SCHEMA = (
    "doc_id long, path string, source string, url string, http_status int, modified_at timestamp_ntz, "
    "length long, content binary, owner_id long"
)


def document_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 100) -> DataFrame:
    """Document rows from Parquet files appearing in ``folder``."""
    return (
        spark.readStream.schema(DOC_FILES_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start_ingestion(
    spark: SparkSession, folder: str, out: str, checkpoint: str, pattern: str = "*.parquet",
    available_now: bool = True, files_per_batch: int = 100,
) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once every present file is done."""
    decoded = documents.decode_documents(document_stream(spark, folder, pattern, files_per_batch)).drop("document")
    writer = (
        decoded.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """Committed outcome rows of the sink (files of unfinished batches are ignored)."""
    return documents.outcomes(spark.read.schema(documents.DECODED_SCHEMA).parquet(out))


def ingested_grids(spark: SparkSession, out: str) -> DataFrame:
    """Committed raw grid rows of the sink."""
    return documents.grids(spark.read.schema(documents.DECODED_SCHEMA).parquet(out))
