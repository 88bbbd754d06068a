"""Keyed upserts of bulletin loads from a stream, so reloaded batches never double count.

The target holds one row per key, in buckets.  A load reads the buckets that its keys
fall into, merges its rows, and writes those buckets anew beside the old files; then
a commit names the new files.  Readers take the files of the last commit of each bucket
and merge nothing.  A load that stops before its commit leaves files that nobody
reads, and one that is repeated after it merges the same rows again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BULLETIN_SCHEMA = (
    "doc_id long, row_idx long, year_text string, period_text string, area string, category string, "
    "cases long, weight_kg double, arrivals_text string, departures_text string, balance_text string, "
    "result double, loaded_at timestamp_ntz"
)
KEY = ["doc_id", "row_idx"]
BUCKETS = 64
#: Rows of a document share a bucket with this many neighbours, so a load touches few buckets and a huge document many.
BUCKET_ROWS = 1 << 16
COMMIT_SCHEMA = "bucket int, batch long, path string"


def bulletin_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 100) -> DataFrame:
    return (
        spark.readStream.schema(BULLETIN_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.floor(F.col("row_idx") / BUCKET_ROWS)), F.lit(buckets)).cast("int")


def committed_paths(spark: SparkSession, target: str) -> dict[int, str]:
    """The folder that holds each bucket now; there are no more than the target has buckets."""
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits")
    last = commits.groupBy("bucket").agg(F.max_by("path", F.struct("batch", "path")).alias("path"))
    return {r.bucket: r.path for r in last.collect()}


def merge_load(target: str, load: DataFrame, batch_id: int, key: Sequence[str] = KEY, buckets: int = BUCKETS) -> None:
    """Put the rows of ``load`` into the target, each in place of the row of its key.

    Of rows that share a key within a load, the last loaded one counts.
    """
    spark = load.sparkSession
    row = F.struct(*[F.col(c) for c in load.columns])
    new = load.groupBy(*key).agg(F.max_by(row, F.struct("loaded_at", F.xxhash64(row))).alias("r")).select("r.*").withColumn("bucket", _bucket(buckets)).persist()
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if touched:
        known = committed_paths(spark, target)
        old = [known[b] for b in touched if b in known]
        merged = new
        if old:
            before = spark.read.schema(BULLETIN_SCHEMA).parquet(*old).withColumn("bucket", _bucket(buckets))
            same = [before[k].eqNullSafe(new[k]) for k in key]
            merged = before.join(new, same, "left_anti").unionByName(new)
        path = f"{target}/data/batch={batch_id}-{uuid.uuid4().hex}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(path)
        commit = spark.createDataFrame([(b, batch_id, f"{path}/bucket={b}") for b in touched], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{target}/commits")  # one file, so all of it or nothing
    new.unpersist()


def start_upsert(
    spark: SparkSession, folder: str, target: str, checkpoint: str, pattern: str = "*.parquet",
    key: Sequence[str] = KEY, available_now: bool = True, files_per_batch: int = 100,
) -> StreamingQuery:
    """Merge every load that arrives in ``folder`` into the target; with ``available_now`` it stops after the present ones."""
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(f"{target}/commits")
    writer = (
        bulletin_stream(spark, folder, pattern, files_per_batch)
        .writeStream.foreachBatch(lambda load, batch_id: merge_load(target, load, batch_id, key))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def target_table(spark: SparkSession, target: str) -> DataFrame:
    """The target as of its last commits: one row per key."""
    paths = committed_paths(spark, target)
    if not paths:
        return spark.createDataFrame([], BULLETIN_SCHEMA)
    return spark.read.schema(BULLETIN_SCHEMA).parquet(*paths.values())
