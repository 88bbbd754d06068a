"""Session helpers: a local session for tests and tools, and the checkpoint folder.

Jobs that cut lineage use reliable checkpoints in the folder the cluster names
in ``spark.checkpoint.dir``.  A session without one gets a fresh folder only
when it runs in local mode; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "kpiforge") -> SparkSession:
    """A local session with settings suited to tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="kpiforge-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A stable named folder under the configured checkpoint root, for job outputs and stream state.

    The root comes from ``spark.checkpoint.dir`` when it is set, so the same job
    finds its earlier progress in a later session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = ensure_checkpoint_dir(spark).rstrip("/")
        root = current.rsplit("/", 1)[0]
    return f"{root.rstrip('/')}/kpiforge/{name}"


def folder_tag(folder: str) -> str:
    """A short stable name for an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs under ``work_dir(name)``; earlier runs are never touched."""
    return f"{work_dir(spark, name)}/run-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200



def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster before CPU-heavy per-row work.

    A small file arrives as one partition, which would leave every other core
    idle during decoding or cell cleaning.  Inputs that already have at least
    as many partitions as the cluster has cores are returned unchanged, so
    large inputs pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
