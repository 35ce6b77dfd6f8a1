"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE coalesces small shuffle partitions
# and splits skewed ones at run time; Arrow batches are kept small in bytes
# because the page jobs hand whole HTML documents to Python.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
    # Identity linking checkpoints every round; let Spark delete checkpoint
    # files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (one row per report key, or per user and tag) lives in
    # RocksDB on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """A session with the recommended settings, for the command-line jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs keep streaming checkpoints, lineage cuts and intermediate tables
    there, never on a machine-local disk.  Only a single-process session
    (master `local[...]`) without the setting gets a new temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="adsift-checkpoints-"))
        root = context.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "adsift-work", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Writes `df` once to a new work table in the shared folder and reads it back.

    This cuts the lineage like `checkpoint()`, but keeps columns compressed and
    prunable, and a lost executor costs no recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points Spark's RDD checkpoints at the shared folder if not yet set."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
