"""Sources, the change-log sink and the runner shared by the streaming jobs.

Streams read files as they arrive in a folder.  Aggregating jobs keep their
state and progress in a checkpoint folder and emit, per micro-batch, the
rows whose aggregate changed (update mode).  The change-log sink stores
each micro-batch's rows under `_batch=<id>`; a batch that Spark replays
after a failure replaces its own folder, so a replay never duplicates rows.
Reading the sink takes, per key, the row of the latest batch (or the latest
by an explicit order), which is the current value of every key.

A sink may also take snapshots of the current table.  Readers then need the last snapshot and
the batches since, however long the stream has run; earlier batches and snapshots may be deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adsift.sources.tables import path_exists

BATCH_COLUMN = "_batch"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files in folder `path` (or of one file)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


class ChangeLog:
    """A keyed table kept as per-batch change files."""

    def __init__(self, path: str, keys: list[str], order: list[str] | None = None, snapshot_every: int = 0):
        """With `snapshot_every`, a snapshot is taken each time so many batches have come."""
        self.path = path
        self.keys = keys
        self.order = order or []
        self.snapshot_every = snapshot_every

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch in its own folder.  A batch that Spark replays
        after a failure is run and written again, over its first attempt: only
        so is its state committed."""
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"{BATCH_COLUMN}={batch_id}"))
        if self.snapshot_every and batch_id and batch_id % self.snapshot_every == 0:
            # This batch may be replayed, so only those before it, which can't be, are included.
            self._newest(rows.sparkSession, rows.schema, before=batch_id).write.parquet(
                os.path.join(self.path, "_snapshots", f"{batch_id}-{uuid.uuid4().hex}"))

    def _last_snapshot(self, spark: SparkSession) -> tuple[int, str | None]:
        """The first batch that the last complete snapshot leaves out, and its path."""
        folder = os.path.join(self.path, "_snapshots")
        if not path_exists(spark, folder):
            return 0, None
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return max(((int(name.split("-")[0]), os.path.join(folder, name)) for name in names
                    if path_exists(spark, os.path.join(folder, name, "_SUCCESS"))), default=(0, None))

    def changes(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The rows of all batches, with the number of their batch."""
        schema = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def _newest(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Per key, the row with the greatest order columns, then the latest batch, with
        the number of its batch; of the batches earlier than `before`, if given."""
        start, snapshot = self._last_snapshot(spark)
        rows = self.changes(spark, schema).where(F.col(BATCH_COLUMN) >= start)
        if before is not None:
            rows = rows.where(F.col(BATCH_COLUMN) < before)
        if snapshot:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(snapshot))
        rest = [c for c in rows.columns if c not in self.keys]
        rank = F.struct(*[F.col(c) for c in self.order], F.col(BATCH_COLUMN))
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), rank).alias("_row"))
        return best.select(*self.keys, *[F.col("_row")[c].alias(c) for c in rest])

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The current table: the newest row of each key."""
        return self._newest(spark, schema).select(*schema.fieldNames())


def compact(spark: SparkSession, sink: ChangeLog, schema: T.StructType, output: str) -> DataFrame:
    """Writes the sink's current table to `output` (a new folder), for readers
    that want one plain table instead of resolving the change log."""
    sink.read(spark, schema).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> StreamingQuery:
    """Processes everything available now in micro-batches, then stops.

    Progress and state live in `checkpoint`; running again resumes there.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
