"""Readers for the tables the jobs consume.

The typed ad-event table is always read with its fixed 85-column schema, so
that a job never depends on schema inference and Parquet column pruning and
filter pushdown apply to exactly the columns a report uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsift.schema import AD_EVENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_ad_events(spark: SparkSession, path: str, legacy_long: bool = False) -> DataFrame:
    """Scans the cleaned ad log by its fixed schema, without inference.

    An older writer named the longitude field `long`; pass `legacy_long=True`
    to read such files, and the column comes back as `longtitute`.
    """
    if not legacy_long:
        return spark.read.schema(AD_EVENT_SCHEMA).parquet(path)
    fields = [T.StructField("long" if f.name == "longtitute" else f.name, f.dataType, True)
              for f in AD_EVENT_SCHEMA.fields]
    return (spark.read.schema(T.StructType(fields)).parquet(path)
            .withColumnRenamed("long", "longtitute"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain or compressed text files as one `value` row per line."""
    return spark.read.text(path)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw lines, stored as Parquet or as text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_text_lines(spark, path)


def lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw lines of a folder's table `name`: `<name>.parquet`, else text in `<name>.txt`
    (a file or a folder of files, compressed or not)."""
    return read_lines_table(spark, lines_path(spark, data_dir, name))


def lines_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    return path if path_exists(spark, path) else os.path.join(data_dir, f"{name}.txt")


def events(spark: SparkSession, data_dir: str,
           days: tuple[str | None, str | None] | None = None) -> DataFrame:
    """The ad events, all or those of `days` (first and last, `yyyy-MM-dd`, None for open).

    A table partitioned by `day` is then read for those days only.  By default all events
    are there, also those with odd or missing dates.
    """
    path = table_path(data_dir, "ad_events")
    if not days:
        return read_ad_events(spark, path)
    stored_days = "day" in spark.read.parquet(path).columns
    fields = AD_EVENT_SCHEMA.fields + [T.StructField("day", T.StringType())] * stored_days
    rows = spark.read.schema(T.StructType(fields)).parquet(path)
    day = F.col("day") if stored_days else F.substring("requestdate", 1, 10)
    for bound, keeps in zip(days, (day.__ge__, day.__le__)):
        if bound:
            rows = rows.where(keeps(bound))
    return rows.select(*AD_EVENT_SCHEMA.names)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def sql_over(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Exposes `df` as temporary view `view` and runs `sql` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
