"""Continuous versions of the KPI reports, tag counts, cell store and shop log, and frequency caps.

Each job reads its input folder as a file stream, keeps progress (and for
aggregations, state) in a checkpoint folder, and can be stopped and started
again at any time: a restart resumes from the checkpoint without losing or
double-counting input.  `run_*` functions process what is available and
return the sink's current table; the `stream_*` query functions run them
over a folder of tables with fresh checkpoint and sink folders.

No watermark is set on the KPI streams: late events (older days) still
update their own day's row, and the state holds one row per report key.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsift.functions import kpi as kf
from adsift.operators import caps, lookup, redact, store
from adsift.operators import tags as to
from adsift.operators.kpi import REGION_KEYS
from adsift.plans.clicks import EXACT_TIME_SQL
from adsift.plans.lookups import USER_ID_SQL, app_dictionary, stopword_set
from adsift.plans.shop import SHOP_EVENT_SCHEMA
from adsift.schema import AD_EVENT_SCHEMA, KPI_COLUMNS
from adsift.session import work_dir
from adsift.sources import tables
from adsift.streaming.common import ChangeLog, run_available, stream_files

PUT_SCHEMA = T.StructType([T.StructField("put_id", T.LongType(), True),
                           T.StructField("put_time", T.TimestampType(), True),
                           T.StructField("line", T.StringType(), True)])
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])
CELL_SCHEMA = T.StructType([T.StructField("row_key", T.StringType(), True),
                            T.StructField("family", T.StringType(), True),
                            T.StructField("qualifier", T.StringType(), True),
                            T.StructField("value", T.StringType(), True),
                            T.StructField("put_time", T.TimestampType(), True),
                            T.StructField("put_id", T.LongType(), True)])


def _kpi_schema(keys: list[T.StructField]) -> T.StructType:
    return T.StructType(keys + [T.StructField(c, T.LongType()) for c in KPI_COLUMNS[:7]]
                        + [T.StructField(c, T.DoubleType()) for c in KPI_COLUMNS[7:]])


REGION_SCHEMA = _kpi_schema([T.StructField(k, T.StringType()) for k in REGION_KEYS])
MEDIA_SCHEMA = _kpi_schema([T.StructField("day", T.StringType()),
                            T.StructField("appname", T.StringType())])
TAG_COUNT_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                                 T.StructField("tag", T.StringType()),
                                 T.StructField("weight", T.LongType())])

# Micro-batches from one snapshot of a sink's current table to the next.
SNAPSHOT_EVERY = 50
CAP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("user_id", "day", "reached_at")])


def _aggregate_to_changelog(stream: DataFrame, sink: ChangeLog, checkpoint: str,
                            schema: T.StructType) -> DataFrame:
    run_available(stream, checkpoint, sink.write_batch, "update")
    return sink.read(stream.sparkSession, schema)


def run_region_kpis(spark: SparkSession, events_path: str, sink_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The region KPI report (bids exclude order 0), maintained over a stream."""
    ev = stream_files(spark, events_path, AD_EVENT_SCHEMA, "parquet", max_files_per_trigger)
    agg = ev.groupBy(kf.day().alias("day"), "provincename", "cityname").agg(
        *kf.kpi_aggregates(0))
    return _aggregate_to_changelog(agg, ChangeLog(sink_path, REGION_KEYS, snapshot_every=SNAPSHOT_EVERY), checkpoint,
                                   REGION_SCHEMA)


def run_media_kpis(spark: SparkSession, events_path: str, dictionary: DataFrame,
                   sink_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The media KPI report (bids exclude order 1) over a stream; names come
    from a static dictionary table joined to each micro-batch."""
    ev = stream_files(spark, events_path, AD_EVENT_SCHEMA, "parquet", max_files_per_trigger)
    named = lookup.with_app_display(ev, dictionary)
    agg = named.groupBy(kf.day().alias("day"), F.col("app_display").alias("appname")).agg(
        *kf.kpi_aggregates(1))
    return _aggregate_to_changelog(agg, ChangeLog(sink_path, ["day", "appname"], snapshot_every=SNAPSHOT_EVERY),
                                   checkpoint, MEDIA_SCHEMA)


def run_user_tag_counts(spark: SparkSession, events_path: str, dictionary: DataFrame,
                        stopwords: DataFrame, sink_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Basic-profile tag counts per user over a stream of events."""
    ev = stream_files(spark, events_path, AD_EVENT_SCHEMA, "parquet", max_files_per_trigger)
    counts = to.count_tags(to.tag_rows(to.qualifying(ev), to.BASIC, dictionary, stopwords))
    return _aggregate_to_changelog(counts, ChangeLog(sink_path, ["user_id", "tag"], snapshot_every=SNAPSHOT_EVERY),
                                   checkpoint, TAG_COUNT_SCHEMA)


def run_profile_cells(spark: SparkSession, puts_path: str, sink_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies tag-cell puts to the profile store as they arrive.

    Each micro-batch is reduced to its latest put per cell and appended to
    the change log; reading takes the latest put per cell by (put_time,
    put_id) over all batches, so arrival order does not matter and no
    streaming state is needed.
    """
    puts = stream_files(spark, puts_path, PUT_SCHEMA, "parquet", max_files_per_trigger)
    sink = ChangeLog(sink_path, store.CELL_KEYS, ["put_time", "put_id"], SNAPSHOT_EVERY)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(store.latest_cells(batch), batch_id)
    run_available(puts, checkpoint, write, "append")
    current = sink.read(spark, CELL_SCHEMA)
    return current.select("row_key", "family", "qualifier", "value", "put_time")


def run_frequency_caps(spark: SparkSession, events_path: str, sink_path: str, checkpoint: str,
                       limit: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Users who have seen `limit` ads on a day, with the time at which they reached it.

    Each micro-batch leaves its first `limit` impressions per user and day in the change log,
    and those decide over all batches.  So late events of any age still count, no state is held
    between batches, and a replayed batch counts once.  A sink belongs to one limit.
    """
    ev = stream_files(spark, events_path, AD_EVENT_SCHEMA, "parquet", max_files_per_trigger)
    sink = ChangeLog(sink_path, ["user_id", "day"])
    run_available(caps.impressions(ev), checkpoint,
                  lambda batch, batch_id: sink.write_batch(caps.first_of_day(batch, limit), batch_id), "append")
    return caps.limit_reached(sink.changes(spark, CAP_SCHEMA), limit).select(*CAP_SCHEMA.fieldNames())


def run_clean_shop_log(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Redacts shop log lines as files arrive, appending JSON lines to `output`.

    The file sink commits each micro-batch in its metadata log, so a line is
    written exactly once across restarts.
    """
    lines = stream_files(spark, lines_path, LINE_SCHEMA, fmt, max_files_per_trigger)
    query = (redact.redact_lines(lines).writeStream.format("json").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", output)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SHOP_EVENT_SCHEMA).json(output)


# ------------------------------------------------------- query functions

def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def stream_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream_region_kpis")
    return run_region_kpis(spark, tables.table_path(data_dir, "ad_events"), sink, ck)


def stream_media_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream_media_kpis")
    return run_media_kpis(spark, tables.table_path(data_dir, "ad_events"),
                          app_dictionary(spark, data_dir), sink, ck)


def stream_user_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream_user_tag_counts")
    return run_user_tag_counts(spark, tables.table_path(data_dir, "ad_events"),
                               app_dictionary(spark, data_dir), stopword_set(spark, data_dir),
                               sink, ck)


def stream_profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream_profile_cells")
    return run_profile_cells(spark, tables.table_path(data_dir, "tag_cell_puts"), sink, ck)


def stream_frequency_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream_frequency_caps")
    return run_frequency_caps(spark, tables.table_path(data_dir, "ad_events"), sink, ck)


def stream_clean_shop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream_clean_shop_log")
    return run_clean_shop_log(spark, tables.table_path(data_dir, "shop_log_lines"), sink, ck)


# ------------------------------------------------------------ DuckDB SQL

FREQUENCY_CAPS_SQL = f"""
WITH i AS (SELECT {USER_ID_SQL} AS user_id, {EXACT_TIME_SQL} AS reached_at FROM ad_events e
           WHERE requestmode = 2 AND iseffective = 1),
n AS (SELECT user_id, substr(reached_at, 1, 10) AS day, reached_at, row_number() OVER (
        PARTITION BY user_id, substr(reached_at, 1, 10) ORDER BY reached_at) AS n
      FROM i WHERE user_id IS NOT NULL AND reached_at IS NOT NULL)
SELECT user_id, day, reached_at FROM n WHERE n = 3"""


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.streaming.jobs <job> --input FOLDER --output DIR
    --checkpoint DIR [--tables DIR]`; run it again to resume."""
    import argparse

    from adsift.session import build_session
    parser = argparse.ArgumentParser(prog="python -m adsift.streaming.jobs")
    parser.add_argument("job", choices=["region_kpis", "media_kpis", "user_tag_counts",
                                        "profile_cells", "frequency_caps", "clean_shop_log"])
    parser.add_argument("--input", required=True, help="folder (or file) the stream reads")
    parser.add_argument("--output", required=True, help="sink folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder")
    parser.add_argument("--tables", default=None, help="folder with the dictionary and stop words")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"],
                        help="format of the shop log lines")
    parser.add_argument("--limit", type=int, default=3, help="ads a user may see a day")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None)
    a = parser.parse_args(argv)
    spark = build_session(f"adsift-stream-{a.job}", a.master)
    n = a.max_files_per_trigger
    if a.job == "region_kpis":
        out = run_region_kpis(spark, a.input, a.output, a.checkpoint, n)
    elif a.job == "media_kpis":
        out = run_media_kpis(spark, a.input, app_dictionary(spark, a.tables), a.output,
                             a.checkpoint, n)
    elif a.job == "user_tag_counts":
        out = run_user_tag_counts(spark, a.input, app_dictionary(spark, a.tables),
                                  stopword_set(spark, a.tables), a.output, a.checkpoint, n)
    elif a.job == "profile_cells":
        out = run_profile_cells(spark, a.input, a.output, a.checkpoint, n)
    elif a.job == "frequency_caps":
        out = run_frequency_caps(spark, a.input, a.output, a.checkpoint, a.limit, n)
    else:
        out = run_clean_shop_log(spark, a.input, a.output, a.checkpoint, a.format, n)
    print(f"{a.job}: {out.count()} rows in {a.output}")


if __name__ == "__main__":
    main(sys.argv[1:])
