"""The shop-log cleaning job: raw app log lines to redacted JSON events."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsift.functions.json import is_string
from adsift.operators import redact
from adsift.session import work_dir
from adsift.sources import sinks, tables

SHOP_EVENT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True),
                                  T.StructField("status", T.StringType(), True)])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.lines(spark, data_dir, "shop_log_lines")


def clean_shop_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes redacted shop events as JSON lines (replacing `output`) and
    returns them read back."""
    output = output or work_dir(spark, "shop_events")
    sinks.write_json(redact.redact_lines(_lines(spark, data_dir)), output)
    return spark.read.schema(SHOP_EVENT_SCHEMA).json(output)


def shop_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty shop log lines per redaction outcome."""
    return redact.status_counts(redact.redact_lines(_lines(spark, data_dir)))


def shop_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: runs of events without a pause of more than `gap_minutes`, with
    how many pages were viewed, items put in the cart and orders submitted.

    Events need a user id (a string in `u.id`) and a `commit_time` in whole milliseconds.
    """
    events = redact.redact_lines(_lines(spark, data_dir)).select("status", F.try_parse_json("value").alias("v"))
    user, time, kind = (F.try_variant_get("v", path, "variant") for path in ("$.u.id", "$.commit_time", "$.logType"))
    ms = F.when(F.schema_of_variant(time).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"),
                F.try_variant_get(time, "$", "double"))
    fields = events.select(
        "status", F.when(is_string(user), F.try_variant_get(user, "$", "string")).alias("user_id"), ms.alias("ms"),
        F.when(is_string(kind), F.try_variant_get(kind, "$", "string")).alias("kind"))
    # Conditions on plain columns would move down to the scan, and each would redact and parse the
    # line again.  They stay above `inline`, which passes on each line's fields as read once.
    parsed = fields.select(F.inline(F.array(F.struct("*")))).where(
        (F.col("status") == redact.OK) & (F.col("user_id") != "") & (F.col("ms") == F.rint("ms")) & (F.abs("ms") < 1e15))
    # Half a millisecond more than the gap, so that a pause of just the gap is no new visit.
    visit = F.session_window(F.timestamp_millis(F.col("ms").cast("bigint")),
                             f"{gap_minutes * 60_000_000 + 500} microseconds")
    kinds = {"views": "pageView", "carts": "addCart", "orders": "submitOrder"}
    return parsed.groupBy("user_id", visit).agg(
        F.min("ms").cast("bigint").alias("start_ms"), F.max("ms").cast("bigint").alias("end_ms"),
        F.count("*").alias("events"), *(F.count_if(F.coalesce(F.col("kind") == k, F.lit(False))).alias(name)
                                        for name, k in kinds.items())).drop("session_window")


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.shop clean_shop_log --input DIR --output DIR`."""
    from adsift.plans.cli import run_jobs

    def write_sessions(spark, i, o):
        shop_sessions(spark, i).write.mode("errorifexists").parquet(o)
        return spark.read.parquet(o)
    run_jobs({"clean_shop_log": lambda s, i, o: clean_shop_log(s, i, o),
              "shop_sessions": write_sessions},
             argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
