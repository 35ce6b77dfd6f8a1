"""Reports on how many people were reached and what they were interested in, by day."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.functions.times import calendar_day
from adsift.operators import reach
from adsift.operators import tags as to
from adsift.plans.audience import CALENDAR_DAY_SQL
from adsift.plans.lookups import USER_ID_SQL, stopword_set
from adsift.plans.profiles import UTF16_LEN_SQL
from adsift.session import work_dir
from adsift.sources import tables


def rolling_region_reach(spark: SparkSession, data_dir: str, output: str | None = None,
                         store_dir: str | None = None, reach_days: int = 7) -> DataFrame:
    """Estimates for each province and day how many different people were seen in the week
    that ends then, or in `reach_days` days.

    Daily summaries go to `output` (a new folder), from which `operators.reach` answers any
    other question; with `store_dir`, summaries stored before are used and no event is read.
    """
    if store_dir is None:
        store_dir = output or work_dir(spark, "daily_reach")
        reach.daily_sketches(tables.events(spark, data_dir)).write.mode("errorifexists").parquet(store_dir)
        return reach.rolling_reach(spark.read.parquet(store_dir), reach_days)
    report = reach.rolling_reach(spark.read.parquet(store_dir), reach_days)
    if output:
        report.write.mode("errorifexists").parquet(output)
    return report


def frequent_keywords(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """The keywords that make up at least a hundredth of all keywords of a day's events, with
    or without a user.

    Counted exactly: tasks add up before the shuffle, so a common keyword costs no more than a
    rare one.
    """
    pieces = tables.events(spark, data_dir).select(calendar_day().alias("day"), F.explode(
        to.keyword_pieces()).alias("keyword")).where("day is not null")
    counts = pieces.groupBy("day", "keyword").agg(F.count("*").alias("occurrences")).join(
        stopword_set(spark, data_dir).withColumnRenamed("word", "keyword"), "keyword", "left_anti")
    totals = counts.withColumn("day_total", F.sum("occurrences").over(Window.partitionBy("day")))
    return totals.where(F.col("occurrences") >= F.lit(least_share) * F.col("day_total")) \
        .select("day", "keyword", "occurrences", "day_total")


# ------------------------------------------------------------ DuckDB SQL

EXACT_REACH_SQL = f"""
WITH e AS (SELECT provincename, {CALENDAR_DAY_SQL} AS day, {USER_ID_SQL} AS user_id FROM ad_events e),
d AS (SELECT DISTINCT provincename, day FROM e WHERE day IS NOT NULL)
SELECT d.provincename, d.day, count(DISTINCT user_id) AS users FROM d JOIN e
  ON e.provincename IS NOT DISTINCT FROM d.provincename AND e.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""

FREQUENT_KEYWORDS_SQL = f"""
WITH stop AS (SELECT DISTINCT w AS word FROM (
  SELECT unnest(string_split(value, ' ')) AS w FROM stopword_lines) WHERE w <> ''),
k AS (SELECT {CALENDAR_DAY_SQL} AS day, unnest(string_split(COALESCE(keywords, ''), '|')) AS w FROM ad_events),
c AS (SELECT day, w AS keyword, count(*) AS occurrences FROM k WHERE day IS NOT NULL
      AND {UTF16_LEN_SQL.format(w='w')} > 2 AND w NOT IN (SELECT word FROM stop) GROUP BY ALL),
t AS (SELECT *, CAST(sum(occurrences) OVER (PARTITION BY day) AS BIGINT) AS day_total FROM c)
SELECT * FROM t WHERE occurrences >= 0.01 * day_total"""


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.reach rolling_region_reach --input DIR --output DIR [--store DIR]`."""
    from adsift.plans.cli import run_jobs, writing
    run_jobs({"rolling_region_reach": rolling_region_reach, "frequent_keywords": writing(frequent_keywords)},
             argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
