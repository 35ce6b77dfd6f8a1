"""KPI and count reports over the typed ad-event table.

Each report function takes a session and the folder holding the tables and
returns the report as a DataFrame; `main` runs any of them as a job that
writes the report to an output folder.  The `*_SQL` constants state the same
reports in DuckDB SQL over views named after the tables; the test suite
compares the two.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.operators import kpi as ko
from adsift.plans.lookups import USER_ID_SQL
from adsift.session import work_dir
from adsift.sources import sinks, tables

# The first and last day to report (`yyyy-MM-dd`, None for open); None: all events.
Days = tuple[str | None, str | None] | None

# ---------------------------------------------------------------- reports


def region_kpi_report(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Nine KPIs per day, province and city; bids exclude order 0."""
    return ko.region_kpi_report(tables.events(spark, data_dir, days), excluded_order_id=0)


def region_kpis_order1(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """The region report with bids excluding order 1, as the other reports do."""
    return ko.region_kpi_report(tables.events(spark, data_dir, days), excluded_order_id=1)


def event_kpi_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and the nine per-event measures of every event (bids exclude order 1)."""
    return ko.event_kpi_flags(tables.events(spark, data_dir), excluded_order_id=1)


def daily_kpi_totals(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Nine KPIs per day (bids exclude order 0, as in the region report)."""
    return ko.daily_kpi_totals(tables.events(spark, data_dir, days), excluded_order_id=0)


def kpi_rollup(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """The region KPIs at every level, from single cities to the total."""
    return ko.kpi_rollup(tables.events(spark, data_dir, days))


def kpi_by_carrier(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    return ko.kpi_report(tables.events(spark, data_dir, days), ["day", "ispname"], 1)


def kpi_by_network(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    return ko.kpi_report(tables.events(spark, data_dir, days), ["day", "networkmannername"], 1)


def kpi_by_os(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    return ko.kpi_report(tables.events(spark, data_dir, days), ["day", "client"], 1)


def kpi_by_channel(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    return ko.kpi_report(tables.events(spark, data_dir, days), ["day", "adplatformproviderid"], 1)


def kpi_by_device_type(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Nine KPIs per day and device type code (bids exclude order 1)."""
    return ko.kpi_report(tables.events(spark, data_dir, days), ["day", "devicetype"], 1)


def advertiser_frequency_report(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """How many users saw an advertiser's ads once, twice and so on, and how often they
    clicked: the table from which frequency caps are set.

    One row per advertiser and number of impressions of a user; users who clicked without a
    recorded impression have frequency 0.  Only effective events of known users count.
    """
    ev = tables.events(spark, data_dir, days).where(
        (F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3))
    users = ev.select("advertisersid", "requestmode", ids.user_id().alias("user_id")).where(
        "user_id is not null").groupBy("advertisersid", "user_id").agg(
        F.count_if(F.col("requestmode") == 2).alias("frequency"),
        F.count_if(F.col("requestmode") == 3).alias("clicks"))
    return users.groupBy("advertisersid", "frequency").agg(
        F.count("*").alias("users"), F.sum("clicks").alias("clicks"))


def daily_user_reach(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per day over all events (HyperLogLog++)."""
    ev = tables.events(spark, data_dir)
    return ev.groupBy(F.substring("requestdate", 1, 10).alias("day")).agg(
        F.approx_count_distinct(ids.user_id(), rsd).alias("users"))


def daily_region_counts(spark: SparkSession, data_dir: str, view: str = "ad_log") -> DataFrame:
    """Events per day, province and city, computed in SQL over a named view."""
    return tables.sql_over(
        tables.events(spark, data_dir), view,
        f"SELECT substring(requestdate, 1, 10) AS day, provincename, cityname, "
        f"count(*) AS count FROM {view} GROUP BY 1, 2, 3")


def preview_region_kpis(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First `n` rows of the region report in key order; prints the schema.

    Sort and limit plan as a per-partition top-n, never a full sort.
    """
    report = region_kpi_report(spark, data_dir)
    preview = report.orderBy(*[F.col(k).asc_nulls_first() for k in ko.REGION_KEYS]).limit(n)
    preview.printSchema()
    return preview


def publish_region_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                          jdbc_url: str | None = None, table: str = "pro_city_ov",
                          jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Counts events per province and city and publishes the same rows to a
    database table and a JSON folder; returns the JSON copy read back.

    The small report is persisted so that both sinks reuse one computation.
    Without `jdbc_url` an embedded in-memory Derby database of this process
    is used.
    """
    output = output or work_dir(spark, "region_counts")
    report = ko.region_counts(tables.events(spark, data_dir)).persist()
    try:
        sinks.publish_jdbc(report, table, jdbc_url, jdbc_properties)
        sinks.write_json(report, output)
    finally:
        report.unpersist()
    return spark.read.schema(report.schema).json(output)


def approx_region_users(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per day, province and city (HyperLogLog++).

    Each group keeps a fixed-size sketch, so the shuffle carries one small
    sketch per group and task however many users a group has.
    """
    ev = tables.events(spark, data_dir)
    return (ev.groupBy(F.substring("requestdate", 1, 10).alias("day"), "provincename", "cityname")
            .agg(F.approx_count_distinct(ids.user_id(), rsd).alias("users")))


def winprice_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of winning prices per
    ad platform provider, over won billable events with a finite price."""
    ev = tables.events(spark, data_dir)
    price = F.col("winprice")
    won = ((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
           & ~F.isnan(price) & (F.abs(price) < F.lit(float("inf"))))
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy)
    return (ev.where(won).groupBy("adplatformproviderid")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("adplatformproviderid", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# ------------------------------------------------------------ DuckDB SQL

_KPI_SQL = """
  CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS orig_req,
  CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS val_req,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS adv_req,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> {order})
       AS BIGINT) AS bidding,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1) AS BIGINT) AS bid_succ,
  CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS adv_display,
  CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS adv_cli,
  COALESCE(CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
      AND isfinite(winprice) AND abs(winprice) < 1e12
      THEN TRY_CAST(winprice AS DECIMAL(18,6)) END) AS DOUBLE) / 1000, 0.0) AS adv_consum,
  COALESCE(CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
      AND isfinite(adpayment) AND abs(adpayment) < 1e12
      THEN TRY_CAST(adpayment AS DECIMAL(18,6)) END) AS DOUBLE) / 1000, 0.0) AS adv_costs"""


def _kpi_sql(keys: str, order: int, source: str = "ad_events") -> str:
    return (f"SELECT {keys}, {_KPI_SQL.format(order=order)}\nFROM {source}\n"
            f"GROUP BY ALL")


_DAY = "substr(requestdate, 1, 10) AS day"

REGION_KPI_REPORT_SQL = _kpi_sql(f"{_DAY}, provincename, cityname", 0)
REGION_KPIS_ORDER1_SQL = _kpi_sql(f"{_DAY}, provincename, cityname", 1)
DAILY_KPI_TOTALS_SQL = _kpi_sql(_DAY, 0)
KPI_ROLLUP_SQL = f"""
WITH e AS (SELECT *, {_DAY} FROM ad_events)
SELECT CASE GROUPING(day, provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'day'
       ELSE 'total' END AS level, day, provincename, cityname, {_KPI_SQL.format(order=0)}
FROM e GROUP BY ROLLUP (day, provincename, cityname)"""
KPI_BY_CARRIER_SQL = _kpi_sql(f"{_DAY}, ispname", 1)
KPI_BY_NETWORK_SQL = _kpi_sql(f"{_DAY}, networkmannername", 1)
KPI_BY_OS_SQL = _kpi_sql(f"{_DAY}, client", 1)
KPI_BY_CHANNEL_SQL = _kpi_sql(f"{_DAY}, adplatformproviderid", 1)
KPI_BY_DEVICE_TYPE_SQL = _kpi_sql(f"{_DAY}, devicetype", 1)

EVENT_KPI_FLAGS_SQL = """
SELECT sessionid, substr(requestdate, 1, 10) AS day,
  CAST(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END AS BIGINT) AS orig_req,
  CAST(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END AS BIGINT) AS val_req,
  CAST(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS BIGINT) AS adv_req,
  CAST(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 1
       THEN 1 ELSE 0 END AS BIGINT) AS bidding,
  CAST(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN 1 ELSE 0 END AS BIGINT)
       AS bid_succ,
  CAST(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS BIGINT) AS adv_display,
  CAST(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS BIGINT) AS adv_cli,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isfinite(winprice)
       AND abs(winprice) < 1e12 THEN CAST(TRY_CAST(winprice AS DECIMAL(18,6)) AS DOUBLE) / 1000
       ELSE 0.0 END AS adv_consum,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isfinite(adpayment)
       AND abs(adpayment) < 1e12 THEN CAST(TRY_CAST(adpayment AS DECIMAL(18,6)) AS DOUBLE) / 1000
       ELSE 0.0 END AS adv_costs
FROM ad_events"""

DAILY_REGION_COUNTS_SQL = """
SELECT substr(requestdate, 1, 10) AS day, provincename, cityname, CAST(count(*) AS BIGINT) AS count
FROM ad_events GROUP BY ALL"""

PUBLISH_REGION_COUNTS_SQL = """
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS count
FROM ad_events GROUP BY ALL"""

PREVIEW_REGION_KPIS_SQL = (
    "SELECT * FROM (" + REGION_KPI_REPORT_SQL + ") r\n"
    "ORDER BY day ASC NULLS FIRST, provincename ASC NULLS FIRST, cityname ASC NULLS FIRST\n"
    "LIMIT 10")


ADVERTISER_FREQUENCY_REPORT_SQL = f"""
WITH u AS (SELECT advertisersid, {USER_ID_SQL} AS user_id, requestmode FROM ad_events
           WHERE iseffective = 1 AND requestmode IN (2, 3)),
f AS (SELECT advertisersid, count_if(requestmode = 2) AS frequency, count_if(requestmode = 3) AS clicks
      FROM u WHERE user_id IS NOT NULL GROUP BY advertisersid, user_id)
SELECT advertisersid, CAST(frequency AS BIGINT) AS frequency, count(*) AS users,
       CAST(sum(clicks) AS BIGINT) AS clicks FROM f GROUP BY advertisersid, frequency"""


# ------------------------------------------------------------------ jobs

def _writing(report):
    def job(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
        report(spark, input_dir).write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return job


def _dated(report):
    def job(spark: SparkSession, input_dir: str, output: str, days: Days = None) -> DataFrame:
        report(spark, input_dir, days).write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return job


JOBS = {
    "region_kpi_report": _dated(region_kpi_report),
    "region_kpis_order1": _dated(region_kpis_order1),
    "daily_kpi_totals": _dated(daily_kpi_totals),
    "daily_region_counts": _writing(daily_region_counts),
    "kpi_rollup": _dated(kpi_rollup),
    "kpi_by_carrier": _dated(kpi_by_carrier),
    "kpi_by_network": _dated(kpi_by_network),
    "kpi_by_os": _dated(kpi_by_os),
    "kpi_by_channel": _dated(kpi_by_channel),
    "kpi_by_device_type": _dated(kpi_by_device_type),
    "daily_user_reach": _writing(daily_user_reach),
    "advertiser_frequency_report": _dated(advertiser_frequency_report),
    "approx_region_users": _writing(approx_region_users),
    "winprice_quantiles": _writing(winprice_quantiles),
    "publish_region_counts": publish_region_counts,
}


def main(argv: list[str] | None = None) -> None:
    from adsift.plans.cli import run_jobs
    run_jobs(JOBS, argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
