"""KPI measures worked out by hand, on events made up for the test."""

import pytest
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.plans import reports
from adsift.schema import AD_EVENT_SCHEMA
from adsift.sources import tables

BID = {"requestmode": 1, "processnode": 3, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1,
       "adorderid": 5, "winprice": 2500.0, "adpayment": 1000.0, "requestdate": "2024-03-01 10:00:00"}


def events(spark, *rows):
    blank = {f.name: None for f in AD_EVENT_SCHEMA.fields}
    return spark.createDataFrame([tuple((blank | row).values()) for row in rows], AD_EVENT_SCHEMA)


def test_user_id_priority(spark):
    row = events(spark, {"imei": "", "mac": "M", "idfa": "I"}).select(ids.user_id().alias("u")).first()
    assert row.u == "I"


def test_days_prune_partitions_and_default_keeps_all(spark, sf, scratch):
    rows = tables.events(spark, sf).withColumn("day", F.substring("requestdate", 1, 10))
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(scratch + "/ad_events.parquet")
    some = reports.region_kpi_report(spark, scratch, ("2024-03-02", "2024-03-04"))
    plan = some._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and ">= 2024-03-02" in plan
    whole = reports.region_kpi_report(spark, sf)
    assert sorted(map(str, some.collect())) == sorted(map(str, whole.where(
        "day between '2024-03-02' and '2024-03-04'").collect()))
    assert sorted(map(str, reports.region_kpi_report(spark, sf, ("2024-03-02", None)).collect())) == sorted(
        map(str, whole.where("day >= '2024-03-02'").collect()))
    assert reports.region_kpi_report(spark, scratch).count() == whole.count()
