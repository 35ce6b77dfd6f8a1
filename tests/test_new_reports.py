"""Frequency report, shop visits and audiences, on rows made up for the test."""

import json

from pyspark.sql import functions as F

from adsift.plans import identity, profiles, reports, shop
from tests.compare import assert_same, duck


def test_frequency_report_matches_sql(spark, sf, odd):
    for folder in (sf, odd):
        assert_same(reports.advertiser_frequency_report(spark, folder), duck(folder),
                    reports.ADVERTISER_FREQUENCY_REPORT_SQL)


def test_visits_split_at_long_pauses_only(spark, scratch):
    half_hour = 30 * 60 * 1000
    events = [("a", 1000, "pageView"), ("a", 1000 + half_hour, "addCart"), ("a", 1001 + 2 * half_hour, "submitOrder"),
              ("b", 5, "pageView"), ("b", 5, "pageView"), ("", 5, "pageView"), (7, 5, "pageView"), ("c", "5", "pageView"),
              ("c", 5.5, "pageView"), ("c", 10 ** 15, "pageView"), ("d", -3.0, None)]
    lines = [f"2024-03-01 10:00:00 INFO {json.dumps({'u': {'id': u}, 'commit_time': t, 'logType': k})}" for u, t, k in events]
    spark.createDataFrame([(x,) for x in reversed(lines)], "value string").write.parquet(f"{scratch}/shop_log_lines.parquet")
    got = sorted(tuple(r) for r in shop.shop_sessions(spark, scratch).collect())
    assert got == [("a", 1000, 1000 + half_hour, 2, 1, 1, 0), ("a", 1001 + 2 * half_hour, 1001 + 2 * half_hour, 1, 0, 0, 1),
                   ("b", 5, 5, 2, 2, 0, 0), ("d", -3, -3, 1, 0, 0, 0)]


def test_audience_holds_whole_groups_that_match(spark, sf):
    groups = identity.link_device_ids(spark, sf)
    tags = profiles.user_tag_counts(spark, sf).withColumnRenamed("user_id", "device_id").join(groups, "device_id") \
        .groupBy("group_id").agg(F.collect_set("tag").alias("tags")).collect()
    want = {r.group_id for r in tags if "D00010001" in r.tags and "D00010002" not in r.tags}
    got = identity.export_audience(spark, sf)
    assert {r.group_id for r in got.collect()} == want
    assert got.count() == groups.where(F.col("group_id").isin(*want)).count()
    assert identity.export_audience(spark, sf, wanted=()).count() >= got.count()
