import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adsift.plans import  profiles, reports, shop
from adsift.plans.lookups import app_dictionary, stopword_set
from adsift.streaming import jobs
from tests.compare import assert_same, duck, spark_rows


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


def _split(spark, src, folder, parts, key):
    """Writes the table `src` as `parts` files, by a hash of `key`."""
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.hash(key)) % parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(paths, inbox, upto):
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(inbox, os.path.basename(p) + name)):
                os.link(os.path.join(p, name), os.path.join(inbox, os.path.basename(p) + name))


def test_region_stream_resumes_without_double_counting(spark, sf, scratch):
    paths = _split(spark, sf + "/ad_events.parquet", scratch + "/parts", 4, "sessionid")
    inbox = scratch + "/inbox"
    os.makedirs(inbox)
    _arrive(paths, inbox, 2)
    jobs.run_region_kpis(spark, inbox, scratch + "/sink", scratch + "/ck", 1)
    _arrive(paths, inbox, 4)
    out = jobs.run_region_kpis(spark, inbox, scratch + "/sink", scratch + "/ck", 1)
    _same(out, reports.region_kpi_report(spark, sf))
    again = jobs.run_region_kpis(spark, inbox, scratch + "/sink", scratch + "/ck", 1)
    _same(again, out)


def test_tag_stream_resumes(spark, sf, scratch):
    paths = _split(spark, sf + "/ad_events.parquet", scratch + "/parts", 3, "sessionid")
    inbox = scratch + "/inbox"
    os.makedirs(inbox)
    d, s = app_dictionary(spark, sf), stopword_set(spark, sf)
    _arrive(paths, inbox, 1)
    jobs.run_user_tag_counts(spark, inbox, d, s, scratch + "/sink", scratch + "/ck")
    _arrive(paths, inbox, 3)
    out = jobs.run_user_tag_counts(spark, inbox, d, s, scratch + "/sink", scratch + "/ck")
    _same(out, profiles.user_tag_counts(spark, sf))


def test_shop_stream_exactly_once(spark, sf, scratch):
    paths = _split(spark, sf + "/shop_log_lines.parquet", scratch + "/parts", 3, "value")
    inbox = scratch + "/inbox"
    os.makedirs(inbox)
    _arrive(paths, inbox, 2)
    jobs.run_clean_shop_log(spark, inbox, scratch + "/out", scratch + "/ck")
    _arrive(paths, inbox, 3)
    out = jobs.run_clean_shop_log(spark, inbox, scratch + "/out", scratch + "/ck")
    want = shop.clean_shop_log(spark, sf, scratch + "/batch")
    key = lambda rows: Counter((None if r.value is None else json.dumps(json.loads(r.value),
                                                                          sort_keys=True), r.status)
                               for r in rows)
    assert key(out.collect()) == key(want.collect())


def test_change_log_compacts_to_current_rows(spark, sf, scratch):
    from adsift.streaming.common import ChangeLog, compact
    out = jobs.run_region_kpis(spark, sf + "/ad_events.parquet", scratch + "/sink", scratch + "/ck")
    flat = compact(spark, ChangeLog(scratch + "/sink", ["day", "provincename", "cityname"]),
                   jobs.REGION_SCHEMA, scratch + "/flat")
    _same(flat, out)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_frequency_caps_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(jobs.stream_frequency_caps(spark, data_dir), duck(data_dir), jobs.FREQUENCY_CAPS_SQL)


def test_frequency_caps_resume_and_take_late_events(spark, sf, scratch):
    """Files arrive latest events first, with stops in between."""
    events = spark.read.parquet(f"{sf}/ad_events.parquet")
    inbox, want = f"{scratch}/inbox", jobs.stream_frequency_caps(spark, sf)
    os.makedirs(inbox)
    edges = ["9", "2024-03-20", "2024-03-10 12", ""]
    paths = []
    for i, (end, start) in enumerate(zip(edges, edges[1:])):
        date = F.coalesce("requestdate", F.lit(""))
        paths.append(f"{scratch}/part-{i}")
        events.where((date >= start) & (date < end)).coalesce(1).write.parquet(paths[-1])
    for upto in (1, 2, 3, 3):
        _arrive(paths, inbox, upto)
        got = jobs.run_frequency_caps(spark, inbox, f"{scratch}/sink", f"{scratch}/ck")
    _same(got, want)
    higher = jobs.run_frequency_caps(spark, inbox, f"{scratch}/sink5", f"{scratch}/ck5", limit=5)
    keys = {(r.user_id, r.day) for r in want.collect()}
    assert {(r.user_id, r.day) for r in higher.collect()} <= keys
