"""The command-line jobs, run in-process with input and output locations."""

import os

import pytest

from adsift.plans import geo, lookups, reports, shop
from adsift.streaming import jobs


def test_report_job_writes_and_refuses_to_overwrite(spark, sf, scratch, capsys):
    out = os.path.join(scratch, "region")
    reports.main(["region_kpi_report", "--input", sf, "--output", out])
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == reports.region_kpi_report(spark, sf).count()
    try:
        reports.main(["region_kpi_report", "--input", sf, "--output", out])
        raised = False
    except Exception:
        raised = True
    assert raised


def test_store_job_merges_into_existing_store(spark, sf, scratch):
    first = os.path.join(scratch, "v1")
    lookups.main(["publish_app_dictionary", "--input", sf, "--output", first])
    second = os.path.join(scratch, "v2")
    lookups.main(["publish_app_dictionary", "--input", sf, "--output", second, "--store", first])
    assert spark.read.parquet(second).count() == spark.read.parquet(first).count()


def test_geo_profile_job(spark, sf, scratch):
    out = os.path.join(scratch, "geo")
    geo.main(["user_profiles_geo", "--input", sf, "--output", out])
    assert spark.read.json(os.path.join(out, "profiles")).count() > 0
    assert spark.read.parquet(os.path.join(out, "area_cache")).count() > 0


def test_stream_job_resumes_from_its_checkpoint(spark, sf, scratch):
    args = ["region_kpis", "--input", os.path.join(sf, "ad_events.parquet"),
            "--output", os.path.join(scratch, "sink"), "--checkpoint", os.path.join(scratch, "ck")]
    jobs.main(args)
    jobs.main(args)
    sink = jobs.ChangeLog(os.path.join(scratch, "sink"), ["day", "provincename", "cityname"])
    got = sink.read(spark, jobs.REGION_SCHEMA)
    assert got.count() == reports.region_kpi_report(spark, sf).count()


def test_text_files_as_input(spark, sf, scratch):
    tables = {"shop_log_lines": "value", "app_dict_lines": "value", "stopword_lines": "value"}
    for name, column in tables.items():
        rows = spark.read.parquet(f"{sf}/{name}.parquet")
        rows = rows.orderBy("line_no") if "line_no" in rows.columns else rows
        rows.select(column).coalesce(1).write.text(f"{scratch}/in/{name}.txt")
    shop.main(["clean_shop_log", "--input", f"{scratch}/in", "--output", f"{scratch}/shop"])
    assert spark.read.json(f"{scratch}/shop").count() == shop.clean_shop_log(spark, sf).count()
    lookups.main(["app_dictionary", "--input", f"{scratch}/in", "--output", f"{scratch}/apps"])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/apps").collect())) == sorted(
        map(tuple, lookups.app_dictionary(spark, sf).collect()))
    lookups.main(["stopword_set", "--input", f"{scratch}/in", "--output", f"{scratch}/words"])
    assert spark.read.parquet(f"{scratch}/words").count() == lookups.stopword_set(spark, sf).count()


def test_options_that_a_job_cannot_use_are_refused(sf, scratch):
    with pytest.raises(SystemExit):
        shop.main(["clean_shop_log", "--input", sf, "--output", f"{scratch}/x", "--store", scratch])
