"""Plan shapes: shuffles, scan pruning and where Python runs."""
from adsift.plans import profiles, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def test_region_report_one_shuffle_and_pruned_scan(spark, sf):
    df = reports.region_kpi_report(spark, sf)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PartialAggregate" in plan or "HashAggregate" in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "imei" not in scan and "keywords" not in scan and "winprice" in scan


def test_tag_counts_one_shuffle_after_broadcasts(spark, sf):
    plan = _plan(profiles.user_tag_counts(spark, sf))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_filters_reach_the_scan(spark, sf):
    df = reports.winprice_quantiles(spark, sf)
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(iseffective)" in scan
    assert "ReadSchema: struct<adplatformproviderid:int,iseffective:int,isbilling:int,winprice:double,iswin:int>" in scan


def _java_int(text: str):
    """Integer.parseInt restricted to ASCII digits."""
    import re
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -2 ** 31 <= value < 2 ** 31 else None
