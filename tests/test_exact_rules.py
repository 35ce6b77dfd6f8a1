"""Spellings that only nearly fit a rule, made up for the test."""

from pyspark.sql import functions as F

from adsift.functions.json import strict_json


def test_no_text_may_follow_a_json_value(spark):
    rows = spark.createDataFrame([('{"u":{}},0] junk',), ('{"u":{}}} junk',), ('{"u":{}} x',), ('{"u":{}}',)], "s string")
    assert [r[0] for r in rows.select(strict_json(F.col("s")).isNotNull()).collect()] == [False, False, False, True]
