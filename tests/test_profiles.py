import pytest
from pyspark.sql import functions as F
from adsift.operators import tags as to
from adsift.plans import profiles
from tests.compare import assert_same, duck

CASES = [
    (profiles.ad_slot_tags, profiles.AD_SLOT_TAGS_SQL),
    (profiles.channel_tags, profiles.CHANNEL_TAGS_SQL),
    (profiles.app_tags, profiles.APP_TAGS_SQL),
    (profiles.os_tags, profiles.OS_TAGS_SQL),
    (profiles.network_tags, profiles.NETWORK_TAGS_SQL),
    (profiles.carrier_tags, profiles.CARRIER_TAGS_SQL),
    (profiles.region_tags, profiles.REGION_TAGS_SQL),
    (profiles.keyword_tags, profiles.KEYWORD_TAGS_SQL),
    (profiles.context_user_tags, profiles.CONTEXT_USER_TAGS_SQL),
    (profiles.user_tag_counts, profiles.USER_TAG_COUNTS_SQL),
    (profiles.user_profiles, profiles.USER_PROFILES_SQL),
    (profiles.tag_audience_sizes, profiles.TAG_AUDIENCE_SIZES_SQL),
    (profiles.user_top_tags, profiles.USER_TOP_TAGS_SQL),
    (profiles.profile_result_counts, profiles.PROFILE_RESULT_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, query, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def _events(spark, rows):
    from adsift.schema import AD_EVENT_SCHEMA
    zero = {"string": "", "int": 0, "double": 0.0}
    base = {f.name: zero[f.dataType.simpleString()] for f in AD_EVENT_SCHEMA}
    full = [tuple({**base, **r}[f.name] for f in AD_EVENT_SCHEMA) for r in rows]
    return spark.createDataFrame(full, AD_EVENT_SCHEMA)


def test_hand_cases(spark):
    stop = spark.createDataFrame([("and",)], "word string")
    rows = [dict(imei="u1", appid="a", appname="Go", adspacetype=t, client=1,
                 keywords="tea|tea|shoes|and|of|x||𠂉x") for t in (9, 10, 123, -1)]
    ev = to.qualifying(_events(spark, rows))
    dictionary = spark.createDataFrame([("a", "Chess")], "appid string, appname string")
    counts = {(r.tag): r.weight for r in
              to.count_tags(to.tag_rows(ev, to.BASIC, dictionary, stop)).collect()}
    for tag in ["LC09", "LC10", "LC123", "LC0-1"]:
        assert counts[tag] == 1
    assert counts["Ktea"] == 8 and counts["Kshoes"] == 4 and counts["K𠂉x"] == 4
    assert "Kand" not in counts and "Kof" not in counts
    assert counts["APPGo"] == 4 and counts["D00010001"] == 4 and counts["ZP"] == 4


def test_true_sum_and_partition_independence(spark, sf):
    counts = profiles.user_tag_counts(spark, sf)
    ev = to.qualifying(profiles.tables.events(spark, sf)).repartition(3)
    again = to.count_tags(to.tag_rows(ev, to.BASIC, profiles.app_dictionary(spark, sf),
                                      profiles.stopword_set(spark, sf)))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, again.collect()))
    three = _events(spark, [dict(imei="u", appid="a", adspacetype=1)] * 3)
    w = to.count_tags(to.tag_rows(to.qualifying(three), ["ad_slot"])).first().weight
    assert w == 3


def test_custom_family(spark):
    ev = to.qualifying(_events(spark, [dict(imei="u1", appid="a", devicetype=2),
                                       dict(imei="u1", appid="a", devicetype=2)]))
    custom = {"device": [F.concat(F.lit("DT"), F.col("devicetype").cast("string"))]}
    got = {r.tag: r.weight for r in to.count_tags(to.tag_rows(ev, [], custom=custom)).collect()}
    assert got == {"DT2": 2}
