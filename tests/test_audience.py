import datetime
import math
from collections import defaultdict

import pytest

from adsift.operators import audience
from adsift.plans import audience as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.lookalike_audience, plans.LOOKALIKE_AUDIENCE_SQL),
    (plans.tag_associations, plans.TAG_ASSOCIATIONS_SQL),
    (plans.user_tag_periods, plans.USER_TAG_PERIODS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, query, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def _counts(spark, rows):
    return spark.createDataFrame(rows, "user_id string, tag string, weight bigint")


def test_scores_equal_plain_cosines(spark):
    rows = [("a", "x", 3), ("a", "y", 4), ("b", "x", 10), ("c", "y", 1), ("c", "z", 2), ("d", "q", 5),
            ("e", "x", 30), ("e", "y", 40)]
    seeds = spark.createDataFrame([("a",), ("a",), ("b",), ("unknown",)], "user_id string")
    users = defaultdict(dict)
    for user, tag, weight in rows:
        users[user][tag] = weight
    profile = defaultdict(float)
    for user in "ab":
        for tag, weight in users[user].items():
            profile[tag] += weight / math.hypot(*users[user].values())
    want = {user: sum(w * profile.get(t, 0) for t, w in own.items()) / math.hypot(*own.values())
            / math.hypot(*profile.values()) for user, own in users.items() if user not in "ab"}
    got = {r.user_id: r.score for r in audience.lookalike_scores(_counts(spark, rows), seeds).collect()}
    assert got == pytest.approx(want) and got["d"] == 0
    # A user's score doesn't depend on how active they are.
    busier = [(u, t, w * 7 if u == "c" else w) for u, t, w in rows]
    assert {r.user_id: r.score for r in audience.lookalike_scores(_counts(spark, busier), seeds).collect()} == pytest.approx(want)


def test_no_seeds_and_seeds_without_a_profile_give_no_rows(spark, sf):
    rows = _counts(spark, [("a", "x", 1)])
    for seeds in ([], [("b",)]):
        assert audience.lookalike_scores(rows, spark.createDataFrame(seeds, "user_id string")).collect() == []
    assert plans.lookalike_audience(spark, sf, advertiser=-1).collect() == []


def test_one_advertisers_clicks_make_fewer_seeds(spark, sf):
    everyone, one = (plans.lookalike_audience(spark, sf, a).count() for a in (None, spark.read.parquet(
        f"{sf}/ad_events.parquet").where("requestmode = 3 and iseffective = 1").first().advertisersid))
    assert everyone < one


def test_exactly_the_least_support_suffices(spark):
    rows = [(f"u{i}", "common", 1) for i in range(20)] + [("u0", "rare", 1), ("u0", "common", 5)]
    got = {(r.tag, r.other_tag): (r.users, r.confidence, r.lift)
           for r in audience.tag_associations(_counts(spark, rows), 0.05).collect()}
    assert got == {("common", "rare"): (1, 0.05, 1.0), ("rare", "common"): (1, 1.0, 1.0)}
    assert audience.tag_associations(_counts(spark, rows), 0.051).collect() == []
    assert audience.tag_associations(_counts(spark, []), 0.05).collect() == []
    with pytest.raises(ValueError):
        audience.tag_associations(_counts(spark, rows), 0)


def test_periods_end_at_gaps_not_at_month_ends(spark):
    days = ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-03", "2023-12-31", "2024-01-01"]
    rows = [("u", "t", datetime.date.fromisoformat(d), i + 1) for i, d in enumerate(days)] \
        + [("u", "other", datetime.date(2024, 3, 2), 9)]
    daily = spark.createDataFrame(rows, "user_id string, tag string, day date, weight bigint").repartition(3)
    got = sorted((r.tag, str(r.first_day), str(r.last_day), r.weight) for r in audience.tag_periods(daily).collect())
    assert got == [("other", "2024-03-02", "2024-03-02", 9), ("t", "2023-12-31", "2024-01-01", 11),
                   ("t", "2024-02-28", "2024-03-01", 6), ("t", "2024-03-03", "2024-03-03", 4)]
