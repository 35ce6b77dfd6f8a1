import datetime

import pytest

from adsift.operators import reach as operators
from adsift.plans import reach
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rolling_reach_is_close_to_exact_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {row[:2]: row[2] for row in duck(data_dir).execute(reach.EXACT_REACH_SQL).fetchall()}
    rows = reach.rolling_region_reach(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = exact[r.provincename, r.day]
        assert abs(r.users - want) <= max(1, 0.1 * want)


def test_stored_summaries_answer_other_questions(spark, sf, scratch):
    reach.rolling_region_reach(spark, sf, f"{scratch}/daily")
    monthly = reach.rolling_region_reach(spark, "no events here", store_dir=f"{scratch}/daily", reach_days=30)
    con, daily = duck(sf), spark.read.parquet(f"{scratch}/daily")
    exact = {row[:2]: row[2] for row in con.execute(reach.EXACT_REACH_SQL.replace("day - 6", "day - 29")).fetchall()}
    assert all(abs(r.users - exact[r.provincename, r.day]) <= max(1, 0.1 * exact[r.provincename, r.day])
               for r in monthly.collect())
    first, last = datetime.date(2024, 3, 3), datetime.date(2024, 3, 20)
    names = [r.provincename for r in daily.select("provincename").distinct().limit(3).collect()]
    for provinces in (None, names):
        where = "" if provinces is None else "AND provincename IN ({})".format(", ".join(f"'{n}'" for n in provinces))
        want = con.execute(f"SELECT count(DISTINCT {reach.USER_ID_SQL}) FROM ad_events e WHERE "
                           f"{reach.CALENDAR_DAY_SQL} BETWEEN '{first}' AND '{last}' {where}").fetchone()[0]
        assert operators.reach_between(daily, first, last, provinces) == pytest.approx(want, rel=0.1)
    assert operators.reach_between(daily, last, first) == 0


def test_days_without_events_count_as_days(spark):
    events = [("p", f"2024-03-{d:02} 10:00:00", user) for d, user in ((1, "a"), (2, "b"), (8, "c"), (9, None))]
    from adsift.schema import USER_ID_PRIORITY
    frame = spark.createDataFrame(events, "provincename string, requestdate string, imei string").selectExpr(
        "*", *(f"'' as {c}" for c in USER_ID_PRIORITY if c != "imei"))
    got = {r.day.day: r.users for r in operators.rolling_reach(operators.daily_sketches(frame)).collect()}
    assert got == {1: 1, 2: 2, 8: 2, 9: 1}
    assert operators.rolling_reach(operators.daily_sketches(frame), 1).where("day = '2024-03-09'").first().users == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_frequent_keywords(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(reach.frequent_keywords(spark, data_dir), duck(data_dir), reach.FREQUENT_KEYWORDS_SQL)
