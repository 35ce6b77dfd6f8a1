"""Finding and describing audiences by their tags."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.functions.times import calendar_day
from adsift.operators import audience
from adsift.operators import tags as to
from adsift.plans.lookups import USER_ID_SQL, app_dictionary, stopword_set
from adsift.plans.profiles import QUALIFYING_SQL, USER_TAG_COUNTS_SQL, tag_rows_sql, user_tag_counts
from adsift.sources import tables


def lookalike_audience(spark: SparkSession, data_dir: str, advertiser: int | None = None) -> DataFrame:
    """Scores users who have not clicked by how closely their tags resemble those of users who
    have clicked, on the ads of one advertiser or on any."""
    clicks = tables.events(spark, data_dir).where("requestmode = 3 and iseffective = 1")
    if advertiser is not None:
        clicks = clicks.where(F.col("advertisersid") == advertiser)
    seeds = clicks.select(ids.user_id().alias("user_id")).where("user_id is not null")
    return audience.lookalike_scores(user_tag_counts(spark, data_dir), seeds)


def tag_associations(spark: SparkSession, data_dir: str, least_support: float = 0.05) -> DataFrame:
    """Tags that at least a twentieth of all users have together, and how much more often
    than by chance."""
    return audience.tag_associations(user_tag_counts(spark, data_dir), least_support)


def user_tag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each user got each basic-profile tag, day by day without a gap.

    Events whose request time does not begin with a real date are left out."""
    events = to.qualifying(tables.events(spark, data_dir)).withColumn("day", calendar_day()).where("day is not null")
    # Tags are counted for each user and day as if that were the user.
    dated = events.withColumn("user_id", F.struct("user_id", "day"))
    counts = to.count_tags(to.tag_rows(dated, to.BASIC, app_dictionary(spark, data_dir), stopword_set(spark, data_dir)))
    return audience.tag_periods(counts.select("user_id.*", "tag", "weight"))


# ------------------------------------------------------------ DuckDB SQL

CALENDAR_DAY_SQL = ("TRY_CAST(CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                    "THEN substr(requestdate, 1, 10) END AS DATE)")

LOOKALIKE_AUDIENCE_SQL = f"""
WITH c AS MATERIALIZED ({USER_TAG_COUNTS_SQL}),
seeds AS (SELECT DISTINCT {USER_ID_SQL} AS user_id FROM ad_events e WHERE requestmode = 3 AND iseffective = 1),
n AS (SELECT user_id, sqrt(sum(CAST(weight AS DOUBLE) ** 2)) AS length FROM c GROUP BY user_id),
p AS (SELECT tag, sum(weight / length) AS share FROM c JOIN n USING (user_id)
      WHERE user_id IN (SELECT user_id FROM seeds WHERE user_id IS NOT NULL) GROUP BY tag)
SELECT user_id, COALESCE(sum(weight * share), 0) / any_value(length)
       / (SELECT sqrt(sum(share ** 2)) FROM p) AS score
FROM c JOIN n USING (user_id) LEFT JOIN p USING (tag)
WHERE user_id NOT IN (SELECT user_id FROM seeds WHERE user_id IS NOT NULL) AND (SELECT count(*) FROM p) > 0
GROUP BY user_id"""

TAG_ASSOCIATIONS_SQL = f"""
WITH c AS MATERIALIZED (SELECT user_id, tag FROM ({USER_TAG_COUNTS_SQL}) u),
t AS (SELECT tag, count(*) AS n FROM c GROUP BY tag),
total AS (SELECT count(DISTINCT user_id) AS n FROM c)
SELECT a.tag, b.tag AS other_tag, count(*) AS users, count(*) / any_value(ta.n) AS confidence,
       count(*) / any_value(ta.n) / (any_value(tb.n) / any_value(total.n)) AS lift
FROM c a JOIN c b ON a.user_id = b.user_id AND a.tag <> b.tag
JOIN t ta ON ta.tag = a.tag JOIN t tb ON tb.tag = b.tag, total
GROUP BY a.tag, b.tag HAVING count(*) * 20 >= any_value(total.n)"""

USER_TAG_PERIODS_SQL = (QUALIFYING_SQL + f""",
dated AS (SELECT * REPLACE ((user_id, {CALENDAR_DAY_SQL}) AS user_id) FROM q WHERE {CALENDAR_DAY_SQL} IS NOT NULL),
t AS ({tag_rows_sql(["ad_slot", "channel", "app", "os", "network", "region", "keyword"], "dated")}),
d AS (SELECT user_id[1] AS user_id, user_id[2] AS day, tag, count(*) AS weight FROM t GROUP BY ALL),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, tag ORDER BY day) AS INTEGER) AS run FROM d)
SELECT user_id, tag, min(day) AS first_day, max(day) AS last_day, CAST(sum(weight) AS BIGINT) AS weight
FROM r GROUP BY user_id, tag, run""")


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.audience lookalike_audience --input DIR --output DIR [--advertiser ID]`."""
    from adsift.plans.cli import run_jobs, writing
    run_jobs({"lookalike_audience": writing(lookalike_audience), "tag_associations": writing(tag_associations),
              "user_tag_periods": writing(user_tag_periods)}, argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
