"""Daily limits on the ads that a user is shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.functions.times import exact_time


def impressions(events: DataFrame) -> DataFrame:
    """`user_id, day, reached_at` of the effective impressions that have a user and an exact time."""
    time = exact_time()
    return events.where("requestmode = 2 and iseffective = 1").select(
        ids.user_id().alias("user_id"), F.substring(time, 1, 10).alias("day"), time.alias("reached_at")) \
        .where("user_id is not null and reached_at is not null")


def _numbered(shown: DataFrame) -> DataFrame:
    return shown.withColumn("n", F.row_number().over(Window.partitionBy("user_id", "day").orderBy("reached_at")))


def first_of_day(shown: DataFrame, limit: int) -> DataFrame:
    """Each user's first `limit` impressions of each day.  No others can decide when the limit
    was reached, whatever comes later; tasks drop them before the shuffle."""
    return _numbered(shown).where(F.col("n") <= limit).drop("n")


def limit_reached(shown: DataFrame, limit: int) -> DataFrame:
    """The impression with which each user reached `limit` on each day."""
    return _numbered(shown).where(F.col("n") == limit).drop("n")
