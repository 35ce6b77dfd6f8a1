"""How many different people were reached, from daily summaries that can be merged.

A summary is a HyperLogLog sketch of the users seen in one province on one day: about 4 KB
at most, whatever the traffic.  Sketches of any days and provinces merge into one of the same
size, so questions about periods never go back to the events.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.functions.times import calendar_day

SKETCH_BITS = 12  # a standard error of 1.6 %; exact for small numbers


def daily_sketches(events: DataFrame) -> DataFrame:
    """`provincename, day, sketch` of the users in each province's events of each day.  Events
    whose request time does not begin with a real date are left out."""
    return events.select("provincename", calendar_day().alias("day"), ids.user_id().alias("user_id")) \
        .where("day is not null").groupBy("provincename", "day").agg(
            F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("sketch"))


def rolling_reach(daily: DataFrame, days: int = 7) -> DataFrame:
    """`provincename, day, users`: the estimated number of different users in the `days` days
    that end with each stored day.  Days without events are days too."""
    if days < 1:
        raise ValueError("days must be 1 or more")
    number = F.unix_date("day").cast("bigint")
    period = Window.partitionBy("provincename").orderBy(number).rangeBetween(-(days - 1), Window.currentRow)
    return daily.select("provincename", "day", F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(period)).alias("users"))


def reach_between(daily: DataFrame, first_day: datetime.date, last_day: datetime.date,
                  provinces: list[str] | None = None) -> int:
    """The estimated number of different users from `first_day` to `last_day` in some provinces
    together, or in all."""
    rows = daily.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    if provinces is not None:
        rows = rows.where(F.col("provincename").isin(*provinces))
    return rows.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0
