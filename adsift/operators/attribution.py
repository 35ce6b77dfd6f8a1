"""Crediting clicks to the impressions that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.functions.times import exact_time
from adsift.session import stored

_GROUP = ["user_id", "advertisersid"]


def credited_clicks(events: DataFrame) -> DataFrame:
    """Every effective click with the latest effective impression of the same user and
    advertiser that is not later.

    Returns `sessionid, advertisersid, user_id, click_time` and the impression's
    `impression_sessionid, impression_time, adcreativeid`, null if there is none and for clicks
    without a user or an exact time.  Of impressions at the same time the greatest session id
    counts, then the greatest creative.

    Most impressions lie on the day of the click, so days are searched one by one, which
    keeps a very busy user from filling one task.  Only for clicks without an impression that day the
    last ones of earlier days are looked up.
    """
    time = exact_time()
    rows = stored(events.where("iseffective = 1 and requestmode in (2, 3)").select(
        "sessionid", "advertisersid", ids.user_id().alias("user_id"), F.col("requestdate").alias("click_time"),
        (F.col("requestmode") == 3).alias("click"), time.alias("time"), F.substring(time, 1, 10).alias("day"),
        F.struct(time.alias("time"), "sessionid", "adcreativeid").alias("shown")), "ads-shown-and-clicked")
    usable = F.col("user_id").isNotNull() & F.col("time").isNotNull() & F.col("advertisersid").isNotNull()
    timed = rows.where(usable)
    impression = F.when(~F.col("click"), F.col("shown"))
    before = Window.partitionBy(*_GROUP, "day").orderBy("time", "click", "shown") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clicks = timed.withColumn("same_day", F.last(impression, ignorenulls=True).over(before)).where("click")

    days = timed.groupBy(*_GROUP, "day").agg(F.max(impression).alias("last_shown"))
    earlier = Window.partitionBy(*_GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("earlier", F.last("last_shown", ignorenulls=True).over(earlier)) \
        .where("earlier is not null").drop("last_shown")
    found = clicks.where("same_day is not null").withColumn("credited", F.col("same_day"))
    searched = clicks.where("same_day is null").join(carried, [*_GROUP, "day"], "left").withColumn("credited", F.col("earlier"))
    none = rows.where("click").where(~usable).withColumn("credited", F.lit(None).cast(rows.schema["shown"].dataType))
    columns = ["sessionid", "advertisersid", "user_id", "click_time",
               F.col("credited.sessionid").alias("impression_sessionid"),
               F.col("credited.time").alias("impression_time"), "credited.adcreativeid"]
    return found.select(*columns).unionByName(searched.select(*columns)).unionByName(none.select(*columns))
