"""Where people were: footfall near business areas, and devices that can't be one device."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.functions.geohash import cell_centre
from adsift.functions.times import exact_time
from adsift.operators import geo, travel
from adsift.sources import tables


def _point() -> Column:
    return F.struct("lon", F.col("lat_value").alias("lat")).alias("point")


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events with valid coordinates, as `user_id, time, point`."""
    events = tables.events(spark, data_dir).select("*", ids.user_id().alias("user_id"), exact_time().alias("time"))
    return geo.with_valid_coordinates(events, ["user_id", "time"]).select("user_id", "time", _point())


def business_area_footfall(spark: SparkSession, data_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Events and people within 5 km of each business area, whose places are the centres of the
    cells that the area cache and the geocoder's replies list it for."""
    cells = tables.table(spark, data_dir, "area_cache").select("geohash", "areas").unionByName(
        geo.reply_areas(tables.table(spark, data_dir, "geocoder_replies")))
    places = cells.select(F.explode("areas").alias("name"), "geohash") \
        .select("name", cell_centre(F.col("geohash")).alias("place")) \
        .where("name is not null and place is not null")
    return travel.footfall(_visits(spark, data_dir).select("point", "user_id"), places, radius_km) \
        .withColumnRenamed("name", "area")


def impossible_travel(spark: SparkSession, data_dir: str, slack_km: float = 50.0,
                      km_per_hour: float = 1000.0) -> DataFrame:
    """User ids that turn up in places too far apart for one device.

    Events without a user, an exact time or a known place are left out; (0, 0) stands for an
    unknown place."""
    visits = _visits(spark, data_dir).where(
        "user_id is not null and time is not null and not (point.lon = 0 and point.lat = 0)")
    return travel.impossible_travel(visits.select("user_id", "point", F.unix_seconds(
        F.concat("time", F.lit("Z")).cast("timestamp")).alias("seconds")), slack_km, km_per_hour)


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.travel business_area_footfall --input DIR --output DIR`."""
    from adsift.plans.cli import run_jobs, writing
    run_jobs({"business_area_footfall": writing(business_area_footfall),
              "impossible_travel": writing(impossible_travel)}, argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
