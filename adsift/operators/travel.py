"""Distances on the globe: who was near a place, and who moved faster than anyone can."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsift.session import stored

EARTH_KM = 6371.0


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs `lon, lat` in degrees."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(
        F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _in_space(point: Column) -> list[Column]:
    """The point's three coordinates in km from the centre of the earth."""
    lon, lat = F.radians(point["lon"]), F.radians(point["lat"])
    return [EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat)]


def points_near_places(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Pairs `point, name` of distinct `points` (`point`) with a place (`name`, `place`) of that name
    at most `radius_km` away.

    Space is cut into cubes as wide as the radius.  A point lies in one cube and a place is filed
    in its own and the 26 around it, so both meet by an equality join, also across
    the date line and at the poles.
    """
    straight = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2))
    # A little wider, so that rounding can't part a point from a place at the very limit.
    side = max(straight * 1.000001, 0.001)

    def cubes(point: Column, steps: Column) -> Column:
        return F.struct(*(F.floor(x / side + steps[i]).alias(f"c{i}") for i, x in enumerate(_in_space(point))))

    around = F.array(*(F.array(*(F.lit(i // 3 ** k % 3 - 1) for k in range(3))) for i in range(27)))
    filed = places.distinct().withColumn("cube", F.explode(F.transform(around, lambda steps: cubes(F.col("place"), steps))))
    here = points.select("point").distinct().withColumn("cube", cubes(F.col("point"), F.array(*[F.lit(0)] * 3)))
    return here.join(filed, "cube").where(distance_km(F.col("point"), F.col("place")) <= radius_km) \
        .select("point", "name").distinct()


def footfall(visits: DataFrame, places: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """`name, events, users`: how many `visits` (`point`, `user_id`) and different users came within
    `radius_km` of any place of each name.  A visit counts once for a name."""
    # Stored, so that the join is between plain shuffles and a very busy point can be split.
    counts = stored(visits.groupBy("point", "user_id").agg(F.count("*").alias("n")), "visits")
    near = stored(points_near_places(counts, places, radius_km), "points-near-places")
    totals = counts.join(near, "point").groupBy("name", "user_id").agg(F.sum("n").alias("n")) \
        .groupBy("name").agg(F.sum("n").alias("events"), F.count("user_id").alias("users"))
    return places.select("name").distinct().join(totals, "name", "left").select(
        "name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "users")))


def impossible_travel(visits: DataFrame, slack_km: float = 50.0, km_per_hour: float = 1000.0) -> DataFrame:
    """`user_id, events, jumps, max_km` of users who made a jump: two neighbouring `visits`
    (`user_id`, `seconds`, `point`) further apart than `slack_km` and the time between them allow.

    Neighbours are sought within each day, then between the last visit of a day and the first of the
    next day with any, so that no task gets all visits of a very busy user.
    """
    counts = stored(visits.groupBy("user_id", "seconds", "point").agg(F.count("*").alias("n"))
                    .withColumn("day", F.floor(F.col("seconds") / 86400)), "visits")
    visit = F.struct("seconds", "point")
    within = Window.partitionBy("user_id", "day").orderBy("seconds", "point")
    pairs = counts.select("user_id", F.lag(visit).over(within).alias("a"), visit.alias("b"))
    days = counts.groupBy("user_id", "day").agg(F.min(visit).alias("b"), F.max(visit).alias("last"))
    between = days.select("user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("day")).alias("a"), "b")
    km = distance_km(F.col("a.point"), F.col("b.point"))
    jumps = pairs.unionByName(between).where("a is not null").withColumn("km", km).where(
        F.col("km") > slack_km + km_per_hour * (F.col("b.seconds") - F.col("a.seconds")) / 3600) \
        .groupBy("user_id").agg(F.count("*").alias("jumps"), F.max("km").alias("max_km"))
    return counts.groupBy("user_id").agg(F.sum("n").alias("events")).join(jumps, "user_id")
