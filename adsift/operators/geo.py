"""Locations of ad events: coordinates, geohash cells and business areas.

The business-area cache maps a 9-character geohash cell to the names of the
business areas there; an empty list means the cell is known to have none,
and a cell without a row is unknown.  Unknown cells are resolved through
stored reverse-geocoder replies (or a caller's resolver), and successes -
empty ones included - are added to the cache.  Failures stay uncached.

Events are reduced before they meet the cache: per cell (to find missing
cells) or per (user, cell) (to tag users), so the join never carries raw
events, and a venue that repeats in many events costs one row per task.
Spark chooses how to join the cache by its size in bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsift.functions.geohash import geohash
from adsift.functions.json import is_string, strict_json
from adsift.functions.numbers import parse_decimal

CELL_PRECISION = 9
CACHE_SCHEMA = T.StructType([T.StructField("geohash", T.StringType(), True),
                             T.StructField("areas", T.ArrayType(T.StringType(), True), True)])
REPLY_SCHEMA = T.StructType([T.StructField("geohash", T.StringType(), True),
                             T.StructField("location", T.StringType(), True),
                             T.StructField("fetched_at", T.TimestampType(), True),
                             T.StructField("body", T.StringType(), True)])


def coordinates() -> tuple[Column, Column]:
    """(lon, lat) parsed strictly as decimals; NULL when they do not parse."""
    return parse_decimal(F.col("longtitute")), parse_decimal(F.col("lat"))


def valid_coordinates() -> Column:
    """Both parse, with -180 < lon < 180 and -90 < lat < 90."""
    lon, lat = coordinates()
    return F.coalesce((lon > -180) & (lon < 180) & (lat > -90) & (lat < 90), F.lit(False))


def with_valid_coordinates(events: DataFrame, keep: list[str]) -> DataFrame:
    """Events with valid coordinates: the `keep` columns plus the parsed
    `lon` and `lat_value`.

    The parsed values pass through an `inline` generator, so the range filter
    and the geohash read them as columns instead of re-running the parse.
    Only `keep` passes the generator, so the scan still reads just the
    columns that are used.
    """
    lon, lat = coordinates()
    cols = [c for c in keep if c not in ("lon", "lat_value")]
    parsed = events.select(F.inline(F.array(F.struct(
        *[F.col(c) for c in cols], lon.alias("lon"), lat.alias("lat_value")))))
    return parsed.where((F.col("lon") > -180) & (F.col("lon") < 180)
                        & (F.col("lat_value") > -90) & (F.col("lat_value") < 90))


def with_cells(valid_events: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Adds `cell`, the geohash of the event's (lat, lon)."""
    return valid_events.withColumn("cell", geohash(F.col("lat_value"), F.col("lon"), precision))


def cell_points(cells: DataFrame) -> DataFrame:
    """Per cell: the smallest (lon, lat) point and the number of events."""
    return cells.groupBy("cell").agg(
        F.min(F.struct(F.col("lon"), F.col("lat_value").alias("lat"))).alias("p"),
        F.count(F.lit(1)).alias("events")).select(
        "cell", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), "events")


def _cache_side(cache: DataFrame) -> DataFrame:
    return cache.select(F.col("geohash").alias("cell"), "areas")


def lookup_cells(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Every distinct cell with `hit` and the cached `areas` (NULL on a miss)."""
    distinct = cells.select("cell").distinct()
    joined = distinct.join(_cache_side(cache).withColumn("hit", F.lit(True)), "cell", "left")
    return joined.select("cell", F.coalesce(F.col("hit"), F.lit(False)).alias("hit"), "areas")


def missing_cells(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells the cache lacks, each with one point to resolve and its event count."""
    return cell_points(cells).join(_cache_side(cache).select("cell"), "cell", "left_anti")


def reply_areas(replies: DataFrame) -> DataFrame:
    """Successful replies (status "1") with their business-area names, in order.

    Names are the string `name` fields of
    `regeocode.addressComponent.businessAreas`; a missing list, `[]`, `[[]]`
    and objects without a name give none.  Unparsable bodies fail.
    """
    v = strict_json(F.col("body"))
    status = F.try_variant_get(v, "$.status", "variant")
    ok = is_string(status) & (F.try_variant_get(status, "$", "string") == "1")
    listed = F.try_variant_get(v, "$.regeocode.addressComponent.businessAreas", "array<variant>")
    names = F.transform(F.coalesce(listed, F.array().cast("array<variant>")),
                        lambda x: F.try_variant_get(x, "$.name", "variant"))
    names = F.transform(F.filter(names, lambda n: is_string(n)),
                        lambda n: F.try_variant_get(n, "$", "string"))
    return replies.where(ok).select("geohash", names.alias("areas"))


def refresh_cache(cache: DataFrame, missing: DataFrame, replies: DataFrame) -> DataFrame:
    """The cache plus successful replies for its missing cells."""
    found = reply_areas(replies).join(missing.select(F.col("cell").alias("geohash")), "geohash",
                                      "left_semi")
    new = found.join(cache.select("geohash"), "geohash", "left_anti")
    return cache.select("geohash", "areas").unionByName(new)


def resolve_with(missing: DataFrame, resolver: Callable[[pd.DataFrame], pd.DataFrame],
                 max_partitions: int | None = None) -> DataFrame:
    """Replies for missing cells from a caller's resolver, called once per
    batch of cells inside the tasks (for example a client of a geocoding
    service).  `resolver` takes columns cell, lon, lat and returns the
    columns of `REPLY_SCHEMA`.  `max_partitions` caps the concurrent callers.

    Spark may retry a task, so store the replies before joining to them.
    """
    cells = missing.select("cell", "lon", "lat")
    if max_partitions:
        cells = cells.repartition(max_partitions, "cell")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield resolver(batch)
    return cells.mapInPandas(call, REPLY_SCHEMA)


def area_tag_counts(qualifying_cells: DataFrame, cache: DataFrame) -> DataFrame:
    """(user_id, tag, weight): one unprefixed tag per cached area name of the
    event's exact cell.  Events are first counted per (user, cell)."""
    per_cell = qualifying_cells.groupBy("user_id", "cell").agg(F.count(F.lit(1)).alias("n"))
    return area_tags_from_cell_counts(per_cell, cache)


def resolve_cell_tags(counts: DataFrame, cache: DataFrame, cell_family: str) -> DataFrame:
    """(user_id, tag, weight) from (user_id, family, tag, weight) counts in
    which rows of `cell_family` carry an event cell as their tag: each such
    row becomes one tag per cached area name of the cell, other rows stay.
    Only the per-cell rows meet the cache.
    """
    is_cell = F.col("family") == cell_family
    fixed = counts.where(~is_cell).select("user_id", "tag", "weight")
    per_cell = counts.where(is_cell).select("user_id", F.col("tag").alias("cell"),
                                            F.col("weight").alias("n"))
    return fixed.unionByName(area_tags_from_cell_counts(per_cell, cache))


def area_tags_from_cell_counts(per_cell: DataFrame, cache: DataFrame) -> DataFrame:
    """Area tags from event counts per (user_id, cell, n)."""
    joined = per_cell.join(_cache_side(cache), "cell")
    tags = joined.select("user_id", "n", F.explode("areas").alias("tag"))
    return tags.groupBy("user_id", "tag").agg(F.sum("n").cast("bigint").alias("weight"))
