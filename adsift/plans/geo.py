"""Geo jobs: event cells, the business-area cache and full user profiles.

`user_profiles_geo` first refreshes the area cache - missing cells are
resolved from the stored geocoder replies and the new cache is written to a
new folder - and only then tags events, so tagging has no side effects and
a cold or a warm cache gives the same profiles.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions.geohash import GEOHASH_ALPHABET
from adsift.functions.numbers import DECIMAL_PATTERN
from adsift.operators import geo
from adsift.operators import profiles as po
from adsift.operators import tags as to
from adsift.plans.lookups import app_dictionary, stopword_set
from adsift.plans.profiles import PROFILE_SCHEMA, QUALIFYING_SQL, tag_rows_sql
from adsift.session import stored, work_dir
from adsift.sources import sinks, tables


CELL_FAMILY = "_cell"


def _cells(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    events = tables.events(spark, data_dir)
    return geo.with_cells(geo.with_valid_coordinates(events, keep or []))


def valid_coordinate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = geo.with_valid_coordinates(tables.events(spark, data_dir), ["sessionid"])
    return valid.select("sessionid", "lon", valid["lat_value"].alias("lat"))


def event_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir, ["sessionid"]).select("sessionid", "cell")


def business_areas_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.reply_areas(tables.table(spark, data_dir, "geocoder_replies"))


def area_cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.lookup_cells(_cells(spark, data_dir), tables.table(spark, data_dir, "area_cache"))


def missing_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.missing_cells(_cells(spark, data_dir), tables.table(spark, data_dir, "area_cache"))


def refresh_area_cache(spark: SparkSession, data_dir: str, output: str | None = None,
                       cache: DataFrame | None = None) -> DataFrame:
    """Adds successful replies for missing cells to the cache, writes the new
    cache to `output` (a new folder) and returns it read back."""
    output = output or work_dir(spark, "area_cache")
    cache = cache if cache is not None else tables.table(spark, data_dir, "area_cache")
    missing = geo.missing_cells(_cells(spark, data_dir), cache)
    fresh = geo.refresh_cache(cache, missing, tables.table(spark, data_dir, "geocoder_replies"))
    fresh.write.mode("errorifexists").parquet(output)
    return spark.read.schema(geo.CACHE_SCHEMA).parquet(output)


def _qualifying_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = to.qualifying(tables.events(spark, data_dir))
    return geo.with_cells(geo.with_valid_coordinates(ev, to.TAG_INPUT_COLUMNS))


def business_area_tags(spark: SparkSession, data_dir: str,
                       cache_output: str | None = None) -> DataFrame:
    """Users tagged by the business areas at their events' cells."""
    cache = refresh_area_cache(spark, data_dir, cache_output)
    return geo.area_tag_counts(_qualifying_cells(spark, data_dir), cache)


def full_tag_counts(spark: SparkSession, data_dir: str,
                    cache_output: str | None = None) -> DataFrame:
    """All tag families, business areas included, over events with valid
    coordinates; the cache is refreshed and stored first."""
    cache = refresh_area_cache(spark, data_dir, cache_output)
    cells = _qualifying_cells(spark, data_dir)
    # The event's cell rides along as one more (hidden) family, so that one
    # scan and one shuffle count both the tags and the (user, cell) pairs.
    rows = to.tag_rows(cells, to.FULL, app_dictionary(spark, data_dir),
                       stopword_set(spark, data_dir), custom={CELL_FAMILY: [F.col("cell")]},
                       keep_family=True)
    # Stored, so that events are scanned and tagged once for both kinds of rows.
    counts = stored(to.count_tags(rows), "tag_counts")
    resolved = geo.resolve_cell_tags(counts, cache, CELL_FAMILY)
    return to.add_counts(resolved)


def user_profiles_geo(spark: SparkSession, data_dir: str, output: str | None = None,
                      cache_output: str | None = None) -> DataFrame:
    """Writes full profiles as JSON lines (replacing `output`) and returns
    them read back."""
    output = output or work_dir(spark, "profiles_geo")
    sinks.write_json(po.nest_profiles(full_tag_counts(spark, data_dir, cache_output)), output)
    return spark.read.schema(PROFILE_SCHEMA).json(output)


# ------------------------------------------------------------ DuckDB SQL

def _decimal_sql(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{DECIMAL_PATTERN}', 1), '') AS DOUBLE)"


def _spread_sql(x: str, nbits: int, offset: int) -> str:
    return " | ".join(f"(((({x}) >> {i}) & 1) << {2 * i + offset})" for i in range(nbits))


def _geohash_sql(lat: str, lon: str) -> str:
    lonb = (f"LEAST(GREATEST(CAST(floor(({lon} - -180.0) * {float(1 << 23) / 360.0!r}) AS BIGINT),"
            f" 0), {(1 << 23) - 1})")
    latb = (f"LEAST(GREATEST(CAST(floor(({lat} - -90.0) * {float(1 << 22) / 180.0!r}) AS BIGINT),"
            f" 0), {(1 << 22) - 1})")
    code = f"(({_spread_sql(lonb, 23, 0)}) | ({_spread_sql(latb, 22, 1)}))"
    chars = [f"substr('{GEOHASH_ALPHABET}', CAST(((({code}) >> {40 - 5 * k}) & 31) AS INTEGER) + 1, 1)"
             for k in range(9)]
    return " || ".join(chars)


def _valid_sql(src: str, valid: str = "valid", cells: str = "cells") -> str:
    return f"""
{valid} AS (SELECT * FROM (SELECT e.*, {_decimal_sql('longtitute')} AS lon_v,
  {_decimal_sql('lat')} AS lat_v FROM {src} e) x
  WHERE lon_v > -180 AND lon_v < 180 AND lat_v > -90 AND lat_v < 90),
{cells} AS (SELECT *, {_geohash_sql('lat_v', 'lon_v')} AS cell FROM {valid})"""


VALID_COORDINATE_EVENTS_SQL = ("WITH " + _valid_sql("ad_events")
                               + "\nSELECT sessionid, lon_v AS lon, lat_v AS lat FROM valid")

EVENT_GEO_CELLS_SQL = "WITH " + _valid_sql("ad_events") + "\nSELECT sessionid, cell FROM cells"

REPLY_AREAS_SQL = """
SELECT geohash, COALESCE(list_transform(list_filter(
    CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') AS JSON[]),
    lambda x: json_type(x, '$.name') = 'VARCHAR'), lambda x: x ->> '$.name'), []) AS areas
FROM geocoder_replies
WHERE json_valid(body) AND json_type(body, '$.status') = 'VARCHAR' AND body ->> '$.status' = '1'"""

BUSINESS_AREAS_FROM_REPLIES_SQL = REPLY_AREAS_SQL

AREA_CACHE_LOOKUP_SQL = "WITH " + _valid_sql("ad_events") + """
SELECT c.cell, a.geohash IS NOT NULL AS hit, a.areas
FROM (SELECT DISTINCT cell FROM cells) c LEFT JOIN area_cache a ON a.geohash = c.cell"""

_MISSING = """
missing AS (SELECT cell, min(struct_pack(lon := lon_v, lat := lat_v)) AS p,
  CAST(count(*) AS BIGINT) AS events FROM cells
  WHERE cell NOT IN (SELECT geohash FROM area_cache) GROUP BY cell)"""

_REFRESHED = f"""
refreshed AS (SELECT geohash, areas FROM area_cache UNION ALL
  SELECT r.geohash, r.areas FROM ({REPLY_AREAS_SQL}) r WHERE r.geohash IN (SELECT cell FROM missing))"""

MISSING_AREA_CELLS_SQL = ("WITH " + _valid_sql("ad_events") + "," + _MISSING
                          + "\nSELECT cell, p.lon AS lon, p.lat AS lat, events FROM missing")

REFRESH_AREA_CACHE_SQL = ("WITH " + _valid_sql("ad_events") + "," + _MISSING + "," + _REFRESHED
                          + "\nSELECT geohash, areas FROM refreshed")

_GEO_BASE = (QUALIFYING_SQL + "," + _valid_sql("ad_events") + "," + _MISSING + "," + _REFRESHED
             + "," + _valid_sql("q", "qvalid", "qcells"))

_AREA_ROWS = ("SELECT c.user_id, unnest(r.areas) AS tag FROM qcells c "
              "JOIN refreshed r ON r.geohash = c.cell")

BUSINESS_AREA_TAGS_SQL = (_GEO_BASE + f",\nt AS ({_AREA_ROWS})\n"
                          "SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY ALL")

USER_PROFILES_GEO_SQL = (
    _GEO_BASE + ",\nt AS (" + tag_rows_sql(
        ["ad_slot", "channel", "app", "os", "network", "carrier", "region", "keyword"], "qcells")
    + f"\nUNION ALL {_AREA_ROWS}),\n"
    "c AS (SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY ALL)\n"
    "SELECT user_id, list(struct_pack(tag := tag, weight := weight) ORDER BY tag) AS tags "
    "FROM c GROUP BY user_id")


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.geo user_profiles_geo --input DIR --output DIR`."""
    from adsift.plans.cli import run_jobs
    run_jobs({"user_profiles_geo": lambda s, i, o: user_profiles_geo(
                  s, i, o + "/profiles", o + "/area_cache"),
              "refresh_area_cache": lambda s, i, o: refresh_area_cache(s, i, o)},
             argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
