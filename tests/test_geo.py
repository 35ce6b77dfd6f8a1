import pytest
from pyspark.sql import functions as F

from adsift.functions.geohash import geohash
from adsift.operators import geo
from adsift.plans import geo as gp
from tests.compare import assert_same, duck

CASES = [
    (gp.valid_coordinate_events, gp.VALID_COORDINATE_EVENTS_SQL),
    (gp.event_geo_cells, gp.EVENT_GEO_CELLS_SQL),
    (gp.business_areas_from_replies, gp.BUSINESS_AREAS_FROM_REPLIES_SQL),
    (gp.area_cache_lookup, gp.AREA_CACHE_LOOKUP_SQL),
    (gp.missing_area_cells, gp.MISSING_AREA_CELLS_SQL),
    (gp.refresh_area_cache, gp.REFRESH_AREA_CACHE_SQL),
    (gp.business_area_tags, gp.BUSINESS_AREA_TAGS_SQL),
    (gp.user_profiles_geo, gp.USER_PROFILES_GEO_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, query, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_geohash_examples(spark):
    df = spark.createDataFrame([(57.64911, 10.40744), (39.9, 116.4), (0.0, 0.0)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["u4pruydqq", "wx4fbxxfk", "s00000000"]


def test_geohash_matches_bisection(spark):
    import random
    rnd = random.Random(7)
    pts = [(rnd.uniform(-89.999, 89.999), rnd.uniform(-179.999, 179.999)) for _ in range(2000)]
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"

    def bisect(lat, lon):
        lo = [-180.0, -90.0]
        hi = [180.0, 90.0]
        bits = []
        for i in range(45):
            k = 0 if i % 2 == 0 else 1
            v = lon if k == 0 else lat
            mid = (lo[k] + hi[k]) / 2
            if v >= mid:
                bits.append(1)
                lo[k] = mid
            else:
                bits.append(0)
                hi[k] = mid
        return "".join(alphabet[int("".join(map(str, bits[j:j + 5])), 2)] for j in range(0, 45, 5))
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"))).collect()]
    assert got == [bisect(a, b) for a, b in pts]


def test_coordinate_rules(spark):
    rows = [("0", "0"), ("180", "0"), ("0", "-90"), ("", "1"), (" 12.5\t", "+3"), ("NaN", "1"),
            ("1e1", "2E-1"), ("Infinity", "0"), (None, "1"), ("200.5", "1"), ("1.5d", "1")]
    df = spark.createDataFrame(rows, "longtitute string, lat string")
    kept = [(r.lon, r.lat_value) for r in geo.with_valid_coordinates(df, []).collect()]
    assert kept == [(0.0, 0.0), (12.5, 3.0), (10.0, 0.2)]


def test_reply_statuses(spark):
    # Made-up geocoder replies for the test.
    bodies = [("a", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[]}}}'),
              ("b", '{"status":"0"}'),
              ("c", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":'
                    '[{"name":"Harbour"},{"id":1},{"name":"\\u6f9c"}]}}}'),
              ("d", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]}}}'),
              ("e", '{"status":"1","regeocode":'), ("f", '{"status":1}')]
    replies = spark.createDataFrame(bodies, "geohash string, body string")
    got = {r.geohash: r.areas for r in geo.reply_areas(replies).collect()}
    assert got == {"a": [], "c": ["Harbour", "澜"], "d": []}


def test_refresh_is_idempotent_and_warm_equals_cold(spark, sf, scratch):
    first = gp.refresh_area_cache(spark, sf, scratch + "/c1")
    again = gp.refresh_area_cache(spark, sf, scratch + "/c2", cache=first)
    assert again.count() == first.count()
    cold = gp.full_tag_counts(spark, sf, scratch + "/c3")
    assert cold.count() > 0
    warm_cells = gp._qualifying_cells(spark, sf)
    from adsift.operators import tags as to
    fixed = to.count_tags(to.tag_rows(warm_cells, to.FULL, gp.app_dictionary(spark, sf),
                                      gp.stopword_set(spark, sf)))
    warm = to.add_counts(fixed, geo.area_tag_counts(warm_cells, first))
    assert cold.exceptAll(warm).count() == 0 and warm.exceptAll(cold).count() == 0


def test_resolver_fills_missing_cells(spark, sf, scratch):
    from adsift.sources import tables

    def _stub_resolver(cells):
        """A stand-in geocoding client: made-up replies, one area per cell."""
        import pandas as pd
        bodies = ['{"status":"1","regeocode":{"addressComponent":{"businessAreas":'
                  f'[{{"name":"Area {c[:3]}"}}]}}}}}}' for c in cells["cell"]]
        return pd.DataFrame({"geohash": cells["cell"],
                             "location": cells["lon"].astype(str) + "," + cells["lat"].astype(str),
                             "fetched_at": pd.Timestamp("2024-03-01"), "body": bodies})

    cache = tables.table(spark, sf, "area_cache")
    missing = geo.missing_cells(gp._cells(spark, sf), cache)
    replies = geo.resolve_with(missing, _stub_resolver, max_partitions=2)
    replies.write.parquet(scratch + "/replies")
    stored = spark.read.parquet(scratch + "/replies")
    fresh = geo.refresh_cache(cache, missing, stored)
    assert fresh.count() == cache.count() + missing.count()
    assert geo.missing_cells(gp._cells(spark, sf), fresh).count() == 0
