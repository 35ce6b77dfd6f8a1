import calendar
import itertools
import json
import math
import time
from collections import defaultdict

import pytest

from adsift.functions.geohash import GEOHASH_ALPHABET, cell_centre
from adsift.operators import travel
from adsift.plans import geo, travel as plans
from pyspark.sql import functions as F


def km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (tuple(map(math.radians, p)) for p in (a, b))
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_b - lon_a)
    if cosine < 0.999:
        return 6371 * math.acos(max(-1, cosine))
    return 12742 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2
                                       + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2))


def centre(cell):
    """By bisection, longitude first; None for text that is no cell."""
    if len(cell) != 9 or set(cell) - set(GEOHASH_ALPHABET):
        return None
    sides = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = "".join(f"{GEOHASH_ALPHABET.index(c):05b}" for c in cell)
    for side, bit in zip(itertools.cycle(sides), bits):
        side[bit == "0"] = sum(side) / 2
    return tuple(sum(side) / 2 for side in sides)


def events_of(spark, data_dir):
    frame = spark.read.parquet(f"{data_dir}/ad_events.parquet")
    from adsift.functions import ids
    rows = frame.select(ids.user_id().alias("user"), "requestdate", "longtitute", "lat").collect()
    for r in rows:
        try:
            lon, lat = float(r.longtitute), float(r.lat)
        except (TypeError, ValueError):
            continue
        if -180 < lon < 180 and -90 < lat < 90:
            yield r.user, r.requestdate, (lon, lat)


@pytest.mark.parametrize("which,radius", [("sf", 5.0), ("sf", 300.0), ("odd", 5.0)])
def test_footfall_equals_comparing_all(spark, request, which, radius):
    data_dir = request.getfixturevalue(which)
    places = defaultdict(set)
    cells = spark.read.parquet(f"{data_dir}/area_cache.parquet").select("geohash", "areas").collect()
    for r in cells + geo.business_areas_from_replies(spark, data_dir).collect():
        for name in r.areas or ():
            if name is not None and (point := centre(r.geohash)):
                places[name].add(point)
    visits = defaultdict(list)
    for user, _, point in events_of(spark, data_dir):
        visits[point].append(user)
    want = {name: [0, set()] for name in places}
    for point, users in visits.items():
        for name, own in places.items():
            if any(abs(p[1] - point[1]) < radius / 100 and km(p, point) <= radius for p in own):
                want[name][0] += len(users)
                want[name][1].update(u for u in users if u is not None)
    got = {r.area: (r.events, r.users) for r in plans.business_area_footfall(spark, data_dir, radius).collect()}
    assert got == {name: (n, len(users)) for name, (n, users) in want.items()}
    assert sum(n for n, _ in got.values()) > 0


def test_places_across_the_date_line_and_the_pole(spark):
    schema = "point struct<lon:double,lat:double>, user_id string"
    visits = spark.createDataFrame([((179.99, 0.0), "a"), ((10.0, 89.99), "b"), ((10.0, 89.99), None), ((0.0, 5.0), "c")], schema)
    places = spark.createDataFrame([("line", (-179.99, 0.0)), ("line", (-179.99, 0.001)), ("pole", (-170.0, 89.99)), ("far", (90.0, -5.0))],
                                   "name string, place struct<lon:double,lat:double>")
    got = {r.name: (r.events, r.users) for r in travel.footfall(visits, places, 3.0).collect()}
    assert got == {"line": (1, 1), "pole": (2, 1), "far": (0, 0)}
    everywhere = travel.footfall(visits, places, 30_000.0).collect()
    assert {(r.events, r.users) for r in everywhere} == {(4, 3)}


def test_cell_centres(spark):
    cells = ["wx4g0ec19", "000000000", "zzzzzzzzz", "WX4G0EC19", "wx4g0ec1", "wx4g0ec1a", ""]
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", cell_centre(F.col("cell")).alias("p"))
    assert {r.cell: r.p and tuple(r.p) for r in rows.collect()} == {c: centre(c) and pytest.approx(centre(c), abs=1e-9) for c in cells}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_impossible_travel_follows_the_rule(spark, request, which):
    data_dir = request.getfixturevalue(which)
    users = defaultdict(list)
    for user, date, point in events_of(spark, data_dir):
        try:
            when = calendar.timegm(time.strptime(date, "%Y-%m-%d %H:%M:%S"))
        except (TypeError, ValueError):
            continue
        if user is not None and point != (0, 0) and len(date) == 19:
            users[user].append((when, *point))
    want = {}
    for user, own in users.items():
        own.sort()
        jumps = [d for a, b in zip(own, own[1:]) if (d := km(a[1:], b[1:])) > 50 + 1000 * (b[0] - a[0]) / 3600]
        if jumps:
            want[user] = (len(own), len(jumps), pytest.approx(max(jumps), rel=1e-6))
    got = {r.user_id: (r.events, r.jumps, r.max_km) for r in plans.impossible_travel(spark, data_dir).collect()}
    assert got == want and got
