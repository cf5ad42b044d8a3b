"""Search plans against a step-by-step version; the places are made up, but for those of the stored catalog."""

import math
import random

import pytest

from branchpulse.operators.search_points import plan_searches
from branchpulse.plans import collection


def distance(lat1, lng1, lat2, lng2):
    lat1, lng1, lat2, lng2 = map(math.radians, (lat1, lng1, lat2, lng2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))


def split_by_hand(places, page_size, max_radius, cell=(-90.0, 90.0, -180.0, 180.0), splits=0, inside=None):
    inside = places if inside is None else inside
    if not inside:
        return []
    south, north, west, east = cell
    lat, lng = (south + north) / 2, (west + east) / 2
    radius = math.ceil(max(distance(lat, lng, *p) for p in inside))
    found = sum(distance(lat, lng, *p) <= radius for p in places)
    if splits == 22 or found <= page_size and radius <= max_radius:
        return [(lat, lng, splits, radius, len(inside), found)]
    return [row for rows, low, high in (([p for p in inside if p[0] < lat], south, lat), ([p for p in inside if p[0] >= lat], lat, north))
            for part, left, right in (([p for p in rows if p[1] < lng], west, lng), ([p for p in rows if p[1] >= lng], lng, east))
            for row in split_by_hand(places, page_size, max_radius, (low, high, left, right), splits + 1, part)]


def test_plan_matches_splitting_by_hand(spark):
    rng = random.Random(3)
    places = [(33.5 + rng.gauss(0, 0.02), -7.6 + rng.gauss(0, 0.02)) for _ in range(150)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(33.5, -7.6)] * 7 + [(0.0, 0.0), (45.0, 90.0), (90.0, 180.0), (-90.0, -180.0), (89.99, 10.0), (89.99, -170.0), (12.0, 180.0), (12.0, -180.0)]
    frame = spark.createDataFrame(places + [(None, 1.0), (91.0, 0.0), (float("nan"), 0.0)], "lat double, lng double")
    for page_size, radius in ((5, 70_000.0), (20, 500_000.0)):
        got = sorted(tuple(r) for r in plan_searches(frame, page_size, radius).collect())
        assert got == sorted(split_by_hand(places, page_size, radius))
    assert plan_searches(frame.limit(0), 5, 100.0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_matches_splitting_by_hand(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/places.parquet").where("array_contains(types, 'bank')").select("lat", "lng").collect()
    got = sorted(tuple(r) for r in collection.plan_search_points(spark, f"{data_root}/{folder}").collect())
    assert got == sorted(split_by_hand([tuple(r) for r in rows], 20, 70_000))


def test_places_in_all_sizes_of_cell_are_never_sent_to_each_worker(spark):
    plan = plan_searches(spark.range(1).selectExpr("33.5D AS lat", "-7.6D AS lng"), 5, 70_000.0)
    assert "BroadcastExchange" not in plan._jdf.queryExecution().executedPlan().toString()
