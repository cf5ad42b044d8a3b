"""Neighbour and peer comparisons against brute force; places and ratings are made up for the tests."""

import math
import random

import pytest

from branchpulse.operators.neighbours import neighbour_gaps, peer_gaps


def distance(a, b):
    (lat1, lng1), (lat2, lng2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("radius", [150.0, 2_000.0, 3_000_000.0])
def test_neighbour_means_match_brute_force(spark, radius):
    """Crowded and lonely places, shared spots, both sides of longitude 180, and a pole."""
    rng = random.Random(7)
    spots = [(33.5 + rng.gauss(0, 0.01), -7.6 + rng.gauss(0, 0.01)) for _ in range(120)]
    spots += [spots[0]] * 4 + [(10.0, 179.9999), (10.0, -179.9999), (10.0, 180.0), (89.9999, 0.0), (89.9999, 180.0), (-40.0, 5.0)]
    places = [(str(i), lat, lng, 1, rng.uniform(1, 5)) for i, (lat, lng) in enumerate(spots)]
    frame = spark.createDataFrame(places, "place_id string, lat double, lng double, rated long, mean_rating double")
    rows = {r["place_id"]: r for r in neighbour_gaps(frame, radius).collect()}
    assert len(rows) == len(places)
    for name, lat, lng, _, mean in places:
        near = [p[4] for p in places if p[0] != name and distance((lat, lng), p[1:3]) <= radius]
        row = rows[name]
        assert row["neighbours"] == len(near)
        if near:
            assert row["neighbour_mean"] == pytest.approx(sum(near) / len(near)) and row["gap"] == pytest.approx(mean - sum(near) / len(near), abs=2e-9)
        else:
            assert row["neighbour_mean"] is None and row["gap"] is None


def test_peers_are_the_other_members_of_the_group(spark):
    rows = [("A", "a1", 5.0), ("A", "a1", 3.0), ("A", "a2", 1.0), ("A", "a3", 2.0), ("B", "b1", 4.0), (None, "n1", 1.0), (None, "n2", 2.0)]
    got = peer_gaps(spark.createDataFrame(rows, "bank string, branch string, rating double"), ["bank"], "branch").collect()
    assert {r["branch"]: tuple(r)[2:] for r in got} == {
        "a1": (2, 4.0, 2, 1.5, 2.5), "a2": (1, 1.0, 2, 3.0, -2.0), "a3": (1, 2.0, 2, 2.5, -0.5), "b1": (1, 4.0, 0, None, None),
        "n1": (1, 1.0, 1, 2.0, -1.0), "n2": (1, 2.0, 1, 1.0, 1.0)}
