"""Sums over everything within a radius of each point, without listing all pairs.

Points lie on a sphere, in space, and are sorted into cubes, cubes into larger cubes.
A search starts with the large ones. A cube inside the radius counts as a whole, one
outside is left, and one on the edge is opened. Only points in the smallest cubes on the
edge are measured one by one, so a crowded city costs little more than a village. Space
has neither poles nor a date line to care about.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.geo import EARTH_RADIUS_M, haversine_m

# Halvings of the cubes' side, from the radius on.
LEVELS = 5
_AXES = ("x", "y", "z")
# Cubes this close to the edge, as a share of the radius, are opened rather than judged.
_MARGIN = 1e-6


def _cube(side: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / side).alias(axis) for axis in _AXES))


def sums_within(points: DataFrame, radius_m: float, value: str, levels: int = LEVELS) -> DataFrame:
    """(lat, lng, n, total): for each distinct spot the number of points within ``radius_m`` and their sum of ``value``.

    ``points`` has lat and lng in degrees. The spot's own points are among those counted,
    and so are points at exactly the radius.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    spots = (points.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
             .withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})).checkpoint()
    reach = 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) or 1e-12  # straight through the sphere
    sides = [reach / 2**level for level in range(levels)]
    around = F.explode(F.array(*(F.struct(*(F.lit(step).alias(axis) for axis, step in zip(_AXES, steps))) for steps in product((-1, 0, 1), repeat=3))))
    open_cubes = (spots.drop("n", "total").withColumn("_near", around).withColumn("_home", _cube(sides[0]))
                  .withColumn("cube", F.struct(*((F.col(f"_home.{a}") + F.col(f"_near.{a}")).alias(a) for a in _AXES))).drop("_near", "_home"))
    counted = []
    for level, side in enumerate(sides):
        # Cubes of this level by the larger cube that holds them; the first ones are found by themselves.
        outer = _cube(sides[max(level - 1, 0)])
        cubes = spots.groupBy(outer.alias("cube"), _cube(side).alias("inner")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        met = open_cubes.join(cubes, "cube").drop("cube").withColumnRenamed("inner", "cube")
        middle = F.sqrt(reduce(Column.__add__, (F.pow(F.col(a) - (F.col(f"cube.{a}") + 0.5) * side, F.lit(2)) for a in _AXES)))
        corner = side * math.sqrt(3) / 2
        judged = (met.withColumn("whole", middle + corner <= reach * (1 - _MARGIN)).where(F.col("whole") | (middle - corner <= reach * (1 + _MARGIN)))
                  .checkpoint())
        counted.append(judged.where("whole").select("lat", "lng", "n", "total"))
        open_cubes = judged.where("NOT whole").drop("whole", "n", "total")
    held = spots.select(_cube(sides[-1]).alias("cube"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "n", "total")
    apart = haversine_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
    counted.append(open_cubes.join(held, "cube").where(apart <= radius_m).select("lat", "lng", "n", "total"))
    return reduce(DataFrame.unionByName, counted).groupBy("lat", "lng").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _gap(mean: Column, other_mean: Column) -> Column:
    return F.round(mean - other_mean, 9)


def neighbour_gaps(places: DataFrame, radius_m: float) -> DataFrame:
    """(place_id, rated, mean_rating, neighbours, neighbour_mean, gap) for places (place_id, lat, lng, rated, mean_rating).

    Each neighbour's mean counts once. Without neighbours their mean and the gap are NULL.
    """
    sums = sums_within(places, radius_m, "mean_rating")
    others = F.col("n") - 1
    neighbour_mean = F.when(others > 0, (F.col("total") - F.col("mean_rating")) / others)
    return (places.join(sums, ["lat", "lng"])
            .select("place_id", "rated", "mean_rating", others.alias("neighbours"), neighbour_mean.alias("neighbour_mean"),
                    _gap(F.col("mean_rating"), neighbour_mean).alias("gap")))


def peer_gaps(reviews: DataFrame, group_cols: list[str], member_col: str) -> DataFrame:
    """Each member's mean rating beside the mean of its group's other members.

    The others' mean comes from the group's total less the member's own part, so members
    are never paired. NULL is a group like any other. Ratings that are NULL or NaN must be
    left out before.
    """
    members = reviews.groupBy(*group_cols, member_col).agg(F.count(F.lit(1)).alias("rated"), F.avg("rating").alias("mean_rating"))
    totals = members.groupBy(*(F.col(c).alias(f"_{c}") for c in group_cols)).agg(F.count(F.lit(1)).alias("_n"), F.sum("mean_rating").alias("_total"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_cols))
    peer_mean = F.when(F.col("_n") > 1, (F.col("_total") - F.col("mean_rating")) / (F.col("_n") - 1))
    return members.join(totals, same).select(*group_cols, member_col, "rated", "mean_rating", (F.col("_n") - 1).alias("peers"),
                                             peer_mean.alias("peer_mean"), _gap(F.col("mean_rating"), peer_mean).alias("gap"))
