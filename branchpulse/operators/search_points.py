"""Plan the points at which a map is searched, where one search returns a limited number of places.

The globe is a cell that is split into four, again and again, until one search from a cell's
middle shows all that the cell holds. All sizes of cell are judged in the same pass; a place
then belongs to the largest of its cells that one search can serve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.geo import EARTH_RADIUS_M, haversine_m

# A cell split this often is about five metres high.
MAX_SPLITS = 22
_CELL = ["splits", "row", "column"]
_AXES = ("x", "y", "z")


def _strip(degrees: Column, span: int) -> Column:
    """Number of the narrowest strip that holds a latitude or longitude; those on a line belong north or east of it."""
    width = span / 2**MAX_SPLITS
    guess = F.floor((degrees + span / 2) / width)
    line = lambda number: number * width - span / 2  # exact, unlike the guess
    strip = guess - (degrees < line(guess)).cast("long") + (degrees >= line(guess + 1)).cast("long")
    return F.least(strip, F.lit(2**MAX_SPLITS - 1))


def _middle(strip: Column, span: int) -> Column:
    return (strip + 0.5) * span / F.pow(F.lit(2.0), "splits") - span / 2


def _in_space(df: DataFrame) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng) * EARTH_RADIUS_M, "y": F.cos(lat) * F.sin(lng) * EARTH_RADIUS_M,
                           "z": F.sin(lat) * EARTH_RADIUS_M})


def places_found(searches: DataFrame, spots: DataFrame, max_radius_m: float) -> DataFrame:
    """Add ``found``: how many places lie within ``radius_m`` of each search's (lat, lng).

    ``spots`` has (lat, lng, n). Both sides meet in cubes of space whose side is the next
    power of two above the radius, so small searches never see a whole city.
    """
    size = lambda radius: F.greatest(F.lit(0), F.ceil(F.log2(radius))).cast("int")
    sizes = F.sequence(F.lit(0), size(F.lit(max(float(max_radius_m), 8.0))))
    side = F.pow(F.lit(2.0), "size")
    held = _in_space(spots).withColumn("size", F.explode(sizes)).select(
        "size", *(F.floor(F.col(a) / side).alias(a) for a in _AXES), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "n")
    # A metre more on each side keeps rounding from losing a place on the edge.
    met = _in_space(searches).withColumn("size", size(F.greatest("radius_m", F.lit(1.0))))
    for axis in _AXES:
        met = met.withColumn(axis, F.explode(F.sequence(F.floor((F.col(axis) - F.col("radius_m") - 1) / side),
                                                        F.floor((F.col(axis) + F.col("radius_m") + 1) / side))))
    near = haversine_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")) <= F.col("radius_m")
    # Every place stands there once per size, more than the planner expects: too much to send to each worker.
    return met.join(held.hint("merge"), ["size", *_AXES]).where(near).groupBy(*searches.columns).agg(F.sum("n").alias("found"))


def plan_searches(places: DataFrame, page_size: int, max_radius_m: float) -> DataFrame:
    """(lat, lng, splits, radius_m, banks, banks_found): the searches that together show every place of (lat, lng).

    ``banks`` are the cell's own places, ``banks_found`` all that the search meets. It
    exceeds ``page_size`` only where places stand too close together for any split to part
    them. Places off the globe, or without a position, are left out.
    """
    spots = (places.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
             .groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    shrink = lambda strip: F.floor(strip / F.pow(F.lit(2.0), MAX_SPLITS - F.col("splits")))
    in_cells = (spots.withColumns({"_row": _strip(F.col("lat"), 180), "_column": _strip(F.col("lng"), 360),
                                   "splits": F.explode(F.sequence(F.lit(0), F.lit(MAX_SPLITS)))})
                .withColumns({"row": shrink(F.col("_row")), "column": shrink(F.col("_column"))}))
    away = haversine_m(_middle(F.col("row"), 180), _middle(F.col("column"), 360), F.col("lat"), F.col("lng"))
    cells = in_cells.groupBy(*_CELL).agg(F.sum("n").alias("banks"), F.ceil(F.max(away)).cast("double").alias("radius_m"))
    last = F.col("splits") == MAX_SPLITS
    # A cell with too many places of its own needs no search to be ruled out.
    searches = (cells.where(last | (F.col("banks") <= page_size) & (F.col("radius_m") <= max_radius_m))
                .withColumns({"lat": _middle(F.col("row"), 180), "lng": _middle(F.col("column"), 360)}))
    served = places_found(searches, spots, max_radius_m).where(last | (F.col("found") <= page_size))
    search = F.struct("splits", F.col("_served.lat").alias("lat"), F.col("_served.lng").alias("lng"), "_served.radius_m", "_served.banks", "_served.found")
    chosen = (in_cells.select("lat", "lng", *_CELL)
              .hint("merge").join(served.select(*_CELL, F.struct("lat", "lng", "radius_m", "banks", "found").alias("_served")), _CELL)
              .groupBy("lat", "lng").agg(F.min(search).alias("search")).select("search").distinct())
    return chosen.select("search.lat", "search.lng", "search.splits", "search.radius_m", "search.banks", F.col("search.found").alias("banks_found"))
