"""Finding bank places near search points and flattening their nested lookups.

The radius search is an equi-join on grid cells followed by an exact
great-circle test, so each place meets only the probes whose circles touch its
cell; there is no cross join between probes and places. Cells are as tall as the
largest search radius; a probe expands to the cells its circle can reach,
widening in longitude with latitude and wrapping at the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.geo import EARTH_RADIUS_M, cell_size_deg, haversine_m
from branchpulse.functions.text import branch_name, epoch_to_timestamp


def _lat_cell(lat: Column, cell: float) -> Column:
    return F.floor(lat / F.lit(cell)).cast("long")


def _lng_cells(cell: float) -> int:
    """How many equal longitude cells, none narrower than ``cell``, go around the globe."""
    return max(1, int(360.0 // cell))


def _lng_cell(lng: Column, n_lng: int) -> Column:
    return F.floor((lng + F.lit(180.0)) / F.lit(360.0 / n_lng)).cast("long")


def probe_cells(probes: DataFrame, cell: float) -> DataFrame:
    """Every (lat_cell, lng_cell) each probe's circle can touch."""
    n_lng = _lng_cells(cell)
    dlat = F.col("radius_m") / F.lit(EARTH_RADIUS_M) * F.lit(180.0 / math.pi)
    lat_lo, lat_hi = F.col("lat") - dlat, F.col("lat") + dlat
    # Longitude half-width at the circle's most poleward latitude; all cells near a pole.
    far_lat = F.least(F.greatest(F.abs(lat_lo), F.abs(lat_hi)), F.lit(90.0))
    cos_far = F.cos(F.radians(far_lat))
    dlng = F.when((far_lat >= 89.999) | (cos_far <= 0), F.lit(360.0)).otherwise(dlat / cos_far)
    lng_cells = F.when(
        dlng >= 180.0, F.sequence(F.lit(0).cast("long"), F.lit(n_lng - 1).cast("long"))
    ).otherwise(F.transform(
        F.sequence(_lng_cell(F.col("lng") - dlng, n_lng), _lng_cell(F.col("lng") + dlng, n_lng)),
        lambda c: F.pmod(c, F.lit(n_lng))))
    lat_cells = F.sequence(_lat_cell(lat_lo, cell), _lat_cell(lat_hi, cell))
    return (probes.withColumn("lat_cell", F.explode(lat_cells))
            .withColumn("lng_cell", F.explode(F.array_distinct(lng_cells))))


def places_near(places: DataFrame, probes: DataFrame) -> DataFrame:
    """(probe_id, place_id, distance_m) for every place of the probe's type within
    its radius, boundary included."""
    max_radius = probes.agg(F.max("radius_m")).first()[0]
    if max_radius is None:
        return places.sparkSession.createDataFrame([], "probe_id int, place_id string, distance_m double")
    cell = cell_size_deg(float(max_radius))
    n_lng = _lng_cells(cell)
    p = probe_cells(probes.select("probe_id", "lat", "lng", "radius_m", "place_type"), cell).select(
        "probe_id", F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"), "radius_m", "place_type",
        "lat_cell", "lng_cell")
    c = places.filter(F.col("types").isNotNull()).select(
        "place_id", "lat", "lng", "types",
        _lat_cell(F.col("lat"), cell).alias("lat_cell"), F.pmod(_lng_cell(F.col("lng"), n_lng), F.lit(n_lng)).alias("lng_cell"))
    joined = c.join(p, ["lat_cell", "lng_cell"])
    dist = haversine_m(F.col("p_lat"), F.col("p_lng"), F.col("lat"), F.col("lng"))
    return (joined.filter(F.array_contains("types", F.col("place_type")))
            .select("probe_id", "place_id", "radius_m", dist.alias("distance_m"))
            .filter(F.col("distance_m") <= F.col("radius_m"))
            .select("probe_id", "place_id", "distance_m"))


def found_places(hits: DataFrame) -> DataFrame:
    """Each found place once, however many probes found it."""
    return hits.select("place_id").distinct()


def latest_lookups(details: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Lookups of the given places with their latest fetched_at (all of them on a tie)."""
    of_found = details.join(place_ids, "place_id", "left_semi")
    latest = of_found.groupBy("place_id").agg(F.max("fetched_at").alias("fetched_at"))
    return of_found.join(latest, ["place_id", "fetched_at"], "left_semi")


def flatten_reviews(details: DataFrame) -> DataFrame:
    """One row per review element, with its 0-based position; NULL or empty
    review lists give no rows."""
    exploded = details.select("place_id", "fetched_at", "name", "formatted_address",
                              F.posexplode("reviews").alias("review_pos", "review"))
    return exploded.select(
        "place_id", "fetched_at", "name", "formatted_address", F.col("review_pos").cast("int"),
        F.col("review.author_ref").alias("author_ref"), F.col("review.rating").alias("rating"),
        F.col("review.text").alias("text"), F.col("review.time").alias("time"),
        epoch_to_timestamp(F.col("review.time")).alias("review_date"))


def landing_rows(flat: DataFrame, missing_rating: float = 0.0) -> DataFrame:
    """The seven landing columns from flattened review elements with a time."""
    return flat.filter(F.col("time").isNotNull()).select(
        "place_id",
        F.coalesce("name", F.lit("")).alias("bank_name"),
        branch_name(F.coalesce("name", F.lit(""))).alias("branch_name"),
        F.coalesce("formatted_address", F.lit("")).alias("location"),
        F.coalesce("text", F.lit("")).alias("review_text"),
        F.coalesce("rating", F.lit(missing_rating)).cast("double").alias("rating"),
        "review_date")


def set_aside_rows(flat: DataFrame) -> DataFrame:
    """Review elements that cannot be landed (no time), kept with their place."""
    return flat.filter(F.col("time").isNull()).select("place_id", "fetched_at", "review_pos", "author_ref",
                                                      "rating", "text")
