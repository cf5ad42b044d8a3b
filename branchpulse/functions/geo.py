"""Great-circle distance and grid cells for radius searches."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for distances.
EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cell_size_deg(max_radius_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Latitude span of one grid cell: the largest search radius in degrees."""
    return max(max_radius_m / radius_m * 180.0 / math.pi, 1e-6)
