"""Geographic expressions: great-circle distance, display labels, bounding box, map tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

EARTH_RADIUS_KM = 6371.0

# Bounding box of the service area (inclusive), used by the quality gate.
LAT_MIN, LAT_MAX = 6.0, 38.0
LON_MIN, LON_MAX = 68.0, 98.0


def in_bbox(lat, lon) -> Column:
    lat, lon = col_(lat), col_(lon)
    return lat.between(LAT_MIN, LAT_MAX) & lon.between(LON_MIN, LON_MAX)


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Spherical law of cosines, argument clamped to [-1, 1]; NULL if any input is NULL."""
    cols = [col_(x) for x in (lat1, lon1, lat2, lon2)]
    a1, b1, a2, b2 = (F.radians(c) for c in cols)
    cosine = F.sin(a1) * F.sin(a2) + F.cos(a1) * F.cos(a2) * F.cos(b2 - b1)
    known = cols[0].isNotNull() & cols[1].isNotNull() & cols[2].isNotNull() & cols[3].isNotNull()
    # greatest/least skip NULLs, so the NULL case must be explicit.
    return F.when(known, F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine))))


def distance_label(km) -> Column:
    """'640 m' below one kilometre, else '12.3 km' (half-up to one decimal)."""
    km = col_(km)
    return (F.when(km < 1, F.concat(F.round(km * 1000).cast("bigint").cast("string"), F.lit(" m")))
            .when(km.isNotNull(), F.concat(F.format_string("%.1f", F.round(km, 1)), F.lit(" km"))))


def distance_decay(km, radius) -> Column:
    """1 - d/r floored at 0; 0 when either is missing or r is 0."""
    km, radius = col_(km), col_(radius)
    return F.coalesce(F.greatest(F.lit(0.0), F.lit(1.0) - km / F.when(radius != 0, radius)), F.lit(0.0))


def tile_x(lon, zoom: int) -> Column:
    return F.floor((col_(lon) + 180.0) / 360.0 * float(2 ** zoom)).cast("bigint")


def tile_y(lat, zoom: int) -> Column:
    r = F.radians(col_(lat))
    merc = F.log(F.tan(r) + F.lit(1.0) / F.cos(r))
    return F.floor((F.lit(1.0) - merc / math.pi) / 2.0 * float(2 ** zoom)).cast("bigint")
