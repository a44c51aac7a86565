"""Distance joins and map aggregates.

``radius_join`` is a bucketed range join: listings are binned into grid cells
at a few fixed resolutions, each origin explodes only the cells of its
bounding box at the resolution that fits its radius, the two sides meet on an
equi-join of cell ids, and the exact great-circle distance is the residual
filter.  No origin is ever paired with a listing outside its bounding box.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, distance_label, great_circle_km, tile_x, tile_y

# Cell sizes in degrees (each divides 360 and 180); a radius uses the finest
# level whose cell is at least 40% of the radius in degrees of latitude.
CELL_LEVELS = [0.02, 0.2, 1.0, 5.0, 30.0, 180.0]
_MARGIN_DEG = 1e-6


def _cell_level(radius_km) -> F.Column:
    r_deg = radius_km / (EARTH_RADIUS_KM * math.pi / 180.0)
    expr = F.lit(len(CELL_LEVELS) - 1)
    for i in reversed(range(len(CELL_LEVELS) - 1)):
        expr = F.when(r_deg <= 2.5 * CELL_LEVELS[i], F.lit(i)).otherwise(expr)
    return expr


def _level_size(level) -> F.Column:
    return F.element_at(F.array(*[F.lit(s) for s in CELL_LEVELS]), level + 1)


def _cells_of_points(points: DataFrame, lat: str, lon: str, levels: DataFrame) -> DataFrame:
    """Each point's cell at every level that some origin uses (``levels`` has at most
    len(CELL_LEVELS) rows, so broadcasting it is bounded)."""
    s = _level_size(F.col("level"))
    n_lat = F.ceil(F.lit(180.0) / s).cast("int")
    n_lon = F.ceil(F.lit(360.0) / s).cast("int")
    every_level = F.explode(F.sequence(F.lit(0), F.lit(len(CELL_LEVELS) - 1)))
    return (points.withColumn("level", every_level)
            .join(F.broadcast(levels), on="level", how="left_semi")
            .withColumn("cell_y", F.least(F.floor((F.col(lat) + 90.0) / s).cast("int"), n_lat - 1))
            .withColumn("cell_x", F.pmod(F.floor((F.col(lon) + 180.0) / s).cast("int"), n_lon)))


def _cells_of_origins(origins: DataFrame) -> DataFrame:
    """Explode each origin's bounding box into cell ids at its chosen level."""
    r_rad = F.col("radius_km") / EARTH_RADIUS_KM
    lat_r = F.radians("o_lat")
    r_deg = F.degrees(r_rad)
    lat_lo = F.col("o_lat") - r_deg - _MARGIN_DEG
    lat_hi = F.col("o_lat") + r_deg + _MARGIN_DEG
    s = _level_size(F.col("level"))
    n_lat = F.ceil(F.lit(180.0) / s).cast("int")
    n_lon = F.ceil(F.lit(360.0) / s).cast("int")
    ratio = F.sin(F.least(r_rad, F.lit(math.pi / 2))) / F.cos(lat_r)
    full_lon = (lat_lo <= -90.0) | (lat_hi >= 90.0) | (r_rad >= math.pi / 2) | (ratio >= 1.0)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), ratio))) + _MARGIN_DEG
    y_lo = F.greatest(F.lit(0), F.floor((F.greatest(lat_lo, F.lit(-90.0)) + 90.0) / s).cast("int"))
    y_hi = F.least(n_lat - 1, F.floor((F.least(lat_hi, F.lit(90.0)) + 90.0) / s).cast("int"))
    x_lo = F.floor((F.col("o_lng") - dlon + 180.0) / s).cast("int")
    x_hi = F.floor((F.col("o_lng") + dlon + 180.0) / s).cast("int")
    span_all = full_lon | ((x_hi - x_lo + 1) >= n_lon)
    xs = F.when(span_all, F.sequence(F.lit(0), n_lon - 1)).otherwise(
        F.transform(F.sequence(x_lo, x_hi), lambda x: F.pmod(x, n_lon)))
    return (origins.withColumn("level", _cell_level(F.col("radius_km")))
            .withColumn("cell_y", F.explode(F.sequence(y_lo, y_hi)))
            .withColumn("cell_x", F.explode(xs)))


def radius_join(origins: DataFrame, points: DataFrame, point_id: str = "unique_id",
                lat: str = "latitude", lon: str = "longitude", block: list[str] | None = None,
                carry: list[str] | None = None) -> DataFrame:
    """All (origin, point) pairs within the origin's radius.

    origins: request_id, o_lat, o_lng, radius_km (> 0).  points: id, lat, lon.
    Returns request_id, point id, distance_km.  Equals filtering the full cross
    product, but only pairs sharing a grid cell are ever compared.  ``block``
    columns, present on both sides, must also be equal.  ``carry`` names more columns
    to return: radius_km or columns of the points.
    """
    block, carry = block or [], carry or []
    o = _cells_of_origins(origins.select("request_id", "o_lat", "o_lng", "radius_km", *block))
    levels = o.select("level").distinct()
    p = _cells_of_points(points.select(point_id, lat, lon, *block, *(c for c in carry if c != "radius_km"))
                         .filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()), lat, lon, levels)
    pairs = o.join(p, on=["level", "cell_y", "cell_x", *block], how="inner")
    d = great_circle_km("o_lat", "o_lng", lat, lon)
    return (pairs.withColumn("distance_km", d)
            .filter(F.col("distance_km") <= F.col("radius_km"))
            .select("request_id", point_id, "distance_km", *carry))


#: How far each round of :func:`nearest_point` looks, in km; the last reaches every point on Earth.
RINGS_KM = [4.0, 30.0, 240.0, 1200.0, math.pi * EARTH_RADIUS_KM + 1.0]


def nearest_point(origins: DataFrame, points: DataFrame, store, point_id: str = "unique_id", block: list[str] | None = None,
                  confirm=lambda pairs: pairs) -> DataFrame:
    """The nearest point within each origin's radius: request_id, point id (ties: the smallest) and distance_km.

    Only points with the same ``block`` values, and of those the pairs that ``confirm`` keeps, count.  Every round looks
    farther, for the origins alone that have found nothing so far, so an origin amid many points meets only those
    around it.  ``store`` cuts the lineage between the rounds.
    """
    waiting, found = origins, None
    for reach in RINGS_KM:
        near = confirm(radius_join(waiting.withColumn("radius_km", F.least("radius_km", F.lit(reach))), points, point_id, block=block))
        near = store(near.groupBy("request_id").agg(F.min(F.struct("distance_km", point_id)).alias("near")).select("request_id", "near.*"))
        found = near if found is None else found.unionByName(near)
        waiting = store(waiting.where(F.col("radius_km") > reach).join(near, "request_id", "left_anti").select(*origins.columns))
        if waiting.isEmpty():
            break
    return found


def with_distance_label(df: DataFrame) -> DataFrame:
    return df.withColumn("distance_label", distance_label("distance_km"))


def listing_extent_by_state(gold: DataFrame) -> DataFrame:
    return gold.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
    )


TILE_ZOOMS = [4, 6, 8, 10]


def tile_counts(gold: DataFrame, zooms: list[int] = TILE_ZOOMS) -> DataFrame:
    """Listings binned into web-map tiles per zoom: count, centroid, size band (100 / 750).

    One pass: each listing emits one (zoom, tile) key per zoom and a single
    aggregation with map-side combine produces every zoom level at once.
    """
    keyed = gold.select("latitude", "longitude", F.explode(F.array(*[
        F.struct(F.lit(z).alias("zoom"), tile_x("longitude", z).alias("tile_x"), tile_y("latitude", z).alias("tile_y"))
        for z in zooms])).alias("t"))
    g = keyed.groupBy(F.col("t.zoom").alias("zoom"), F.col("t.tile_x").alias("tile_x"),
                      F.col("t.tile_y").alias("tile_y")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("latitude").alias("avg_lat"), F.avg("longitude").alias("avg_lon"))
    band = F.when(F.col("n_listings") < 100, 0).when(F.col("n_listings") < 750, 1).otherwise(2)
    return g.withColumn("size_band", band.cast("int")).withColumn("zoom", F.col("zoom").cast("int"))


def block_cells(origins: DataFrame) -> DataFrame:
    """For each origin and every grid level: the 3x3 block of cells around its cell."""
    lvl = F.explode(F.sequence(F.lit(0), F.lit(len(CELL_LEVELS) - 1)))
    o = origins.withColumn("level", lvl)
    s = _level_size(F.col("level"))
    n_lat = F.ceil(F.lit(180.0) / s).cast("int")
    n_lon = F.ceil(F.lit(360.0) / s).cast("int")
    cy = F.least(F.floor((F.col("o_lat") + 90.0) / s).cast("int"), n_lat - 1)
    cx = F.floor((F.col("o_lng") + 180.0) / s).cast("int")
    ys = F.filter(F.sequence(cy - 1, cy + 1), lambda y: (y >= 0) & (y < n_lat))
    xs = F.array_distinct(F.transform(F.sequence(cx - 1, cx + 1), lambda x: F.pmod(x, n_lon)))
    return o.withColumn("cell_y", F.explode(ys)).withColumn("cell_x", F.explode(xs))


def block_radius_km(level) -> F.Column:
    """Upper bound on the distance from an origin to any point of its 3x3 block:
    at most two cells along a meridian plus two along a parallel."""
    return _level_size(level) * 4.0 * (EARTH_RADIUS_KM * math.pi / 180.0)


def point_cell_counts(points: DataFrame, lat: str, lon: str, block: list[str]) -> DataFrame:
    """Point counts per (level, block keys, cell): a pyramid no larger than the occupied cells."""
    every_level = F.explode(F.sequence(F.lit(0), F.lit(len(CELL_LEVELS) - 1)))
    p = points.select(lat, lon, *block).withColumn("level", every_level)
    s = _level_size(F.col("level"))
    n_lat = F.ceil(F.lit(180.0) / s).cast("int")
    n_lon = F.ceil(F.lit(360.0) / s).cast("int")
    p = (p.withColumn("cell_y", F.least(F.floor((F.col(lat) + 90.0) / s).cast("int"), n_lat - 1))
         .withColumn("cell_x", F.pmod(F.floor((F.col(lon) + 180.0) / s).cast("int"), n_lon)))
    return p.groupBy("level", *block, "cell_y", "cell_x").agg(F.count(F.lit(1)).alias("n"))


def result_extent(topk: DataFrame, requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Map bounds per search: its shortlisted listings together with its origin (when known)."""
    pts = (topk.select("request_id", "unique_id").join(listings.select("unique_id", "latitude", "longitude"),
                                                       on="unique_id")
           .select("request_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
           .unionByName(requests.filter(F.col("o_lat").isNotNull())
                        .select("request_id", F.col("o_lat").alias("lat"), F.col("o_lng").alias("lon"))))
    return pts.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))
