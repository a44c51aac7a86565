"""Distances, labels, tiles, pincode confidence branches and desert-score matching."""

import math

from pyspark.sql import Row

from caregrid.functions.geo import distance_decay, distance_label, great_circle_km, tile_x, tile_y
from caregrid.operators.gold import with_geo


def test_distance_and_label(spark):
    df = spark.createDataFrame([(12.0, 77.0, 12.0, 77.0), (0.0, 0.0, 0.0, 180.0), (None, 77.0, 12.0, 77.0),
                                (12.0, 77.0, 12.005, 77.0), (12.0, 77.0, 12.2, 77.0)], "a double, b double, c double, d double")
    rows = df.select(great_circle_km("a", "b", "c", "d").alias("km")).withColumn(
        "label", distance_label("km")).collect()
    assert rows[0].km < 1e-3 and rows[0].label == "0 m"
    assert abs(rows[1].km - math.pi * 6371) < 1e-6
    assert rows[2].km is None and rows[2].label is None
    assert rows[3].label == f"{round(rows[3].km * 1000)} m"
    assert rows[4].label == "22.2 km"


def test_decay(spark):
    df = spark.createDataFrame([(5.0, 10.0), (20.0, 10.0), (None, 10.0), (5.0, None), (5.0, 0.0)], "d double, r double")
    assert [r.x for r in df.select(distance_decay("d", "r").alias("x")).collect()] == [0.5, 0.0, 0.0, 0.0, 0.0]


def test_tiles(spark):
    df = spark.createDataFrame([(0.0, 0.0), (28.6, 77.2)], "lat double, lon double")
    r = df.select(tile_x("lon", 4).alias("x"), tile_y("lat", 4).alias("y")).collect()
    assert (r[0].x, r[0].y) == (8, 8)
    assert (r[1].x, r[1].y) == (11, 6)


def test_pincode_confidence_branches(spark):
    lookup = spark.createDataFrame([(110001, "new delhi", "DELHI"), (600001, "chennai", "TAMIL NADU"),
                                    (400001, "mumbai", "KERALA"), (900001, "x", "GOA")],
                                   "pincode bigint, district string, statename string")
    rows = [("blank", "  ", "Delhi"), ("null", None, "Delhi"), ("bad", "1100", "Delhi"), ("absent", "123456", "Delhi"),
            ("differs", "110001", "Kerala"), ("alias", "600001", "Tamilnadu"), ("zone", "400001", "Kerala"),
            ("ok", "110 001", "delhi"), ("nullstate", "110001", None), ("zone9", "900001", "goa")]
    df = spark.createDataFrame([Row(unique_id=u, address_zipOrPostcode=z, address_stateOrRegion=s, address_city="c")
                                for u, z, s in rows])
    got = {r.unique_id: (r.pincode_confidence, r.needs_geo_review, r.pincode)
           for r in with_geo(df, lookup).collect()}
    assert got["blank"][0] == 0.0 and got["null"][0] == 0.0
    assert got["bad"][0] == 0.1 and got["bad"][2] is None
    assert got["absent"][0] == 0.3
    assert got["differs"][0] == 0.5
    assert got["alias"][0] == 1.0
    assert got["zone"][0] == 0.6
    assert got["ok"] == (1.0, False, "110001")
    assert got["nullstate"][0] == 1.0
    assert got["zone9"][0] == 1.0
    assert all(v[1] == (v[0] < 0.8) for v in got.values())
