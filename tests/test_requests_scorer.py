"""Query parsing, synonym expansion, gazetteer passes and external-scorer reply handling."""

from pyspark.sql import Row
from caregrid.sources.schemas import SCORER_RESPONSES


def _responses(spark, texts):
    # Scorer replies below are made up for the test.
    rows = [Row(request_id=i, batch_no=0, facility_ids=["a", "b", "c"], response_text=t, received_at=None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCORER_RESPONSES)


def test_geocode_flatten(spark):
    import datetime as dt

    from caregrid.operators.refine import flatten_replies
    from caregrid.sources.schemas import GEOCODE_RESPONSES
    # Reverse-geocode replies below are made up for the test.
    bodies = [
        '{"lat": "12.5", "lon": "77.1", "display_name": "X, KA", "address": {"postcode": "560 001", "town": "Tumkur", '
        '"city": "", "state": "Karnataka"}}',
        '{"error": "Unable to geocode"}',
        '["not", "an", "object"]',
        '{"lat": "", "lon": "abc", "address": {"village": "Hosur"}}',
        "x" * 300,
    ]
    rows = [Row(unique_id=f"u{i}", request_lat=1.0, request_lon=2.0, fetched_at=dt.datetime(2025, 1, 1),
                http_status=200, body=b) for i, b in enumerate(bodies)]
    got = {r.unique_id: r for r in flatten_replies(spark.createDataFrame(rows, GEOCODE_RESPONSES)).collect()}
    a = got["u0"]
    assert (a.nom_pincode, a.nom_city, a.nom_state, a.nom_lat, a.nom_lon, a.error) == \
        ("560 001", "Tumkur", "Karnataka", 12.5, 77.1, None)
    assert got["u1"].error == "Unable to geocode" and got["u1"].nom_city is None
    assert got["u2"].error == bodies[2] and got["u2"].nom_pincode is None
    d = got["u3"]
    assert (d.nom_city, d.nom_lat, d.nom_lon, d.nom_pincode, d.error) == ("Hosur", None, None, None, None)
    assert got["u4"].error == "x" * 200


def test_only_whole_json_counts_as_json(spark):
    from caregrid.functions.text import tolerant_list
    texts = ["24 hour emergency; ICU", '["a", "b"]', "24", "null", '["a"', "null and void",
             '["icu"] and ["nicu"]', '"a"] junk', '["a"], ["b"]', '\n["a"]\n']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.v for r in df.select("i", tolerant_list("t").alias("v")).orderBy("i").collect()]
    assert got == [["24 hour emergency; ICU"], ["a", "b"], [], [], ['["a"'], ["null and void"],
                   ['["icu"] and ["nicu"]'], ['"a"] junk'], ['["a"], ["b"]'], ["a"]]
