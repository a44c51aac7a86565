"""Golden rows for sentinels, JSON counts, the quality gate, text flags and attribute flags."""

from pyspark.sql import Row
from caregrid.functions.text import json_count, json_distinct_count, tolerant_list
from caregrid.operators.cleaning import clean_facilities, quality_gate_rejects
from caregrid.sources.schemas import FACILITIES


def _raw(spark, rows):
    base = {f.name: None for f in FACILITIES.fields}
    full = []
    for r in rows:
        d = dict(base)
        d.update({"unique_id": "u", "name": "A", "latitude": 20.0, "longitude": 80.0})
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, FACILITIES)


def test_json_counts(spark):
    texts = ['["a"]', '["ab","ab"]', "[]", '["ab", "cd"', None, "['ab','cd']", '["ab","cd"] x', '{"a":[1,2,3]}',
             '  ["ab","cd"]  ']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(json_count("t").alias("n"), json_distinct_count("t").alias("d")).collect()
    assert [(r.n, r.d) for r in got] == [(0, 0), (2, 1), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0), (2, 2)]


def test_tolerant_list(spark):
    texts = [None, "  ", "[]", '["a", null, "b"]', "dialysis; icu", '{"a": 1}', "null", '"x"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.l for r in df.select(tolerant_list("t").alias("l")).collect()]
    assert got == [[], [], [], ["a", "b"], ["dialysis; icu"], [], [], []]


def test_sentinels_and_presence(spark):
    raw = _raw(spark, [
        {"phone_numbers": "N/A", "officialPhone": "N/A ", "email": "null", "yearEstablished": "unknown",
         "numberDoctors": "0", "capacity": "0.0", "capability": " NULL ", "procedure": "[]",
         "description": "ab\u0000cdef", "name": "X\u0000Y"},
    ])
    r = clean_facilities(raw).collect()[0]
    assert r.phone_numbers is None and r.officialPhone == "N/A "
    assert r.email is None and r.yearEstablished is None and r.numberDoctors is None
    assert r.capacity == "0.0" and r.has_capacity and not r.has_doctors and not r.has_year_established
    assert r.capability is None and r.procedure is None
    assert r.name == "XY" and r.description == "abcdef" and r.has_description and r.has_coordinates


def test_gate_and_reasons(spark):
    raw = _raw(spark, [
        {"unique_id": "ok"},
        {"unique_id": "blank", "name": "   "},
        {"unique_id": "nolat", "latitude": None},
        {"unique_id": "out", "latitude": 40.0},
        {"unique_id": "edge", "latitude": 38.0, "longitude": 68.0},
        {"unique_id": "both", "name": None, "longitude": 99.0},
    ])
    assert sorted(r.unique_id for r in clean_facilities(raw).collect()) == ["edge", "ok"]
    rej = {r.unique_id: r.reasons for r in quality_gate_rejects(raw).collect()}
    assert rej == {"blank": ["blank_name"], "nolat": ["missing_coordinates"], "out": ["outside_bbox"],
                   "both": ["blank_name", "outside_bbox"]}
