"""Learned words, known scores, merged records, matched submissions and result lines against plain Python."""

import json
import math
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F
from caregrid.operators import promotion as PR
from caregrid.operators.canonical import LINE_LABELS, facility_attribute_flags, facility_canonical, facility_lists_decoded, result_lines
from caregrid.operators.gold import capability_index
from caregrid.plans import evidence
from caregrid.plans.lakehouse import Lakehouse, materialize
from tests.test_access import km


@pytest.fixture(scope="module")
def listings(spark, small_dir):
    """Cleaned rows, and the specialties of each listing."""
    lakehouse = Lakehouse(spark, small_dir)
    specialties = defaultdict(set)
    for r in capability_index(lakehouse.clean).collect():
        if r.specialty:
            specialties[r.unique_id].add(r.specialty)
    return lakehouse.clean, lakehouse.clean.collect(), specialties


def words(text):
    return {w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")}


def test_result_lines(spark, small_dir):
    ctx = evidence.EvidenceContext(spark, small_dir)
    results = ctx.sorted.select("request_id", "unique_id", "trust_position", "distance_km", "trust_signal", "summary").collect()
    names = {r.id: r for r in facility_canonical(ctx.gold).collect()}
    flags = {r.unique_id: r for r in facility_attribute_flags(ctx.gold).collect()}
    expected = {}
    for r in results:
        if r.trust_position <= 10:
            own, f = names[r.unique_id], flags[r.unique_id]
            labels = [text for name, text in LINE_LABELS.items() if f[name]] + (["languages: " + ", ".join(f.languages)] if f.languages else [])
            shown = "?" if r.distance_km is None else f"{r.distance_km:.1f}km"
            expected[r.request_id, r.unique_id] = (
                f"{r.trust_position}. {own.name} ({own.type or '?'}) - {shown} away - Trust: {r.trust_signal}"
                f"{' [' + ', '.join(labels) + ']' if labels else ''} - Evidence: {r.summary}")
    schema = ctx.sorted.select("request_id", "unique_id", "trust_position", "distance_km", "trust_signal", "summary").schema
    got = result_lines(spark.createDataFrame(results, schema), ctx.gold)
    assert {(r.request_id, r.unique_id): r.line for r in got.collect()} == expected and expected


def test_nearby_listings_with_one_name_are_compared_once(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)

    def alike(name, listed):
        compared.add(1)
        return 0.5 if listed == "Sri Clinic" else 0.3

    monkeypatch.setattr(PR, "similarity", F.udf(alike, "double"))
    listings = spark.createDataFrame([(f"f{i:02d}", name, 12.0 + abs(i - 20) // 2 / 1000, 77.0) for i in range(40) for name in ("Sri Clinic", "Care Clinic")],
                                     "unique_id string, name string, latitude double, longitude double")
    current = spark.createDataFrame([("s1", "pending", json.dumps({"name": "Shri Clinic"}), 12.0, 77.0)],
                                    "id string, status string, payload string, captured_lat double, captured_lng double")
    found = PR.likely_listings(current, listings, materialize).collect()
    assert [(r.id, r.unique_id, r.similarity) for r in found] == [("s1", "f19", 0.5)]
    assert compared.value < 10
