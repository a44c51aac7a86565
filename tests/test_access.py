"""Unmet searches, capability gaps and meant words against brute force on the raw rows."""

import math
import random
from difflib import SequenceMatcher

from caregrid.operators import access as access_operators
from caregrid.operators.evidence import meant_words
from caregrid.operators.gold import capability_index, state_alias_resolution, with_geo
from caregrid.plans import access
from caregrid.plans.lakehouse import materialize


def km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    return 6371.0 * math.acos(max(-1.0, min(1.0, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(d - b))))


def test_outreach_plan_equals_greedy_choice(spark):
    rng = random.Random(5)
    places = [(i, rng.uniform(10, 14), rng.uniform(75, 79)) for i in range(60)] + [(60, 30.0, 80.0), (61, 30.0, 80.0)]
    searches = [(*rng.choice(places), rng.choice([20.0, 60.0, 100.0]), rng.random() < 0.7) for _ in range(400)]
    searches += [(*places[61], 5.0, True)] * 3
    frame = spark.createDataFrame(searches, "place_id long, o_lat double, o_lng double, reach double, missed boolean")
    sites = spark.createDataFrame(places, "place_id long, lat double, lon double")
    got = [tuple(r) for r in access_operators.outreach_plan(frame, sites, materialize).orderBy("position").collect()]
    covers = {i: {k for k, (p, a, b, reach, missed) in enumerate(searches) if missed and (p == i or km(a, b, lat, lon) <= reach)}
              for i, lat, lon in places}
    reached, expected = set(), []
    while new := max((len(c - reached), -i) for i, c in covers.items()):
        if not new[0]:
            break
        reached |= covers[-new[1]]
        expected.append((len(expected) + 1, -new[1], new[0], len(reached)))
    assert got == expected and len(got) > 5 and any(r[1] == 60 for r in got)
    assert access_operators.outreach_plan(frame.where("not missed"), sites, materialize).count() == 0


def test_outreach_plan_reaches_all_unmet_searches(spark, data_root):
    plan = access.outreach_plan(spark, f"{data_root}/sf0.01").orderBy("position").collect()
    unmet = access.unmet_search_demand(spark, f"{data_root}/sf0.01").agg({"n_unmet": "sum"}).head()[0]
    new = [r.new_requests for r in plan]
    assert plan[-1].reached_requests == sum(new) == unmet and new == sorted(new, reverse=True) and new[-1] >= 1


def test_meant_words(spark):
    texts = {
        "a": "Kidney care: (Dialysis/) unit, dialysis.", "b": "We offer DIALYSES and dialysis", "c": "dialisis here",
        "d": "nothing similar", "e": None, "f": "di al dialysi-s -Dialysis-", "g": "dial/ysis; in it"}
    rows = [(k, i, "dialisis", text) for k, (i, text) in enumerate(texts.items())] + [(20, "a", "", texts["a"]), (21, "a", "kidnee car", texts["a"])]
    got = {(r.request_id, r.unique_id): (r.word, r.ratio)
           for r in meant_words(spark.createDataFrame(rows, "request_id long, unique_id string, need string, description string"), lambda df: df).collect()}
    expected = {}
    for k, i, need, text in rows:
        if text and need and need not in text.lower():
            words = [(t.strip(".,;:()-"), t.strip(".,;:()/-").lower()) for t in text.split()]
            scored = [(SequenceMatcher(None, need, plain, autojunk=False).ratio(), -n, word) for n, (word, plain) in enumerate(words) if len(plain) > 2]
            ratio, _, word = max(scored)
            if ratio >= 0.6:
                expected[k, i] = (word, ratio)
    assert got == expected and got[0, "a"][0] == "Dialysis/" and (2, "c") not in got and (3, "d") not in got
