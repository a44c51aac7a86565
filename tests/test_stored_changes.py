"""User changes are stored once with the right outcome, and accepted submissions reach the listings."""

import datetime as dt
import json
import random

from caregrid.operators import promotion as PR
from caregrid.operators.cleaning import clean_facilities
from caregrid.operators.state import SETTABLE, change_outcomes, fold_shortlists
from caregrid.sources.schemas import FACILITIES, FACILITY_SUBMISSIONS, SHORTLIST_CHANGES

START = dt.datetime(2025, 5, 1)


def replayed(changes):
    """Outcomes of the changes, applied one after another."""
    alive, known, outcomes = {}, set(), {}
    for c in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        key, op = c["shortlist_id"], c["op"]
        if op == "create":
            outcomes[c["change_id"]] = "unchanged" if key in known else "created"
            alive.setdefault(key, c["user_email"]) if key not in known else None
            known.add(key)
        elif alive.get(key) != c["user_email"]:
            outcomes[c["change_id"]] = "not_found"
        elif op == "delete":
            outcomes[c["change_id"]] = "deleted"
            del alive[key]
        else:
            outcomes[c["change_id"]] = "updated" if any(c[f] is not None for f in SETTABLE) else "unchanged"
    return outcomes, alive


def test_outcomes_equal_a_replay(spark):
    rnd = random.Random(8)
    changes = []
    for i in range(600):
        change = dict.fromkeys(SHORTLIST_CHANGES.names)
        change |= {"change_id": i, "op": rnd.choice(["create", "patch", "patch", "decide", "delete"]), "user_email": rnd.choice("ab"),
                   "shortlist_id": f"s{rnd.randrange(90)}", "notes": rnd.choice([None, "", "x"]),
                   "changed_at": START + dt.timedelta(minutes=rnd.randrange(300)), "received_at": START}
        changes += [change] * rnd.choice([1, 1, 1, 2])
    frame = spark.createDataFrame([tuple(c.values()) for c in changes], SHORTLIST_CHANGES)
    outcomes, alive = replayed(changes)
    assert {r.change_id: r.outcome for r in change_outcomes(frame).collect()} == outcomes
    assert set(outcomes.values()) == {"created", "updated", "unchanged", "deleted", "not_found"}
    assert {r.shortlist_id: r.user_email for r in fold_shortlists(frame).collect()} == alive


def submission(i, status, payload, hour=0, merged_into=None, reviewed=None):
    row = dict.fromkeys(FACILITY_SUBMISSIONS.names)
    row |= {"id": i, "status": status, "submission_type": "provider_self_attest", "submitted_at": START + dt.timedelta(hours=hour),
            "payload": json.dumps(payload), "merged_facility_id": merged_into, "reviewed_at": reviewed}
    return tuple(row.values())


def test_promotion_by_hand(spark):
    listing = dict.fromkeys(FACILITIES.names) | {"unique_id": "known", "name": "Old", "latitude": 20.0, "longitude": 75.0,
                                                 "specialties": '["ent", "eye"]', "email": "a@b.in"}
    listings = clean_facilities(spark.createDataFrame([tuple(listing.values())] * 2, FACILITIES))
    # Made-up submissions.
    rows = [
        submission("n1", "approved", {"name": " New ", "latitude": 21.5, "longitude": 76.5, "services": ["x", "X", " "]}),
        submission("n2", "approved", {"name": "No place", "latitude": 2, "longitude": 76.5}),
        submission("u1", "approved", {"name": "First", "facility_id": "known", "specialties": ["icu"], "latitude": 30.0}, 1),
        submission("u2", "merged", {"name": "  ", "type": "clinic", "specialties": [], "facility_id": "n1"}, 2, "known"),
        submission("u3", "merged", {"name": "Second", "facility_id": "known"}, 1, "gone"),
        submission("p", "pending", {"name": "Waits", "facility_id": "known"}, 9),
        submission("r", "approved", {"name": "Was approved", "facility_id": "known"}, 9),
        submission("r", "rejected", {"name": "Was approved", "facility_id": "known"}, 9, reviewed=START),
    ]
    current = PR.current_submissions(spark.createDataFrame(rows, FACILITY_SUBMISSIONS))
    values = PR.accepted_values(current, listings)
    promoted, incomplete = PR.promoted_listings(values)
    got = {r.unique_id: r for r in promoted.collect()}
    assert {i: r.action for i, r in got.items()} == {"n1": "insert", "known": "update"}
    assert (got["n1"].name, got["n1"].latitude, got["n1"].services, got["n1"].specialties) == ("New", 21.5, ["x"], None)
    known = got["known"]
    assert (known.name, known.type, known.specialties, known.latitude) == ("Second", "clinic", ["icu"], None)
    assert [r.unique_id for r in incomplete.collect()] == ["n2"]

    rows = PR.listings_with(promoted, listings, FACILITIES.names).orderBy("unique_id").collect()
    assert [(r.unique_id, r.name, r.facilityTypeId, r.specialties, r.email, r.latitude, r.specialty_count) for r in rows] == [
        ("known", "Second", "clinic", '["icu"]', "a@b.in", 20.0, 1)] * 2 + [("n1", "New", None, None, None, 21.5, 0)]

    marked = PR.marked_merged(current, values, promoted)
    assert {r.id: (r.status, r.merged_facility_id) for r in marked.collect() if r.id != "r"} == {
        "n1": ("merged", "n1"), "n2": ("approved", None), "u1": ("merged", "known"), "u2": ("merged", "known"),
        "u3": ("merged", "known"), "p": ("pending", None)}
    again, _ = PR.promoted_listings(PR.accepted_values(PR.current_submissions(marked), listings))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got.values()))
