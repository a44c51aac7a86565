"""Change-log folding, corrections and submission intake on hand-built rows."""

import datetime as dt

from pyspark.sql import Row

from caregrid.operators import state
from caregrid.sources.schemas import FACILITY_SUBMISSIONS, SHORTLIST_CHANGES, USER_OVERRIDES

T0 = dt.datetime(2025, 1, 1)


def _change(cid, op, sid, user, minutes, **fields):
    base = dict(name=None, query=None, facility_ids=None, notes=None, chosen_facility_id=None, decision_reason=None)
    base.update(fields)
    return Row(change_id=cid, op=op, shortlist_id=sid, user_email=user, **base,
               changed_at=T0 + dt.timedelta(minutes=minutes), received_at=T0 + dt.timedelta(minutes=minutes))


def test_fold_rules(spark):
    rows = [
        _change(1, "create", "s1", "ann", 0, name="n1", query="q1", facility_ids=["a"], notes="x"),
        _change(2, "patch", "s1", "bob", 1, name="hijack"),          # not the owner
        _change(3, "patch", "s1", "ann", 2, notes=None),             # nothing to set
        _change(4, "decide", "s1", "ann", 5, chosen_facility_id="a", decision_reason=""),
        _change(5, "patch", "s1", "ann", 3, facility_ids=[], query="ignored"),
        _change(5, "patch", "s1", "ann", 3, facility_ids=[], query="ignored"),   # re-delivered copy
        _change(6, "create", "s2", "cat", 0, name="n2", query="q2"),
        _change(7, "delete", "s2", "cat", 1),
        _change(8, "patch", "s2", "cat", 2, name="after delete"),
        _change(9, "patch", "s3", "dan", 0, name="before create"),
        _change(10, "create", "s3", "dan", 1, name="n3"),
        _change(11, "delete", "s3", "eve", 2),                        # not the owner
    ]
    changes = spark.createDataFrame(rows, SHORTLIST_CHANGES)
    got = {r.shortlist_id: r for r in state.fold_shortlists(changes).collect()}
    assert set(got) == {"s1", "s3"}
    s1 = got["s1"]
    assert (s1.user_email, s1.name, s1.query, s1.facility_ids, s1.notes) == ("ann", "n1", "q1", [], "x")
    assert (s1.chosen_facility_id, s1.decision_reason) == ("a", "")
    assert s1.created_at == T0 and s1.updated_at == T0 + dt.timedelta(minutes=5)
    assert got["s3"].name == "n3" and got["s3"].updated_at == T0 + dt.timedelta(minutes=1)
    lookup = {(r.shortlist_id, r.user_email): r.found for r in state.shortlist_lookup(changes, state.fold_shortlists(changes)).collect()}
    assert lookup[("s1", "ann")] and not lookup[("s1", "bob")] and not lookup[("s2", "cat")]


def test_override_promotion(spark):
    listings = spark.createDataFrame([("f1", "Old", 12.5), ("f2", "Two", 13.0)], "unique_id string, name string, latitude double")
    ov = [("o1", "f1", "name", "New ", "approved", 1), ("o2", "f1", "name", "Newer", "Approved ", 2),
          ("o3", "f1", "latitude", "12.5", "approved", 1), ("o4", "f2", "name", "  ", "approved", 3),
          ("o5", "f2", "name", "Mid", "approved", 2), ("o6", "f1", "nonexistent", "v", "approved", 1),
          ("o7", "f9", "name", "ghost", "approved", 1), ("o8", "f2", "latitude", "1.0", "pending", 9)]
    rows = [Row(override_id=o, user_email="u", facility_id=f, field_name=n, old_value=None, new_value=v, reason=None,
                status=s, created_at=T0 + dt.timedelta(minutes=m)) for o, f, n, v, s, m in ov]
    report, corrected = state.promote_overrides(listings, spark.createDataFrame(rows, USER_OVERRIDES))
    rep = {(r.facility_id, r.field_name): (r.old_value, r.new_value, r.override_id, r.changed) for r in report.collect()}
    assert rep == {("f1", "name"): ("Old", "Newer", "o2", True), ("f1", "latitude"): ("12.5", "12.5", "o3", False)}
    cor = {r.unique_id: (r.name, r.latitude) for r in corrected.collect()}
    assert cor == {"f1": ("Newer", 12.5), "f2": ("Two", 13.0)}


def _subs(spark, items):
    # Submission payloads below are made up for the test.
    rows = [Row(id=i, status=st, submission_type=t, submitted_by="s", submitted_at=T0, payload=p, captured_lat=None,
                captured_lng=None, captured_at=None, photo_url=None, notes=None, review_notes=None, reviewed_by=None,
                reviewed_at=None, merged_facility_id=None) for i, st, t, p in items]
    return spark.createDataFrame(rows, FACILITY_SUBMISSIONS)
