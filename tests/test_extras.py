"""Entity clusters, approximate demand, semantic top-k and the confidence model."""

import datetime as dt
import math
import random
from collections import defaultdict
from caregrid.operators.demand import monthly_demand
from caregrid.operators.entities import entity_clusters
from caregrid.plans.lakehouse import materialize


def test_entity_clusters_match_union_find(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(120):
        email = rnd.choice([None, "", "null", f"e{rnd.randint(0, 40)}@x.in", f" E{rnd.randint(0, 40)}@X.in "])
        web = rnd.choice([None, f"http://w{rnd.randint(0, 30)}.in/", f"http://W{rnd.randint(0, 30)}.in"])
        rows.append((f"id{rnd.randint(0, 90):03d}", None if email in ("", "null") else email, web))
    df = spark.createDataFrame(rows, "unique_id string, email string, officialWebsite string")
    got = {r.unique_id: (r.cluster_key, r.cluster_size) for r in entity_clusters(df, materialize).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owners = defaultdict(list)
    for uid, email, web in rows:
        find(uid)
        if email and email.strip().lower():
            owners["e:" + email.strip().lower()].append(uid)
        if web and web.strip().lower().rstrip("/"):
            owners["w:" + web.strip().lower().rstrip("/")].append(uid)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for uid in parent:
        comp[find(uid)].append(uid)
    truth = {u: (min(m), len(m)) for m in comp.values() for u in m}
    assert got == truth


def test_long_chain_of_shared_contacts_needs_few_rounds(spark):
    ids = [f"id{i:03d}" for i in range(300)]
    random.Random(3).shuffle(ids)
    # Neighbours in the chain share an e-mail address or a website in turn.
    rows = [(uid, f"e{k // 2}@x.in", f"http://w{(k + 1) // 2}.in") for k, uid in enumerate(ids)]
    written = []

    def counted(df):
        written.append(1)
        return materialize(df)

    got = entity_clusters(spark.createDataFrame(rows, "unique_id string, email string, officialWebsite string"), counted).collect()
    assert {(r.cluster_key, r.cluster_size) for r in got} == {("id000", 300)} and len(got) == 300
    assert len(written) < 2 + 3 * 12


def test_monthly_demand_within_tolerance(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(4000):
        month = rnd.randint(1, 3)
        rows.append((i, dt.datetime(2025, month, rnd.randint(1, 28), rnd.randint(0, 23)), rnd.choice([1, 2, None]),
                     f"u{rnd.randint(0, 1500 if month == 1 else 30)}"))
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp, place_id long, user_email string")
    got = monthly_demand(df).collect()
    exact = defaultdict(set)
    for _, t, p, u in rows:
        exact[(dt.datetime(t.year, t.month, 1), p)].add(u)
    for r in got:
        n = len(exact[(r.month, r.place_id)])
        assert abs(r.approx_users - n) <= (2 if n < 40 else 0.05 * n)
