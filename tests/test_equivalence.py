"""Index-based joins equal their brute-force definitions on generated inputs."""

import json
import random
import re

from pyspark.sql import Row
from pyspark.sql import functions as F

from caregrid.functions.geo import great_circle_km
from caregrid.operators.search import candidate_pairs, listing_text, prepare_requests, topk_substring
from caregrid.operators.spatial import radius_join
from caregrid.operators.textindex import postings, substring_candidates
from caregrid.plans.lakehouse import materialize
from caregrid.sources.schemas import SEARCH_REQUESTS


def test_radius_join_equals_cross_product(spark):
    rnd = random.Random(7)
    pts = [(f"p{i}", rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for i in range(400)]
    pts += [("pole", 89.99, 10.0), ("east", 10.0, 179.9), ("west", 10.0, -179.9)]
    origins = [(1, 10.0, 179.95, 50.0), (2, 89.5, 0.0, 300.0), (3, 0.0, 0.0, 5000.0), (4, -30.0, 20.0, 0.5),
               (5, 12.0, 77.0, 20100.0), (6, 45.0, -179.99, 1500.0)]
    o = spark.createDataFrame(origins, "request_id long, o_lat double, o_lng double, radius_km double")
    p = spark.createDataFrame(pts, "unique_id string, latitude double, longitude double")
    got = {(r.request_id, r.unique_id) for r in radius_join(o, p).collect()}
    bf = (o.crossJoin(p).withColumn("d", great_circle_km("o_lat", "o_lng", "latitude", "longitude"))
          .filter(F.col("d") <= F.col("radius_km")))
    assert got == {(r.request_id, r.unique_id) for r in bf.collect()}
    assert (1, "east") in got and (1, "west") in got


def test_substring_index_finds_every_match(spark):
    rnd = random.Random(3)
    alphabet = "abcde फ"
    docs = [(f"d{i}", "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40)))) for i in range(150)]
    pats = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 5))) for _ in range(60)})
    d = spark.createDataFrame(docs, "doc_id string, text string")
    p = spark.createDataFrame([(x,) for x in pats], "pat string")
    got = {(r.pat, r.doc_id) for r in substring_candidates(p, "pat", postings(d, "doc_id", "text"), "doc_id").collect()}
    truth = {(x, i) for x in pats for i, t in docs if x in t}
    assert truth <= got


def test_long_patterns_meet_only_documents_that_hold_a_long_part(spark):
    rnd = random.Random(4)
    docs = [(f"d{i}", " ".join(rnd.choice(["icu", "near", "pune", "care", "in", "फल"]) for _ in range(12))) for i in range(150)]
    docs += [("apart", "dialysis near delhi, eye clinic near pune")]
    pats = ["dialysis near pune", "eye clinic near p", *sorted({t[i:i + n] for _, t in docs[:30] for i, n in [(3, 8), (9, 15), (2, 30)]})]
    d = spark.createDataFrame(docs, "doc_id string, _doc string")
    p = spark.createDataFrame([(x,) for x in pats], "pat string")
    got = {(r.pat, r.doc_id) for r in substring_candidates(p, "pat", postings(d, "doc_id", "_doc"), "doc_id", d).collect()}
    assert {(x, i) for x in pats for i, t in docs if x in t} <= got
    assert ("eye clinic near p", "apart") in got and ("dialysis near pune", "apart") not in got


def test_stored_intermediates_are_planned_by_their_true_size(spark):
    rows = spark.range(4).select("id", F.explode(F.sequence(F.lit(1), F.lit(500_000))).alias("n")).withColumn("x", F.rand(1))
    plan = materialize(rows).join(spark.range(10**9), "id")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def _requests(spark, rows):
    out = []
    for i, (q, lat, lng, radius, k) in enumerate(rows):
        loc = None if lat is None else Row(lat=lat, lng=lng, label=None)
        out.append(Row(request_id=i, user_email="u@example.org", requested_at=None, query=q, location=loc,
                       location_text=None, radius_km=radius, specialties=[], min_confidence=0.0, result_limit=k))
    return spark.createDataFrame(out, SEARCH_REQUESTS)


def test_topk_equals_brute_force(spark):
    rnd = random.Random(5)
    words = ["dialysis", "icu", "cardiology", "clinic", "emergency", "24x7", "hospital", "eye"]
    gold = spark.createDataFrame([
        Row(unique_id=f"g{i:03d}", latitude=rnd.uniform(8, 30), longitude=rnd.uniform(70, 90),
            trust_rank=rnd.randint(1, 5), name=" ".join(rnd.sample(words, 2)).title(),
            description=" ".join(rnd.sample(words, 3)), specialties='["' + rnd.choice(words) + '"]',
            capability=None, procedure="[]", equipment=rnd.choice([None, '["ICU bed"]']))
        for i in range(150)],
        "unique_id string, latitude double, longitude double, trust_rank int, name string, description string, "
        "specialties string, capability string, procedure string, equipment string")
    req = prepare_requests(_requests(spark, [
        ("", None, None, None, 7), ("", 20.0, 80.0, 300.0, 5), ("", 20.0, 80.0, None, 4), ("ICU", None, None, 100.0, 200),
        ("dialysis", 15.0, 75.0, 800.0, 10), ("e", None, None, None, 3), ("cardiology clinic", 20.0, 80.0, 0.0, 50),
        ("not present", None, None, None, 5), ("", 25.0, 85.0, None, 60), ("", 10.0, 70.0, None, 200),
        ("", 29.0, 89.0, 0.0, 1), ("icu ", None, None, None, 20), ("e", None, None, 50.0, 40), ("DIALYSIS", 15.0, 75.0, 800.0, 2),
        ("dialysis", 15.0, 75.0, 300.0, 10), ("", 20.0, 80.0, 300.0, 30), ("", None, None, 10.0, 90)]))
    lst = listing_text(gold)
    got = topk_substring(req, lst).select("request_id", "rank", F.round("rank_score", 9).alias("s")).collect()
    from caregrid.functions.geo import distance_decay
    from caregrid.operators.search import substring_score
    from pyspark.sql import Window
    pairs = (req.crossJoin(lst).withColumn("distance_km", great_circle_km("o_lat", "o_lng", "latitude", "longitude"))
             .withColumn("text_score", F.when(F.col("q") == "", 0.0).otherwise(substring_score()))
             .filter(((F.col("q") == "") | (F.col("text_score") > 0))
                     & (F.col("r").isNull() | F.col("distance_km").isNull() | (F.col("distance_km") <= F.col("r"))))
             .withColumn("rank_score", F.col("text_score") + 2 * distance_decay("distance_km", "r") + 0.3 * F.col("trust_rank")))
    w = Window.partitionBy("request_id").orderBy(F.desc("rank_score"), F.asc_nulls_last("distance_km"),
                                                 F.desc("trust_rank"), F.asc("unique_id"))
    truth = (pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("k"))
             .select("request_id", "rank", F.round("rank_score", 9).alias("s")).collect())
    assert sorted(map(tuple, got)) == sorted(map(tuple, truth))
    assert len(candidate_pairs(req, lst).filter("request_id = 7").collect()) == 0
    assert sum(1 for r in got if r.request_id == 9) == 150


def _trigram_gold(spark):
    rnd = random.Random(9)
    words = ["dialysis", "renal", "icu", "eye", "clinic", "hospital", "sri", "care", "kidney", "unit"]
    rows = []
    for i in range(80):
        specs = '["' + '", "'.join(rnd.sample(words, rnd.randint(0, 2))) + '"]'
        rows.append(Row(unique_id=f"g{i:03d}", latitude=rnd.uniform(8, 30), longitude=rnd.uniform(70, 90),
                        trust_rank=rnd.randint(1, 5), name=" ".join(rnd.sample(words, 2)).title(),
                        description=rnd.choice([None, " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 30)))]),
                        specialties=specs, capability=rnd.choice([None, '["Dialysis unit", "ICU"]', "renal care"]),
                        procedure="[]", equipment=None))
    return spark.createDataFrame(rows, "unique_id string, latitude double, longitude double, trust_rank int, "
                                       "name string, description string, specialties string, capability string, "
                                       "procedure string, equipment string")


def test_short_patterns_leave_the_postings_in_place(spark, tmp_root):
    texts = ["icu and ward", "eye care", "dental icu", "skin"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{tmp_root}/indexed")
    docs = spark.read.parquet(f"{tmp_root}/indexed")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent
    try:
        pats = spark.createDataFrame([("icu",), ("care",), ("xyz",)], "pat string")
        found = substring_candidates(pats, "pat", postings(docs, "doc_id", "text"), "doc_id")
        plan = found._sc._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
        assert {tuple(r) for r in found.collect()} == {("icu", 0), ("icu", 2), ("care", 1)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not re.search(r"Exchange\nInput \[2\]: \[doc_id#\d+, gram#\d+\]", plan)


def test_min_confidence_counts_equal_brute_force(spark, small_dir):
    from caregrid.functions.geo import distance_decay
    from caregrid.operators.evidence import listing_profile, map_mean, min_confidence_counts, signal_entries
    from caregrid.operators.search import substring_score
    from caregrid.plans.lakehouse import Lakehouse
    gold = Lakehouse(spark, small_dir).gold
    lst = listing_text(gold)
    profile = listing_profile(gold)
    reqs = [("", None, None, None, 5), ("", 20.0, 80.0, 400.0, 5), ("", 20.0, 80.0, None, 5), ("hospital", None, None, None, 5),
            ("clinic", 18.0, 78.0, 300.0, 5), ("zzzz", None, None, None, 5)]
    base = _requests(spark, reqs)
    thresholds = [0.5, 0.6, 0.7, 0.55, 0.65, 0.9]
    base = base.withColumn("min_confidence", F.element_at(F.array(*[F.lit(t) for t in thresholds]),
                                                         (F.col("request_id") + 1).cast("int")))
    req = prepare_requests(base)
    got = {r.request_id: (r.n_candidates, r.n_pass) for r in min_confidence_counts(req, lst, profile).collect()}
    pairs = (req.crossJoin(lst.drop("trust_rank"))
             .withColumn("distance_km", great_circle_km("o_lat", "o_lng", "latitude", "longitude"))
             .withColumn("text_score", F.when(F.col("q") == "", 0.0).otherwise(substring_score()))
             .filter(((F.col("q") == "") | (F.col("text_score") > 0))
                     & (F.col("r").isNull() | F.col("distance_km").isNull() | (F.col("distance_km") <= F.col("r"))))
             .join(profile, on="unique_id")
             .withColumn("conf", map_mean(signal_entries(), None)))
    truth = {r.request_id: (r.n, r.p) for r in pairs.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("conf").isNull() | (F.col("conf") >= F.col("min_confidence"))).alias("p")).collect()}
    for rid in range(len(reqs)):
        assert got[rid] == truth.get(rid, (0, 0)), rid
