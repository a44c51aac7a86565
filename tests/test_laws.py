"""Laws stated by the query definitions, checked on the smallest real data folder."""

from pyspark.sql import functions as F

from caregrid.plans import etl, evidence, refine, search


def test_tile_counts_sum_to_gold_rows(spark, small_dir):
    n = etl.facilities_gold(spark, small_dir).count()
    per_zoom = {r.zoom: r.n for r in search.tile_counts(spark, small_dir).groupBy("zoom")
                .agg(F.sum("n_listings").alias("n")).collect()}
    assert per_zoom == {4: n, 6: n, 8: n, 10: n}


def test_agreement_parts_sum_to_total(spark, small_dir):
    r = refine.geocode_agreement(spark, small_dir).collect()
    assert len(r) == 1
    r = r[0]
    assert r.errored + r.no_postcode + r.agrees + r.differs == r.total


def test_merge_never_lowers_confidence(spark, small_dir):
    gold = etl.facilities_gold(spark, small_dir).select("unique_id", F.col("pincode_confidence").alias("before"))
    merged = refine.confidence_merge(spark, small_dir)
    bad = merged.join(gold, "unique_id").filter(F.col("pincode_confidence") < F.col("before")).count()
    assert bad == 0 and merged.count() == gold.count()


def test_trust_position_is_a_permutation(spark, small_dir):
    rows = evidence.trust_sort(spark, small_dir).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("trust_position").alias("lo"), F.max("trust_position").alias("hi"),
        F.countDistinct("trust_position").alias("d")).collect()
    assert all(r.lo == 1 and r.hi == r.n == r.d for r in rows)
