"""Silver and gold ETL jobs, one function of (spark, data_dir) per view.

Jobs that own a table publish its next version and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, gold
from ..sources.tables import published, source_stamp
from .lakehouse import Lakehouse


def _published(df: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Publish a listing table, marked with the raw tables it was made from."""
    return published(df, spark, name, source=source_stamp(spark, data_dir))


def facilities_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver listings (gated, scrubbed, counted, flagged)."""
    return _published(Lakehouse(spark, data_dir).clean, spark, data_dir, "facilities_clean").select(*cleaning.CLEAN_PROJECTION)


def quality_gate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of raw rows the silver gate drops, with every failed rule."""
    return published(cleaning.quality_gate_rejects(Lakehouse(spark, data_dir).raw.facilities), spark, "facilities_quarantine")


def pincode_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(Lakehouse(spark, data_dir).pincode_deduped, spark, "pincode_deduped")


def pincode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse(spark, data_dir).lookup


def indicators_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse(spark, data_dir).indicators


def capability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(Lakehouse(spark, data_dir).capability_index, spark, data_dir, "capability_index")


def specialty_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.specialty_facets(Lakehouse(spark, data_dir).capability_index)


def facility_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(Lakehouse(spark, data_dir).trust, spark, data_dir, "facility_trust_scores")


def district_facility_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse(spark, data_dir).district_stats


def desert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(Lakehouse(spark, data_dir).desert, spark, "desert_scores")


def gold_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.gold_dedupe(Lakehouse(spark, data_dir).clean)


def text_flags_care(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..functions.flags import CARE_FLAGS
    return gold.with_text_flags(Lakehouse(spark, data_dir).clean).select("unique_id", *CARE_FLAGS)


def text_flags_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..functions.flags import PROFILE_FLAGS
    return gold.with_text_flags(Lakehouse(spark, data_dir).clean).select("unique_id", *PROFILE_FLAGS)


def state_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = Lakehouse(spark, data_dir)
    return gold.state_alias_resolution(lh.clean, lh.lookup)


def pincode_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = Lakehouse(spark, data_dir)
    return gold.pincode_confidence(lh.clean, lh.lookup)


def facilities_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(Lakehouse(spark, data_dir).gold, spark, data_dir, "facilities_gold").select(*gold.GOLD_PROJECTION)


def facility_geo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = Lakehouse(spark, data_dir)
    return _published(gold.facility_geo_audit(lh.clean, lh.lookup, lh.gold), spark, data_dir, "facility_geo_audit")


def facilities_vs_source(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = Lakehouse(spark, data_dir).gold
    table = _published(gold.facilities_vs_source(listings, full=True), spark, data_dir, "facilities_vs_source")
    return table.select(*gold.facilities_vs_source(listings).columns)
