"""Geo refinement jobs: candidates, landed replies, agreement and the confidence merge."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import refine as RF
from ..sources.tables import publish, published
from .lakehouse import Lakehouse


class RefineContext(Lakehouse):
    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir, reuse=True)

    @cached_property
    def refined(self) -> DataFrame:
        return RF.refinement_table(RF.refine_candidates(self.gold), self.raw.geocode_responses,
                                   self.pincode_deduped)


def geocode_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.flatten_replies(Lakehouse(spark, data_dir).raw.geocode_responses).drop("body")


def refine_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.refine_candidates(Lakehouse(spark, data_dir).gold)


def geo_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refined candidate: our pincode, the reply's postcode, agreement and confidences.

    Publishes the refinement table.
    """
    refined = RefineContext(spark, data_dir).refined
    publish(refined.select(*RF.REFINEMENT_TABLE_COLUMNS), spark, "facility_pincode_nominatim")
    return refined.select(
        "unique_id", "our_pincode", "nom_pincode", "agrees_with_post", "error", "old_confidence", "new_confidence")


def geocode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.agreement_summary(RefineContext(spark, data_dir).refined)


def confidence_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold with the confidences that agreeing replies raise."""
    ctx = RefineContext(spark, data_dir)
    return published(RF.merge_confidence(ctx.gold, ctx.refined), spark, "facilities_gold").select("unique_id", "pincode_confidence", "needs_geo_review")
