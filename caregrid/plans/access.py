"""Jobs that show planners where care is out of reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import access, gold
from ..sources.tables import published
from .lakehouse import Lakehouse, materialize
from .requests import RequestContext


def _searches(ctx: RequestContext) -> DataFrame:
    return access.with_missed(access.placed_needs(ctx.requests, ctx.parsed, ctx.matches), ctx.clean, materialize)


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and need: how many searches have no trusted listing for that need within reach."""
    return access.unmet_demand(_searches(RequestContext(spark, data_dir)))


def outreach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the stops of mobile clinics that reach the most unanswered searches, in order."""
    ctx = RequestContext(spark, data_dir)
    return published(access.outreach_plan(_searches(ctx), ctx.raw.place_gazetteer, materialize), spark, "outreach_plan")


def district_capability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return, per survey district and specialty, the supply and the nearest trusted listing."""
    lakehouse = Lakehouse(spark, data_dir)
    located = gold.with_geo(lakehouse.clean, lakehouse.lookup)
    gaps = access.capability_gaps(lakehouse.indicators, located, lakehouse.raw.place_gazetteer, materialize)
    return published(gaps, spark, "district_capability_gaps")


def district_coverage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return how well each postal district is covered by trusted listings."""
    lakehouse = Lakehouse(spark, data_dir)
    return published(access.district_coverage(lakehouse.pincode_deduped, lakehouse.clean, materialize), spark, "district_coverage")
