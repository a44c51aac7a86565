"""Per-result evidence, trust and display jobs over the batch search shortlist."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import or_default
from ..operators import canonical, evidence
from .search import SearchContext


class EvidenceContext(SearchContext):
    @cached_property
    def profile(self) -> DataFrame:
        return evidence.listing_profile(self.gold)

    @cached_property
    def scored(self) -> DataFrame:
        """Shortlist rows with all rule-based evidence columns."""
        return evidence.scored_rows(self.topk, self.requests, self.profile)

    @cached_property
    def sorted(self) -> DataFrame:
        return evidence.with_trust_position(self.scored)


def _ctx(spark, data_dir) -> EvidenceContext:
    return EvidenceContext(spark, data_dir)


def facility_lists_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.facility_lists_decoded(_ctx(spark, data_dir).clean)


def facility_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.facility_canonical(_ctx(spark, data_dir).gold)


def evidence_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.evidence_cards(_ctx(spark, data_dir).gold)


def attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.facility_attribute_flags(_ctx(spark, data_dir).gold)


def attribute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.attribute_labels(canonical.facility_attribute_flags(_ctx(spark, data_dir).gold))


def signal_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scored.select("request_id", "unique_id", "signals", "conf_mean")


def row_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scored.select("request_id", "unique_id", "quality")


def trust_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scored.select("request_id", "unique_id", "trust_signal", "trust_rank", "corroborated")


def quality_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scored.select("request_id", "unique_id", "quality_boost", "reasons")


def missing_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scored.select("request_id", "unique_id", "missing")


def evidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scored.select("request_id", "unique_id", "summary")


def evidence_pick_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scored.select(
        "request_id", "unique_id", F.col("evidence_field").alias("field"), F.col("evidence_snippet").alias("snippet"),
        F.col("evidence_confidence").alias("confidence"))


def confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.display_confidence(_ctx(spark, data_dir).scored).select(
        "request_id", "unique_id", "conf", "band", "shown")


def evidence_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.evidence_items(_ctx(spark, data_dir).scored).select("request_id", "unique_id", "items")


def trust_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).sorted.select("request_id", "unique_id", "trust_rank", "quality_boost",
                                               "trust_position")


def result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: result count, strong-evidence count, top result and a one-line summary."""
    ctx = _ctx(spark, data_dir)
    rows = ctx.sorted
    agg = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("trust_signal") == "strong_evidence").alias("strong"),
        F.min_by(F.struct("unique_id", "name", "distance_km", "trust_signal"), F.col("trust_position")).alias("top"),
    )
    out = ctx.requests.select("request_id").join(agg, "request_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    strong = F.coalesce("strong", F.lit(0)).cast("bigint")
    # one decimal, half-even on the exact value, no grouping separators
    dist = (F.when(F.col("top.distance_km").isNotNull(),
                   F.concat(F.regexp_replace(F.format_number(F.col("top.distance_km"), 1), ",", ""), F.lit("km")))
            .otherwise(F.lit("?")))
    line = F.concat(F.lit("Found "), total.cast("string"), F.lit(" facilities. "), strong.cast("string"),
                    F.lit(" have strong evidence. Top recommendation: "), or_default(F.col("top.name"), "N/A"),
                    F.lit(" ("), dist, F.lit(", "), F.coalesce(F.col("top.trust_signal"), F.lit("?")),
                    F.lit("). Verify directly before referring."))
    return out.select("request_id", total.alias("total"), strong.alias("strong"),
                      F.col("top.unique_id").alias("top_id"), F.col("top.name").alias("top_name"), line.alias("line"))


def evidence_pick_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest list item by sequence-match ratio for result rows with no exact hit."""
    return evidence.fuzzy_evidence(_ctx(spark, data_dir).scored)


def result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line per ranked result, as handed to the referring coordinator."""
    ctx = _ctx(spark, data_dir)
    return canonical.result_lines(ctx.sorted, ctx.gold)
