"""Batch search jobs over a whole table of referral searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import search, spatial
from .lakehouse import Lakehouse, materialize


class SearchContext(Lakehouse):
    """Lakehouse plus the prepared request table and the top-k shortlist.

    Search jobs read the gold table and the text index from their published
    versions; a refresh writes both.
    """

    def __init__(self, spark: SparkSession, data_dir: str, reuse: bool = True):
        super().__init__(spark, data_dir, reuse=reuse)

    @property
    def requests(self) -> DataFrame:
        return search.prepare_requests(self.raw.search_requests)

    @property
    def listings(self) -> DataFrame:
        return search.listing_text(self.gold)

    @property
    def topk(self) -> DataFrame:
        index = (lambda postings: self.kept(search.TEXT_INDEX, lambda: postings)) if self.reuse else None
        return search.topk_substring(self.requests, self.listings, persist=index, store=materialize)


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold listing within each located search's radius, with a distance label."""
    ctx = SearchContext(spark, data_dir)
    origins = ctx.requests.filter(F.col("o_lat").isNotNull() & (F.col("radius_km") > 0)).select(
        "request_id", "o_lat", "o_lng", "radius_km")
    pairs = spatial.radius_join(origins, Lakehouse(spark, data_dir).gold.select("unique_id", "latitude", "longitude"))
    return spatial.with_distance_label(pairs)


def search_topk_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    return SearchContext(spark, data_dir).topk.select(*search.TOPK_COLUMNS)


def listing_extent_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.listing_extent_by_state(Lakehouse(spark, data_dir).gold)


def tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.tile_counts(Lakehouse(spark, data_dir).gold)


def trigram_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import fuzzy
    ctx = SearchContext(spark, data_dir)
    return fuzzy.trigram_similarity_join(ctx.raw.search_requests, ctx.gold)


def specialty_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import fuzzy
    ctx = SearchContext(spark, data_dir)
    return fuzzy.specialty_overlap_counts(ctx.requests, ctx.gold)


def fuzzy_specialty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import fuzzy
    ctx = SearchContext(spark, data_dir)
    return fuzzy.fuzzy_specialty_counts(ctx.requests, ctx.gold)


def search_topk_trigram(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import fuzzy
    ctx = SearchContext(spark, data_dir)
    return fuzzy.topk_trigram(ctx.requests, ctx.gold, persist=materialize)


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import fuzzy
    return fuzzy.near_duplicate_listings(Lakehouse(spark, data_dir).gold, store=materialize)


def min_confidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import evidence
    ctx = SearchContext(spark, data_dir)
    return evidence.min_confidence_counts(ctx.requests, ctx.listings, evidence.listing_profile(ctx.gold), materialize)


def search_topk_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring-only variant of the trigram ranking, for stores without trigram similarity."""
    from ..operators import fuzzy
    ctx = SearchContext(spark, data_dir)
    return fuzzy.topk_trigram(ctx.requests, ctx.gold, persist=materialize, with_similarity=False)


def result_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search, the map bounds of its shortlist and origin."""
    ctx = SearchContext(spark, data_dir)
    return spatial.result_extent(ctx.topk, ctx.requests, ctx.gold)


def evidence_word_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For misspelt searches, the word in a result's description that the need most likely meant."""
    from ..operators import evidence, requests
    ctx = SearchContext(spark, data_dir)
    needs = requests.parse_queries(ctx.requests).select("request_id", F.lower("capability_text").alias("need"))
    results = (search_topk_trigram(spark, data_dir).select("request_id", "unique_id").join(needs, "request_id")
               .join(ctx.gold.select("unique_id", "description"), "unique_id"))
    return evidence.meant_words(materialize(results), materialize)
