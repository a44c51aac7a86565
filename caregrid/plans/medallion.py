"""Scheduled refresh of the published tables: raw tables -> silver -> gold.

``refresh`` rewrites all tables.  Each is published as a new committed version
(see sources.tables), so a run that stops midway leaves every table at its
previous or its new content and a rerun completes the refresh.  Silver tables are
re-read from their published version before gold is built, which cuts lineage at
the silver boundary: a lost executor re-reads silver instead of recomputing it.

``refresh_changed`` brings the same tables up to date for the listings that were
crawled again.  It computes and writes only their rows, and corrects the district
totals by the difference.  Changes are always told against the raw table, so a
repeated run writes the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, directory, gold, search, trust
from ..operators.recrawls import changed_listings
from ..sources.schemas import EMBEDDING_TEXT
from ..sources.tables import (RawTables, current_version, embedding_text, latest_version_path, publish, publish_changes,
                              read_published, source_stamp)
from .lakehouse import materialize

SILVER = ["facilities_clean", "pincode_deduped", "indicators_clean"]
GOLD = ["capability_index", "facility_trust_scores", "desert_scores", "facilities_gold", "facility_geo_audit",
        "facilities_vs_source"]
EMBEDDINGS = "facility_embeddings"
SUPPLY = "district_supply"


def refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite all published tables; returns table_name and row_count of each."""
    raw = RawTables(spark, data_dir)
    if read_published(spark, EMBEDDINGS, root) is None:
        publish(spark.createDataFrame([], EMBEDDING_TEXT), spark, EMBEDDINGS, root)
    source = source_stamp(spark, data_dir, root)
    published: dict[str, str] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        published[name] = publish(df, spark, name, root, source)
        return spark.read.parquet(published[name])

    clean = put("facilities_clean", cleaning.clean_facilities(raw.facilities))
    put("pincode_deduped", directory.pincode_deduped(raw.pincode_directory))
    indicators = put("indicators_clean", directory.indicators_clean(raw.district_indicators))
    lookup = directory.pincode_lookup(raw.pincode_directory)

    put("capability_index", gold.capability_index(clean))
    supply = put(SUPPLY, trust.district_supply(put("facility_trust_scores", trust.facility_trust_scores(clean))))
    put("desert_scores", trust.desert_scores(indicators, trust.supply_stats(supply)))

    g = put("facilities_gold", gold.facilities_gold(clean, lookup, embedding_text(spark, root)))
    put("facility_geo_audit", gold.facility_geo_audit(clean, lookup, g))
    put("facilities_vs_source", gold.facilities_vs_source(g, full=True))
    put(search.TEXT_INDEX, search.listing_postings(search.listing_text(g)))

    counts = [(name, spark.read.parquet(published[name]).count()) for name in SILVER + GOLD]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh into the session's warehouse and report row counts."""
    return refresh(spark, data_dir)


CHANGE_COLUMNS = ["name", "distinct_source_count", "base_trust_signal", "trust_rank", "missing_data_count", "pincode",
                  "state", "district", "pincode_confidence", "needs_geo_review"]


def refresh_changed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the published tables up to date with ``facility_recrawls``; returns the listings that changed.

    The tables are refreshed as a whole first if their last version isn't one of the present raw tables.
    """
    source = source_stamp(spark, data_dir, root)
    by_listing = [name for name in SILVER[:1] + GOLD if name != "desert_scores"]
    latest = {name: latest_version_path(spark, name, root) for name in [*by_listing, SUPPLY]}
    if any(path is None or path != current_version(spark, name, source, root) for name, path in latest.items()):
        refresh(spark, data_dir, root)

    raw = RawTables(spark, data_dir)
    ids, before, after = changed_listings(raw.facilities, raw.facility_recrawls, materialize)

    def put(name: str, rows: DataFrame) -> DataFrame:
        return publish_changes(rows, ids, spark, name, root)

    lookup = directory.pincode_lookup(raw.pincode_directory)
    clean = put("facilities_clean", cleaning.clean_facilities(after))
    put("capability_index", gold.capability_index(clean))
    scores = put("facility_trust_scores", trust.facility_trust_scores(clean))
    clean_before = cleaning.clean_facilities(before)
    supply = trust.changed_supply(read_published(spark, SUPPLY, root), trust.facility_trust_scores(clean_before), scores)
    publish(trust.desert_scores(read_published(spark, "indicators_clean", root), trust.supply_stats(supply)), spark, "desert_scores", root)
    g = put("facilities_gold", gold.facilities_gold(clean, lookup, embedding_text(spark, root)))
    put("facility_geo_audit", gold.facility_geo_audit(clean, lookup, g))
    put("facilities_vs_source", gold.facilities_vs_source(g, full=True))

    was = clean_before.select("unique_id", F.lit(True).alias("was")).distinct()
    now = g.select("unique_id", *CHANGE_COLUMNS, F.lit(True).alias("now"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("updated")
    return was.join(now, "unique_id", "full").select("unique_id", change.alias("change"), *CHANGE_COLUMNS)


def medallion_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the listings that were crawled again, in the session's warehouse, and report them."""
    return refresh_changed(spark, data_dir)
