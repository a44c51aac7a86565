"""Entity resolution: listing ids that belong to one real facility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import json_string_array, lower_trim, strip_ws
from .gold import capability_index


def contact_keys(clean: DataFrame) -> DataFrame:
    """(unique_id, key) for every shared-contact key: e-mail and official website."""
    email = lower_trim("email")
    web = F.regexp_replace(lower_trim("officialWebsite"), "/+$", "")
    keys = F.array(F.when(email.isNotNull() & (email != ""), F.concat(F.lit("email:"), email)),
                   F.when(web.isNotNull() & (web != ""), F.concat(F.lit("web:"), web)))
    return (clean.select("unique_id", F.explode(keys).alias("key")).filter(F.col("key").isNotNull()).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, materialize) -> DataFrame:
    """The smallest listing id that each listing is linked with over any number of shared keys.

    In each round a listing takes the smallest label among those that share a
    key with it, tells it to the listing that its old label names, and then
    takes over the label of the one that its new label names.  So the way to
    the smallest id halves each round, and a long chain of links needs few.

    Labels are reduced by keyed aggregations, so a key shared by a third of all
    nodes is reduced map-side rather than gathered into one task.  ``materialize``
    cuts the lineage, so a lost executor never replays earlier rounds.
    """
    edges = materialize(edges)
    labels = materialize(nodes.select("unique_id", F.col("unique_id").alias("label")))
    while True:
        by_key = edges.join(labels, "unique_id").groupBy("key").agg(F.min("label").alias("near"))
        near = edges.join(by_key, "key").groupBy("unique_id").agg(F.min("near").alias("near"))
        found = materialize(labels.join(near, "unique_id", "left").select("unique_id", "label", F.least("label", "near").alias("near")))
        if found.where("near < label").isEmpty():
            return labels
        told = found.groupBy(F.col("label").alias("unique_id")).agg(F.min("near").alias("told"))
        pointers = materialize(found.join(told, "unique_id", "left").select("unique_id", F.least("near", "told").alias("label")))
        heads = pointers.select(F.col("unique_id").alias("head"), F.col("label").alias("next"))
        labels = materialize(pointers.join(heads, F.col("label") == F.col("head")).select("unique_id", F.col("next").alias("label")))


def entity_clusters(clean: DataFrame, materialize) -> DataFrame:
    nodes = clean.select("unique_id").distinct()
    labels = connected_components(nodes, contact_keys(clean), materialize)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, on="label").select("unique_id", F.col("label").alias("cluster_key"),
                                                  F.col("cluster_size").cast("bigint"))


MASTER_TEXTS = ["name", "facilityTypeId", "email", "officialPhone", "address_line1", "address_city", "address_stateOrRegion", "description"]


def master_records(clean: DataFrame, clusters: DataFrame, store) -> DataFrame:
    """One record per cluster of listings: each field from the row with the most distinct sources that has it.

    Ties go to the smallest value, so the order of rows changes nothing.  The position comes from one row.
    """
    keys = clusters.select("unique_id", "cluster_key")
    rows = store(clean.join(keys, "unique_id"))

    def best(c: str) -> F.Column:
        value = strip_ws(c)
        return F.min(F.when(value != "", F.struct(-F.col("distinct_source_count"), value.alias("value")))).alias(c)

    picked = rows.groupBy("cluster_key").agg(
        F.array_sort(F.collect_set("unique_id")).alias("unique_ids"), *map(best, MASTER_TEXTS),
        F.min(F.struct(-F.col("distinct_source_count"), "latitude", "longitude")).alias("place"))
    offered = (capability_index(clean).where("specialty <> ''").join(keys, "unique_id")
               .groupBy("cluster_key").agg(F.array_sort(F.collect_set("specialty")).alias("specialties")))
    sources = (rows.where("distinct_source_count > 0").select("cluster_key", F.explode(json_string_array("source_types")).alias("source"))
               .distinct().groupBy("cluster_key").agg(F.count("*").alias("source_count")))
    return picked.join(offered, "cluster_key", "left").join(sources, "cluster_key", "left").select(
        "cluster_key", "unique_ids", *(F.col(f"{c}.value").alias(c) for c in MASTER_TEXTS), "place.latitude", "place.longitude",
        F.coalesce("specialties", F.array().cast("array<string>")).alias("specialties"), F.coalesce("source_count", F.lit(0)).alias("source_count"))
