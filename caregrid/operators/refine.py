"""Pincode refinement from landed reverse-geocode replies.

Replies are files landed by an external fetcher; here they are only parsed
and joined, so the whole refinement is a Spark job (no per-row HTTP loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import great_circle_km, in_bbox
from ..functions.text import STRICT_JSON, is_valid_json, non_empty

AGREEMENT_FLOOR = 0.95

REPLY_SCHEMA = ("struct<error:string,lat:string,lon:string,display_name:string,"
                "address:struct<postcode:string,city:string,town:string,village:string,suburb:string,state:string>>")


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Typed postcode, city, state, coordinates, display name and error per reply."""
    body = F.col("body")
    is_obj = body.rlike(r"^\s*\{") & is_valid_json(body)
    parsed = F.from_json(body, REPLY_SCHEMA, STRICT_JSON)
    err = (F.when(~F.coalesce(is_obj, F.lit(False)), F.substring(body, 1, 200))
           .when(parsed.getField("error").isNotNull(), F.substring(parsed.getField("error"), 1, 200)))
    a = parsed.getField("address")
    ok = err.isNull()

    def first_text(*names):
        return F.coalesce(*[F.when(non_empty(a.getField(n)), a.getField(n)) for n in names])

    return replies.select(
        "unique_id", "fetched_at", "http_status",
        F.when(ok, a.getField("postcode")).alias("nom_pincode"),
        F.when(ok, first_text("city", "town", "village", "suburb")).alias("nom_city"),
        F.when(ok, a.getField("state")).alias("nom_state"),
        F.when(ok, parsed.getField("lat").try_cast("double")).alias("nom_lat"),
        F.when(ok, parsed.getField("lon").try_cast("double")).alias("nom_lon"),
        F.when(ok, parsed.getField("display_name")).alias("nom_display"),
        err.alias("error"),
        "body",
    )


def refine_candidates(gold: DataFrame) -> DataFrame:
    """Gold listings flagged for geo review whose coordinates lie in the bounding box."""
    return gold.filter(F.col("needs_geo_review") & in_bbox("latitude", "longitude")).select(
        "unique_id", "latitude", "longitude", F.col("pincode").alias("our_pincode"),
        F.col("state").alias("our_state"), F.col("district").alias("our_district"), "pincode_confidence")


def latest_reply(flat: DataFrame) -> DataFrame:
    """One reply per listing: latest fetched_at, ties broken by the longer-sorting body."""
    w = Window.partitionBy("unique_id").orderBy(F.desc("fetched_at"), F.desc("body"))
    return flat.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def refinement_table(candidates: DataFrame, replies: DataFrame, centroids: DataFrame) -> DataFrame:
    """The refinement table: candidate, directory distance, reply fields, agreement and confidences."""
    r = latest_reply(flatten_replies(replies))
    agrees = F.when(F.col("error").isNull(),
                    F.col("nom_pincode").isNotNull() & F.coalesce(F.col("nom_pincode") == F.col("our_pincode"),
                                                                  F.lit(False)))
    cent = centroids.groupBy(F.col("pincode").cast("string").alias("our_pincode")).agg(
        F.avg("latitude").alias("_plat"), F.avg("longitude").alias("_plon"))
    j = (candidates.join(r, on="unique_id", how="inner")
         .join(cent, on="our_pincode", how="left")
         .withColumn("india_post_distance_km", great_circle_km("latitude", "longitude", "_plat", "_plon"))
         .withColumn("agrees_with_post", agrees)
         .withColumn("old_confidence", F.col("pincode_confidence"))
         .withColumn("new_confidence", F.when(F.col("agrees_with_post"),
                                              F.greatest(F.col("old_confidence"), F.lit(AGREEMENT_FLOOR)))
                     .otherwise(F.col("old_confidence"))))
    return j.select("unique_id", "our_pincode", "our_state", "our_district", "india_post_distance_km",
                    "nom_pincode", "nom_city", "nom_state", "nom_lat", "nom_lon", "nom_display",
                    "agrees_with_post", "error", "old_confidence", "new_confidence")


REFINEMENT_TABLE_COLUMNS = ["unique_id", "our_pincode", "our_state", "our_district", "india_post_distance_km",
                            "nom_pincode", "nom_city", "nom_state", "nom_lat", "nom_lon", "nom_display",
                            "agrees_with_post", "error"]


def agreement_summary(refined: DataFrame) -> DataFrame:
    """Exactly one row: errored / no-postcode / agrees / differs / total (single pass)."""
    err = F.col("error").isNotNull()
    return refined.agg(
        F.count_if(err).alias("errored"),
        F.count_if(~err & F.col("nom_pincode").isNull()).alias("no_postcode"),
        F.count_if(F.coalesce(F.col("agrees_with_post"), F.lit(False))).alias("agrees"),
        F.count_if(~err & F.col("nom_pincode").isNotNull() & ~F.coalesce(F.col("agrees_with_post"), F.lit(False)))
        .alias("differs"),
        F.count(F.lit(1)).alias("total"),
    ).select(*[F.col(c).cast("bigint") for c in ["errored", "no_postcode", "agrees", "differs", "total"]])


def merge_confidence(gold: DataFrame, refined: DataFrame) -> DataFrame:
    """Gold rows with pincode_confidence raised to >= 0.95 where the reply agrees.

    A keyed left join against only the agreeing ids (deduplicated), so every
    other row passes through unchanged; needs_geo_review is not touched.
    """
    agreeing = refined.filter(F.col("agrees_with_post")).select("unique_id").distinct().withColumn("_agree", F.lit(True))
    j = gold.join(agreeing, on="unique_id", how="left")
    conf = F.when(F.col("_agree"), F.greatest(F.col("pincode_confidence"), F.lit(AGREEMENT_FLOOR))).otherwise(
        F.col("pincode_confidence"))
    return j.withColumn("pincode_confidence", conf).drop("_agree")
