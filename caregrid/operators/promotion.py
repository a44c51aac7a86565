"""Accepted submissions become listings: new ones, or new values of existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import in_bbox
from ..functions.trigram import similarity
from .cleaning import clean_facilities
from .intake import STATUS_PRECEDENCE, dedupe_ci, payload_fields, payload_text
from .spatial import radius_join

TEXTS = ["name", "type", "raw_description", "address_line1", "address_city", "address_stateOrRegion", "address_zipOrPostcode"]
LISTS = ["specialties", "services", "procedures", "equipment"]
PROMOTED_COLUMNS = ["unique_id", "action", *TEXTS, "latitude", "longitude", *LISTS]
#: The listing columns that submitted fields go to; the others have the same name.
LISTING_COLUMNS = {"type": "facilityTypeId", "raw_description": "description", "services": "capability", "procedures": "procedure"}


def current_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission id: the last reviewed, then by status, time of submission and payload."""
    precedence = F.coalesce(F.array_position(F.array(*map(F.lit, STATUS_PRECEDENCE)), F.col("status")), F.lit(len(STATUS_PRECEDENCE) + 1))
    order = F.struct(F.coalesce(F.unix_micros("reviewed_at"), F.lit(-(2**62))), -precedence, "submitted_at", "payload",
                     "reviewed_by", "merged_facility_id")
    return submissions.groupBy("id").agg(F.max_by(F.struct(*submissions.columns), order).alias("row")).select("row.*")


def accepted_values(current: DataFrame, listings: DataFrame) -> DataFrame:
    """id, submitted_at, target, is_new and the usable fields of each accepted submission.

    The target is the listing it was merged into, else the one it names, else a new one under its own id.
    """
    accepted = current.where(F.col("status").isin("approved", "merged")).withColumn("named", payload_text("facility_id"))
    known = listings.select("unique_id").distinct()
    for wanted, found in (("merged_facility_id", "merged_into"), ("named", "updates"), ("id", "own")):
        accepted = accepted.join(known.select(F.col("unique_id").alias(wanted), F.col("unique_id").alias(found)), wanted, "left")
    targets = accepted.select("id", "submitted_at", F.coalesce("merged_into", "updates", "id").alias("target"),
                              F.coalesce("merged_into", "updates", "own").isNull().alias("is_new"))
    place = F.when(in_bbox("latitude", "longitude"), F.struct("latitude", "longitude"))
    lists = [dedupe_ci(F.col(c)) for c in LISTS]
    fields = payload_fields(accepted).select(
        "id", *(F.when(F.trim(c) != "", F.trim(c)).alias(c) for c in TEXTS), place.alias("place"),
        *(F.when(F.size(values) > 0, values).alias(c) for c, values in zip(LISTS, lists)))
    return targets.join(fields, "id")


def promoted_listings(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(promoted targets, quarantined targets) with the latest submitted value of each field."""
    def latest(c: str) -> F.Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("submitted_at", "id"))).alias(c)

    merged = values.groupBy(F.col("target").alias("unique_id"), F.when(F.col("is_new"), "insert").otherwise("update").alias("action")).agg(
        *map(latest, [*TEXTS, "place", *LISTS])).select("*", "place.*")
    incomplete = (F.col("action") == "insert") & (F.col("name").isNull() | F.col("place").isNull())
    return merged.where(~incomplete).select(*PROMOTED_COLUMNS), merged.where(incomplete).select(*PROMOTED_COLUMNS)


def listings_with(promoted: DataFrame, listings: DataFrame, raw_columns: list[str]) -> DataFrame:
    """The cleaned rows of all promoted targets; a field without a submitted value stays as it was."""
    values = {LISTING_COLUMNS.get(c, c): F.to_json(f"new.{c}") if c in LISTS else F.col(f"new.{c}")
              for c in PROMOTED_COLUMNS if c not in ("unique_id", "action")}
    new = promoted.select("unique_id", F.struct(*promoted.columns).alias("new"))
    rows = new.join(listings.select(*raw_columns), "unique_id", "left").select(
        *(F.coalesce(values[c], F.col(c)).alias(c) if c in values else F.col(c) for c in raw_columns))
    return clean_facilities(rows)


def marked_merged(current: DataFrame, values: DataFrame, promoted: DataFrame) -> DataFrame:
    """``current`` with promoted submissions marked as merged into their listing."""
    done = (values.select("id", F.col("target").alias("unique_id")).join(promoted.select("unique_id"), "unique_id", "left_semi")
            .withColumnRenamed("unique_id", "_listing"))
    joined = current.join(done, "id", "left")
    new = {"status": F.when(F.col("_listing").isNotNull(), "merged").otherwise(F.col("status")),
           "merged_facility_id": F.coalesce("_listing", "merged_facility_id")}
    return joined.select(*(new.get(c, F.col(c)).alias(c) for c in current.columns))


MATCH_KM, MATCH_SIMILARITY = 10.0, 0.25


def likely_listings(current: DataFrame, listings: DataFrame, store) -> DataFrame:
    """For every pending submission, the listing nearby whose name is most similar: id, unique_id, similarity, distance_km.

    The position is the payload's, or where the submission was captured if that is incomplete.
    """
    pending = current.where("status = 'pending'")
    sent = payload_fields(pending).select("id", "name", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    whole = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    asked = store(pending.join(sent, "id").select(
        F.col("id").alias("request_id"), "name", F.when(whole, F.col("lat")).otherwise(F.col("captured_lat")).alias("o_lat"),
        F.when(whole, F.col("lng")).otherwise(F.col("captured_lng")).alias("o_lng"), F.lit(MATCH_KM).alias("radius_km")))
    usable = asked.where("trim(name) <> '' and o_lat is not null and o_lng is not null")
    rows = listings.select("unique_id", F.col("name").alias("listed"), "latitude", "longitude").distinct()
    # Of the listings around a submission that share a name, only the nearest can be the best, so each name is compared once.
    near = (radius_join(usable, rows, carry=["listed"]).groupBy("request_id", "listed")
            .agg(F.min(F.struct("distance_km", "unique_id")).alias("at")).join(usable.select("request_id", "name"), "request_id"))
    alike = near.withColumn("similarity", similarity("name", "listed")).where(F.col("similarity") > MATCH_SIMILARITY)
    best = alike.groupBy("request_id").agg(F.min(F.struct(-F.col("similarity"), "at.distance_km", "at.unique_id")).alias("best"))
    return asked.join(best, "request_id", "left").select(
        F.col("request_id").alias("id"), "best.unique_id", (-F.col("best.col1")).alias("similarity"), "best.distance_km")
