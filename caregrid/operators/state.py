"""User state kept as append-only change logs, folded to latest state with aggregations.

No row is ever updated in place: shortlists and corrections arrive as change
rows, and the current state is a pure function of the log, so folding twice
gives the same answer and late arrivals are placed by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import lower_trim

SETTABLE = ["name", "facility_ids", "notes", "chosen_facility_id", "decision_reason"]
SHORTLIST_COLUMNS = ["shortlist_id", "user_email", "name", "query", "facility_ids", "notes", "chosen_facility_id",
                     "decision_reason", "created_at", "updated_at"]


def _order_key() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"))


def fold_shortlists(changes: DataFrame) -> DataFrame:
    """Latest state of every shortlist from its change log.

    Owner = author of the first create; only the owner's later changes count; a
    patch/decide sets its non-NULL fields and bumps updated_at (a change with
    none is ignored); the owner's first delete ends the shortlist.  Every step is
    a keyed aggregation or join on shortlist_id with map-side partial
    aggregation, so even a shortlist holding a third of the log is never
    gathered into one task as raw rows.
    """
    c = changes.dropDuplicates(["change_id"]).withColumn("_k", _order_key())
    creates = (c.filter(F.col("op") == "create").groupBy("shortlist_id")
               .agg(F.min_by(F.struct("user_email", "name", "query", "facility_ids", "notes", "changed_at", "_k"),
                             F.col("_k")).alias("cr")))
    owned = (c.join(creates, on="shortlist_id", how="inner")
             .filter((F.col("user_email") == F.col("cr.user_email")) & (F.col("_k") > F.col("cr._k"))))
    deleted = (owned.filter(F.col("op") == "delete").groupBy("shortlist_id")
               .agg(F.min("_k").alias("_del")))
    any_field = None
    for f in SETTABLE:
        any_field = F.col(f).isNotNull() if any_field is None else (any_field | F.col(f).isNotNull())
    effective = (owned.filter(F.col("op").isin("patch", "decide") & any_field)
                 .join(deleted, on="shortlist_id", how="left")
                 .filter(F.col("_del").isNull() | (F.col("_k") < F.col("_del"))))
    latest = effective.groupBy("shortlist_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("_k"))).alias("_new_" + f) for f in SETTABLE],
        F.max("changed_at").alias("_last_change"))
    alive = creates.join(deleted, on="shortlist_id", how="left_anti")
    out = alive.join(latest, on="shortlist_id", how="left")
    return out.select(
        "shortlist_id",
        F.col("cr.user_email").alias("user_email"),
        F.coalesce("_new_name", "cr.name").alias("name"),
        F.col("cr.query").alias("query"),
        F.coalesce("_new_facility_ids", "cr.facility_ids").alias("facility_ids"),
        F.coalesce("_new_notes", "cr.notes").alias("notes"),
        F.col("_new_chosen_facility_id").alias("chosen_facility_id"),
        F.col("_new_decision_reason").alias("decision_reason"),
        F.col("cr.changed_at").alias("created_at"),
        F.coalesce("_last_change", "cr.changed_at").alias("updated_at"),
    )


def change_outcomes(changes: DataFrame) -> DataFrame:
    """What came of every shortlist change: change_id and outcome.

    ``created`` for the first create of a shortlist; ``not_found`` for a change of a shortlist that doesn't exist at that
    moment or belongs to another user; else ``deleted``, ``updated``, or ``unchanged`` for a change that sets no field.  A
    repeated create and an unknown operation are ``unchanged``.  Only the first create and the owner's first delete of a
    shortlist decide, so its changes are never gathered in one place.
    """
    c = changes.dropDuplicates(["change_id"]).withColumn("_k", _order_key())
    created = c.where("op = 'create'").groupBy("shortlist_id").agg(F.min(F.struct("_k", "user_email")).alias("_created"))
    placed = c.join(created, "shortlist_id", "left")
    own = (F.col("_k") > F.col("_created._k")) & (F.col("user_email") == F.col("_created.user_email"))
    deleted = placed.where(own & (F.col("op") == "delete")).groupBy("shortlist_id").agg(F.min("_k").alias("_deleted"))
    found = own & (F.col("_deleted").isNull() | (F.col("_k") <= F.col("_deleted")))
    sets_field = F.coalesce(*(F.when(F.col(f).isNotNull(), True) for f in SETTABLE), F.lit(False))
    outcome = (F.when(F.col("_k") == F.col("_created._k"), "created")
               .when(~F.col("op").isin("patch", "decide", "delete"), "unchanged")
               .when(~F.coalesce(found, F.lit(False)), "not_found")
               .when(F.col("op") == "delete", "deleted")
               .when(sets_field, "updated").otherwise("unchanged"))
    return placed.join(deleted, "shortlist_id", "left").select("change_id", outcome.alias("outcome"))


def top_per_group(df: DataFrame, group: str, order: list[Column], limit: int, rank_col: str = "rank") -> DataFrame:
    """First ``limit`` rows per group; the literal limit lets Spark apply a partial
    group limit before the shuffle, so a hot group is cut early."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int"))


def shortlist_recent(latest: DataFrame, limit: int = 100) -> DataFrame:
    r = top_per_group(latest, "user_email", [F.desc("updated_at"), F.asc("shortlist_id")], limit)
    return r.select("user_email", "rank", "shortlist_id", "name", "updated_at")


def shortlist_lookup(changes: DataFrame, latest: DataFrame) -> DataFrame:
    asks = changes.select("shortlist_id", "user_email").distinct()
    found = latest.select("shortlist_id", "user_email", "name", "updated_at").withColumn("found", F.lit(True))
    j = asks.join(found, on=["shortlist_id", "user_email"], how="left")
    return j.select("shortlist_id", "user_email", F.coalesce("found", F.lit(False)).alias("found"), "name",
                    "updated_at")


def override_recent(overrides: DataFrame, limit: int = 50) -> DataFrame:
    o = overrides.dropDuplicates(["override_id"])
    r = top_per_group(o, "facility_id", [F.desc("created_at"), F.asc("override_id")], limit)
    return r.select("facility_id", "rank", "override_id", "field_name", "new_value", "status", "created_at")


def override_review_queue(overrides: DataFrame) -> DataFrame:
    o = overrides.dropDuplicates(["override_id"])
    per_field = o.groupBy("facility_id", "field_name").agg(F.countDistinct("override_id").alias("_n"))
    pending = o.filter(lower_trim("status") == "pending")
    return (pending.join(per_field, on=["facility_id", "field_name"], how="left")
            .select("override_id", "facility_id", "field_name", "new_value", "created_at",
                    (F.col("_n") - 1).cast("bigint").alias("competing")))


def approved_corrections(overrides: DataFrame) -> DataFrame:
    """Latest approved correction per (facility, field); blank values drop the field."""
    o = overrides.dropDuplicates(["override_id"]).filter(lower_trim("status") == "approved")
    latest = (o.groupBy("facility_id", "field_name")
              .agg(F.max_by(F.struct("override_id", "new_value"), F.struct("created_at", "override_id")).alias("x")))
    return (latest.select("facility_id", "field_name", F.col("x.override_id").alias("override_id"),
                          F.trim(F.col("x.new_value")).alias("new_value"))
            .filter(F.col("new_value").isNotNull() & (F.col("new_value") != "")))


def promote_overrides(listings: DataFrame, overrides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply approved corrections to one-row-per-id listings.

    Returns (report, corrected listings).  Corrections are looked up through a
    map of each listing's columns as text, so any column can be corrected
    without a per-field join; unknown field names are skipped.
    """
    corr = approved_corrections(overrides)
    cols = listings.columns
    as_text = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
    touched = listings.join(corr.select(F.col("facility_id").alias("unique_id")).distinct(), on="unique_id",
                            how="left_semi")
    vals = touched.select(F.col("unique_id").alias("facility_id"), as_text.alias("_vals"))
    report = (corr.join(vals, on="facility_id", how="inner")
              .filter(F.map_contains_key("_vals", F.col("field_name")))
              .withColumn("old_value", F.col("_vals")[F.col("field_name")])
              .select("facility_id", "field_name", "old_value", "new_value", "override_id",
                      (F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value"))).alias("changed")))
    patches = (report.groupBy("facility_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("field_name", "new_value"))).alias("_patch")))
    types = dict(listings.dtypes)
    corrected = listings.join(patches.withColumnRenamed("facility_id", "unique_id"), on="unique_id", how="left")
    corrected = corrected.select(*[
        (F.when(F.map_contains_key("_patch", c) & F.col("_patch").isNotNull(),
                F.col("_patch")[c].try_cast(types[c])).otherwise(F.col(c)).alias(c)) if c != "unique_id"
        else F.col(c) for c in cols])
    return report, corrected


# DuckDB statements of the correction views.
OVERRIDE_REVIEW_QUEUE_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY override_id) AS rn FROM user_overrides) WHERE rn = 1),
c AS (SELECT facility_id, field_name, count(DISTINCT override_id) AS n FROM o GROUP BY ALL)
SELECT o.override_id, o.facility_id, o.field_name, o.new_value, o.created_at, c.n - 1 AS competing
FROM o JOIN c USING (facility_id, field_name)
WHERE lower(trim(o.status)) = 'pending'
"""

OVERRIDE_RECENT_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY override_id) AS rn FROM user_overrides) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY created_at DESC, override_id) AS rank FROM o)
SELECT facility_id, CAST(rank AS INTEGER) AS rank, override_id, field_name, new_value, status, created_at
FROM r WHERE rank <= 50
"""
