"""Gold listings: best row per id, text flags, resolved geography, pincode confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import evidence_blob, evidence_flags
from ..functions.text import json_string_array, lower_trim
from .trust import base_trust

# Canonical state for claimed-state spellings and city names used as states.
STATE_ALIASES = {
    "tamilnadu": "tamil nadu", "chennai": "tamil nadu", "coimbatore": "tamil nadu", "madurai": "tamil nadu",
    "orissa": "odisha",
    "pondicherry": "puducherry",
    "punjab region": "punjab",
    "uttaranchal": "uttarakhand",
    "uttarpradesh": "uttar pradesh",
    "andhrapradesh": "andhra pradesh",
    "madhyapradesh": "madhya pradesh",
    "j&k": "jammu and kashmir",
    "chattisgarh": "chhattisgarh",
    "newdelhi": "delhi", "new delhi": "delhi",
    "navi mumbai": "maharashtra", "thane": "maharashtra", "pune": "maharashtra", "mumbai": "maharashtra",
    "nagpur": "maharashtra",
    "bengaluru": "karnataka", "bangalore": "karnataka", "mysore": "karnataka",
    "hyderabad": "telangana",
    "kolkata": "west bengal",
    "thiruvananthapuram": "kerala", "kochi": "kerala", "ernakulam": "kerala", "kozhikode": "kerala",
    "malappuram": "kerala", "kollam": "kerala",
}

# Postal zones: first pincode digit -> states served (digits 9 and 0 have none).
PINCODE_ZONES = {
    "1": ["delhi", "haryana", "punjab", "himachal pradesh", "jammu and kashmir", "ladakh", "chandigarh"],
    "2": ["uttar pradesh", "uttarakhand"],
    "3": ["rajasthan", "gujarat", "dadra and nagar haveli", "daman and diu"],
    "4": ["maharashtra", "madhya pradesh", "chhattisgarh", "goa"],
    "5": ["andhra pradesh", "karnataka", "telangana"],
    "6": ["tamil nadu", "kerala", "puducherry", "lakshadweep"],
    "7": ["west bengal", "odisha", "assam", "arunachal pradesh", "manipur", "meghalaya", "mizoram", "nagaland",
          "sikkim", "tripura", "andaman and nicobar islands"],
    "8": ["bihar", "jharkhand"],
}

SIX_DIGITS = r"\A[0-9]{6}\z"


def _literal_map(d: dict) -> F.Column:
    kv = []
    for k, v in d.items():
        kv.append(F.lit(k))
        kv.append(F.array(*[F.lit(x) for x in v]) if isinstance(v, list) else F.lit(v))
    return F.create_map(*kv)


def dedupe_best(clean: DataFrame) -> DataFrame:
    """One row per unique_id: the row with the most distinct sources.

    Ties are broken by a hash of the whole row so reruns keep the same row.
    ``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so even an id repeated across a third of the data reaches the
    final sort as at most one row per input partition.
    """
    tiebreak = F.xxhash64(*[F.col(c) for c in clean.columns])
    w = Window.partitionBy("unique_id").orderBy(F.desc("distinct_source_count"), F.desc("_tb"))
    return (clean.withColumn("_tb", tiebreak)
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn", "_tb"))


def gold_dedupe(clean: DataFrame) -> DataFrame:
    return dedupe_best(clean).select("unique_id", "distinct_source_count", "name", "source_types", "description")


def with_text_flags(df: DataFrame) -> DataFrame:
    blob = evidence_blob("description", "capability", "procedure", "equipment")
    return df.withColumn("_blob", blob).select("*", *evidence_flags("_blob", "source_types")).drop("_blob")


def with_geo(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds pin_clean, pin_state, pin_district, alias_state, state, district, pincode,
    pincode_confidence and needs_geo_review.

    The directory lookup is a left equi-join on the integer pincode (a small
    dimension: AQE broadcasts it when its measured size allows); the alias and
    zone dimensions are literal maps, so they need no join at all.
    """
    zip_ = F.col("address_zipOrPostcode")
    pin_clean = F.trim(F.regexp_replace(zip_, " ", ""))
    lk = lookup.select(F.col("pincode").alias("_pin_key"), F.col("district").alias("pin_district"),
                       F.col("statename").alias("pin_state"))
    staged = df.withColumn("pin_clean", pin_clean).withColumn("_pin_key", F.col("pin_clean").try_cast("bigint"))
    joined = staged.join(lk, on="_pin_key", how="left").drop("_pin_key")
    claimed = lower_trim("address_stateOrRegion")
    alias_state = F.try_element_at(_literal_map(STATE_ALIASES), claimed)
    joined = joined.withColumn("alias_state", alias_state)
    state = lower_trim(F.coalesce("pin_state", "alias_state", "address_stateOrRegion"))
    district = lower_trim(F.coalesce("pin_district", "address_city"))
    six = F.coalesce(F.col("pin_clean").rlike(SIX_DIGITS), F.lit(False))
    zone_states = F.try_element_at(_literal_map(PINCODE_ZONES), F.substring("pin_clean", 1, 1))
    conf = (
        F.when(zip_.isNull() | (F.trim(zip_) == ""), F.lit(0.0))
        .when(~six, F.lit(0.1))
        .when(F.col("pin_state").isNull(), F.lit(0.3))
        .when(lower_trim("pin_state") != F.coalesce(F.col("alias_state"), claimed), F.lit(0.5))
        .when(zone_states.isNotNull() & ~F.coalesce(F.array_contains(zone_states, F.col("state")), F.lit(False)),
              F.lit(0.6))
        .otherwise(F.lit(1.0))
    )
    return (joined.withColumn("state", state).withColumn("district", district)
            .withColumn("pincode", F.when(six, F.col("pin_clean")))
            .withColumn("pincode_confidence", conf.cast("double"))
            .withColumn("needs_geo_review", F.col("pincode_confidence") < 0.8))


GEO_HELPERS = ["pin_clean", "pin_state", "pin_district", "alias_state"]


def facilities_gold(clean: DataFrame, lookup: DataFrame, embedding_text: DataFrame) -> DataFrame:
    """Wide gold table, built in one lineage: dedupe, trust, flags, geography,
    optional embedding text; the raw pincode column is dropped."""
    best = dedupe_best(clean)
    scored = base_trust(best)
    flagged = with_text_flags(scored)
    geo = with_geo(flagged, lookup).drop(*GEO_HELPERS)
    emb = embedding_text.groupBy("unique_id").agg(F.min("search_text").alias("search_text"))
    return geo.join(emb, on="unique_id", how="left").drop("address_zipOrPostcode")


GOLD_PROJECTION = ["unique_id", "distinct_source_count", "base_trust_signal", "trust_rank", "missing_data_count",
                   "pincode", "state", "district", "pincode_confidence", "needs_geo_review", "search_text"]


def state_alias_resolution(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    return with_geo(clean, lookup).select("unique_id", "pin_clean", "pin_state", "pin_district", "alias_state",
                                          "state", "district")


def pincode_confidence(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    return with_geo(clean, lookup).select("unique_id", "pincode", "pincode_confidence", "needs_geo_review")


def facility_geo_audit(clean: DataFrame, lookup: DataFrame, gold: DataFrame) -> DataFrame:
    """Raw pincode, directory lookup, claimed address and resolved gold values side by side."""
    pin_clean = F.trim(F.regexp_replace("address_zipOrPostcode", " ", ""))
    lk = lookup.select(F.col("pincode").alias("_pin_key"), F.col("statename").alias("pin_state_directory"),
                       F.col("district").alias("pin_district_directory"))
    g = gold.select("unique_id", F.col("pincode").alias("resolved_pincode"), F.col("state").alias("resolved_state"),
                    F.col("district").alias("resolved_district"), "pincode_confidence", "needs_geo_review")
    base = clean.select(
        "unique_id", "name", F.col("address_zipOrPostcode").alias("raw_pincode_original"),
        pin_clean.alias("pin_clean"),
        F.col("address_city").alias("claimed_city"), F.col("address_stateOrRegion").alias("claimed_state"),
    ).withColumn("pincode_valid_format", F.col("pin_clean").rlike(SIX_DIGITS)) \
     .withColumn("_pin_key", F.col("pin_clean").try_cast("bigint"))
    out = base.join(lk, "_pin_key", "left").join(g, "unique_id", "left")
    return out.select("unique_id", "name", "raw_pincode_original", "pin_clean", "pincode_valid_format",
                      "pin_state_directory", "pin_district_directory", "claimed_city", "claimed_state",
                      "resolved_pincode", "resolved_state", "resolved_district", "pincode_confidence",
                      "needs_geo_review")


VS_SOURCE_COLUMNS = [
    "unique_id", "name", "facilityTypeId", "address_city", "address_stateOrRegion", "pincode", "state", "district",
    "pincode_confidence", "needs_geo_review", "latitude", "longitude", "specialties", "capability", "description",
    "source_types", "base_trust_signal", "trust_rank", "missing_data_count", "distinct_source_count",
    "mentions_pmjay", "mentions_nabh", "is_24x7", "has_ambulance", "mentions_icu", "search_text",
]
VS_SOURCE_EXTRA = ["source_urls", "capacity", "numberDoctors", "yearEstablished", "has_doctors", "has_capacity",
                   "has_year_established", "has_coordinates", "has_telemedicine", "is_government_mentioned",
                   "is_nonprofit_mentioned", "offers_charity_care"]


def facilities_vs_source(gold: DataFrame, full: bool = False) -> DataFrame:
    """Narrow projection published as the source of a semantic index (38 columns when ``full``)."""
    return gold.select(*(VS_SOURCE_COLUMNS + (VS_SOURCE_EXTRA if full else [])))


CAPABILITY_INDEX_COLUMNS = ["unique_id", "name", "facilityTypeId", "address_city", "address_stateOrRegion",
                            "address_zipOrPostcode", "latitude", "longitude", "source_count", "has_coordinates"]


def capability_index(clean: DataFrame) -> DataFrame:
    """One row per (listing row, specialty element); duplicates kept."""
    return clean.select(*CAPABILITY_INDEX_COLUMNS,
                        F.explode(json_string_array("specialties")).alias("_s")) \
        .withColumn("specialty", lower_trim("_s")).drop("_s")


def specialty_facets(cap_index: DataFrame) -> DataFrame:
    return (cap_index.filter(F.col("specialty").isNotNull() & (F.col("specialty") != ""))
            .groupBy("specialty").agg(F.countDistinct("unique_id").alias("n_facilities")))


def _values_sql(pairs) -> str:
    return ", ".join(f"('{k}', '{v}')" for k, v in pairs)


# DuckDB statement of the per-row state/district resolution (alias and zone tables inlined).
STATE_ALIAS_RESOLUTION_SQL = f"""
WITH c AS (SELECT unique_id, address_zipOrPostcode, address_stateOrRegion, address_city FROM facilities
           WHERE trim(name) <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
             AND latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98),
lk AS (SELECT pincode, min(district) AS district, min(statename) AS statename FROM pincode_directory
       WHERE statename IS NOT NULL AND lower(trim(statename)) <> 'na' GROUP BY pincode),
alias(k, v) AS (VALUES {_values_sql(STATE_ALIASES.items())}),
r AS (
  SELECT c.*, trim(replace(address_zipOrPostcode, ' ', '')) AS pin_clean
  FROM c)
SELECT r.unique_id, r.pin_clean, lk.statename AS pin_state, lk.district AS pin_district, alias.v AS alias_state,
       lower(trim(coalesce(lk.statename, alias.v, r.address_stateOrRegion))) AS state,
       lower(trim(coalesce(lk.district, r.address_city))) AS district,
       r.address_zipOrPostcode, r.address_stateOrRegion
FROM r
LEFT JOIN lk ON lk.pincode = TRY_CAST(r.pin_clean AS BIGINT)
LEFT JOIN alias ON alias.k = lower(trim(r.address_stateOrRegion))
"""

PINCODE_CONFIDENCE_SQL = f"""
WITH s AS ({STATE_ALIAS_RESOLUTION_SQL}),
zone(d, st) AS (VALUES {", ".join(f"('{d}', '{st}')" for d, sts in PINCODE_ZONES.items() for st in sts)}),
z AS (SELECT s.*, regexp_full_match(coalesce(pin_clean, ''), '[0-9]{{6}}') AS six,
             EXISTS (SELECT 1 FROM zone WHERE zone.d = substr(s.pin_clean, 1, 1)) AS has_zone,
             EXISTS (SELECT 1 FROM zone WHERE zone.d = substr(s.pin_clean, 1, 1) AND zone.st = s.state) AS in_zone
      FROM s)
SELECT unique_id, CASE WHEN six THEN pin_clean END AS pincode,
       CASE WHEN address_zipOrPostcode IS NULL OR trim(address_zipOrPostcode) = '' THEN 0.0
            WHEN NOT six THEN 0.1
            WHEN pin_state IS NULL THEN 0.3
            WHEN lower(trim(pin_state)) <> coalesce(alias_state, lower(trim(address_stateOrRegion))) THEN 0.5
            WHEN has_zone AND NOT in_zone THEN 0.6
            ELSE 1.0 END::DOUBLE AS pincode_confidence
FROM z
"""
