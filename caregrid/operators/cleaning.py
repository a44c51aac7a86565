"""Silver listings: quality gate, sentinel scrub, NUL strip, JSON counts, presence flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import LAT_MAX, LAT_MIN, LON_MAX, LON_MIN, in_bbox
from ..functions.text import json_count, json_distinct_count, lower_trim, null_if_in, strip_nul

# Per-column sentinel tokens that mean "no value" (exact, case-sensitive, untrimmed).
SENTINELS = {
    "phone_numbers": ["", "null", "N/A"],
    "officialPhone": ["", "null", "N/A"],
    "email": ["", "null"],
    "yearEstablished": ["", "null", "Unknown", "unknown"],
    "numberDoctors": ["", "null", "0", "unknown"],
    "capacity": ["", "null", "0", "unknown"],
}
# JSON-list columns whose literal 'null' / '[]' text (any case, padded) means "no value".
JSON_EMPTY_SCRUBBED = ["capability", "procedure", "equipment", "source_types"]
NUL_STRIPPED = ["name", "description", "capability", "procedure", "equipment"]

COUNT_COLUMNS = ["source_count", "distinct_source_count", "specialty_count", "capability_count",
                 "procedure_count", "equipment_count"]
PRESENCE_FLAGS = ["has_coordinates", "has_description", "has_doctors", "has_capacity", "has_year_established"]

CLEAN_PROJECTION = [
    "unique_id", "name", "description", "latitude", "longitude", "phone_numbers", "officialPhone", "email",
    "yearEstablished", "numberDoctors", "capacity", "specialties", "capability", "procedure", "equipment",
    "source_types", *COUNT_COLUMNS, *PRESENCE_FLAGS,
]


def gate_passes(df: DataFrame):
    """Row-quality gate: non-blank name, both coordinates present and inside the bounding box."""
    return (F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & in_bbox("latitude", "longitude")
            & (F.trim(F.col("name")) != ""))


def clean_facilities(raw: DataFrame) -> DataFrame:
    """All raw columns (scrubbed) plus counts and presence flags, for rows passing the gate.

    One projection does every scrub, replacing per-column table rewrites; the
    gate is a plain filter so the numeric bounds reach the Parquet scan.
    """
    # A plain conjunction (NULL counts as failing) so the bounds reach the Parquet scan.
    gated = raw.filter(gate_passes(raw))
    counts = [
        json_count("source_types").alias("source_count"),
        json_distinct_count("source_types").alias("distinct_source_count"),
        json_count("specialties").alias("specialty_count"),
        json_count("capability").alias("capability_count"),
        json_count("procedure").alias("procedure_count"),
        json_count("equipment").alias("equipment_count"),
    ]
    scrubbed = {}
    for c in raw.columns:
        e = F.col(c)
        if c in SENTINELS:
            e = null_if_in(e, SENTINELS[c])
        if c in JSON_EMPTY_SCRUBBED:
            e = F.when(~lower_trim(e).isin("null", "[]"), e)
        if c in NUL_STRIPPED:
            e = strip_nul(e)
        scrubbed[c] = e.alias(c)
    out = gated.select(
        *[scrubbed[c] for c in raw.columns],
        *counts,
        F.lit(True).alias("has_coordinates"),
        (F.length("description") > 5).alias("has_description"),
    )
    return (out.withColumn("has_doctors", F.col("numberDoctors").isNotNull())
            .withColumn("has_capacity", F.col("capacity").isNotNull())
            .withColumn("has_year_established", F.col("yearEstablished").isNotNull()))


def quality_gate_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row the gate drops, with all reasons in rule order."""
    name_blank = F.col("name").isNull() | (F.trim("name") == "")
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    outside = ~missing & ~(F.col("latitude").between(LAT_MIN, LAT_MAX) & F.col("longitude").between(LON_MIN, LON_MAX))
    reasons = F.filter(F.array(
        F.when(name_blank, F.lit("blank_name")),
        F.when(missing, F.lit("missing_coordinates")),
        F.when(outside, F.lit("outside_bbox")),
    ), lambda r: r.isNotNull())
    return (raw.select("unique_id", "name", "latitude", "longitude", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def _json_count_sql(c: str) -> str:
    return (f"CAST(CASE WHEN length({c}) > 5 AND json_valid({c}) AND json_type({c}) = 'ARRAY' "
            f"THEN json_array_length({c}) ELSE 0 END AS INTEGER)")


# DuckDB statement of the silver listing projection, over a view named facilities.
FACILITIES_CLEAN_SQL = f"""
SELECT unique_id, replace(name, chr(0), '') AS name, replace(description, chr(0), '') AS description,
       latitude, longitude,
       CASE WHEN phone_numbers IN ('', 'null', 'N/A') THEN NULL ELSE phone_numbers END AS phone_numbers,
       CASE WHEN officialPhone IN ('', 'null', 'N/A') THEN NULL ELSE officialPhone END AS officialPhone,
       CASE WHEN email IN ('', 'null') THEN NULL ELSE email END AS email,
       CASE WHEN yearEstablished IN ('', 'null', 'Unknown', 'unknown') THEN NULL ELSE yearEstablished END
         AS yearEstablished,
       CASE WHEN numberDoctors IN ('', 'null', '0', 'unknown') THEN NULL ELSE numberDoctors END AS numberDoctors,
       CASE WHEN capacity IN ('', 'null', '0', 'unknown') THEN NULL ELSE capacity END AS capacity,
       specialties,
       CASE WHEN lower(trim(capability)) IN ('null', '[]') THEN NULL ELSE replace(capability, chr(0), '') END
         AS capability,
       CASE WHEN lower(trim(procedure)) IN ('null', '[]') THEN NULL ELSE replace(procedure, chr(0), '') END
         AS procedure,
       CASE WHEN lower(trim(equipment)) IN ('null', '[]') THEN NULL ELSE replace(equipment, chr(0), '') END
         AS equipment,
       CASE WHEN lower(trim(source_types)) IN ('null', '[]') THEN NULL ELSE source_types END AS source_types,
       {_json_count_sql('source_types')} AS source_count,
       CAST(CASE WHEN length(source_types) > 5 AND json_valid(source_types) AND json_type(source_types) = 'ARRAY'
            THEN length(list_distinct(from_json(source_types, '["VARCHAR"]'))) ELSE 0 END AS INTEGER)
         AS distinct_source_count,
       {_json_count_sql('specialties')} AS specialty_count,
       {_json_count_sql('capability')} AS capability_count,
       {_json_count_sql('procedure')} AS procedure_count,
       {_json_count_sql('equipment')} AS equipment_count,
       TRUE AS has_coordinates,
       length(description) > 5 AS has_description,
       NOT (numberDoctors IS NULL OR numberDoctors IN ('', 'null', '0', 'unknown')) AS has_doctors,
       NOT (capacity IS NULL OR capacity IN ('', 'null', '0', 'unknown')) AS has_capacity,
       NOT (yearEstablished IS NULL OR yearEstablished IN ('', 'null', 'Unknown', 'unknown')) AS has_year_established,
       facilityTypeId, address_city, address_stateOrRegion, recency_of_page_update
FROM facilities
WHERE trim(name) <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98
"""

# DuckDB statement of the quarantine report.
QUALITY_GATE_REJECTS_SQL = """
SELECT * FROM (
  SELECT unique_id, name, latitude, longitude,
         list_filter([
           CASE WHEN name IS NULL OR trim(name) = '' THEN 'blank_name' END,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates' END,
           CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                 AND NOT (latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98) THEN 'outside_bbox' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM facilities) t
WHERE len(reasons) > 0
"""
