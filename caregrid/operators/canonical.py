"""Canonical facility records served to users, decoded lists, evidence cards and attribute flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flags import ATTRIBUTE_NEEDLES, attribute_flags, flag_label, languages
from ..functions.text import non_empty, or_default, tolerant_list

LIST_SOURCES = [("specialties", "specialties"), ("capability", "services"), ("procedure", "procedures"),
                ("equipment", "equipment")]
DECODED_LISTS = [name for _, name in LIST_SOURCES]


def with_decoded_lists(df: DataFrame) -> DataFrame:
    """Adds specialties_list, services, procedures, equipment_list as ARRAY<STRING>."""
    out = df
    for src, name in LIST_SOURCES:
        out = out.withColumn(f"_{name}", tolerant_list(src))
    return out


def facility_lists_decoded(clean: DataFrame) -> DataFrame:
    return with_decoded_lists(clean).select("unique_id", *[F.col(f"_{n}").alias(n) for n in DECODED_LISTS])


def _address(parts: list[F.Column]) -> F.Column:
    joined = F.concat_ws(", ", *[F.when(non_empty(p), p) for p in parts])
    return F.when(joined != "", joined)


def with_canonical(gold: DataFrame) -> DataFrame:
    """Adds the canonical record columns (prefixed ``c_``) and decoded lists to gold rows."""
    state = F.when(non_empty("state"), F.col("state")).otherwise(F.col("address_stateOrRegion"))
    typ = F.when(non_empty("facilityTypeId"), F.col("facilityTypeId")).otherwise(F.col("organization_type"))
    return (with_decoded_lists(gold)
            .withColumn("c_name", F.coalesce(F.col("name"), F.lit("Unknown")))
            .withColumn("c_type", typ)
            .withColumn("c_state", state)
            .withColumn("c_address", _address([F.col("address_line1"), F.col("address_city"), state, F.col("pincode")])))


def facility_canonical(gold: DataFrame) -> DataFrame:
    c = with_canonical(gold)
    return c.select(
        F.col("unique_id").alias("id"), F.col("c_name").alias("name"), F.col("c_type").alias("type"),
        F.col("address_city").alias("city"), F.col("c_state").alias("state"), "pincode",
        F.lit("IN").alias("country"), F.col("c_address").alias("address"),
        F.col("_specialties").alias("specialties"), F.col("_services").alias("services"),
        F.col("_procedures").alias("procedures"), F.col("_equipment").alias("equipment"),
        "latitude", "longitude")


CARD_TYPE = "array<struct<label:string,value:string,confidence:double,source:string>>"


def evidence_cards_column() -> F.Column:
    """Up to six typed cards from canonical columns (lists, address, description)."""
    source = or_default("source", "directory")
    cards = []
    for label, col in [("Specialties", "_specialties"), ("Services", "_services"),
                       ("Procedures", "_procedures"), ("Equipment", "_equipment")]:
        cards.append((label, F.array_join(F.col(col), ", ")))
    cards.append(("Address", F.col("c_address")))
    cards.append(("Description", F.substring("description", 1, 400)))
    structs = [F.when(non_empty(v), F.struct(F.lit(lbl).alias("label"), v.alias("value"),
                                             F.lit(None).cast("double").alias("confidence"),
                                             source.alias("source")))
               for lbl, v in cards]
    return F.filter(F.array(*structs), lambda x: x.isNotNull()).cast(CARD_TYPE)


def evidence_cards(gold: DataFrame) -> DataFrame:
    return with_canonical(gold).select("unique_id", evidence_cards_column().alias("cards"))


def attribute_blob() -> F.Column:
    parts = F.concat(F.array(F.col("description"), F.col("name")), F.col("_specialties"), F.col("_services"),
                     F.col("_procedures"), F.col("_equipment"))
    return F.lower(F.array_join(parts, " "))


def facility_attribute_flags(gold: DataFrame) -> DataFrame:
    d = with_decoded_lists(gold).withColumn("_blob", attribute_blob())
    return d.select("unique_id", *attribute_flags("_blob"), languages("_blob").alias("languages"))


def attribute_labels(flags: DataFrame) -> DataFrame:
    """One readable line of true attributes, then the spoken languages."""
    labels = F.filter(F.array(*[F.when(F.col(n), F.lit(flag_label(n))) for n, _ in ATTRIBUTE_NEEDLES]),
                      lambda x: x.isNotNull())
    langs = F.when(F.size("languages") > 0, F.concat(F.lit("Languages: "), F.array_join("languages", ", ")))
    parts = F.concat(labels, F.filter(F.array(langs), lambda x: x.isNotNull()))
    return flags.select("unique_id", parts.alias("labels"),
                        F.when(F.size(parts) > 0, F.array_join(parts, " · ")).otherwise(F.lit("")).alias("label_line"))


ATTRIBUTE_COLUMNS = [n for n, _ in ATTRIBUTE_NEEDLES]

# How a result line names each attribute.
LINE_LABELS = {
    "accepts_pmjay": "accepts PM-JAY", "accepts_cghs": "accepts CGHS", "accepts_esi": "accepts ESI",
    "nabh_accredited": "NABH-accredited", "jci_accredited": "JCI-accredited", "is_24x7": "24x7", "has_ambulance": "ambulance",
    "has_telemedicine": "telemedicine", "has_blood_bank": "blood bank", "has_icu": "ICU", "has_nicu": "NICU",
    "has_emergency": "emergency", "is_government": "government", "is_nonprofit": "non-profit", "offers_charity_care": "charity care",
}


def result_lines(results: DataFrame, gold: DataFrame, most: int = 10) -> DataFrame:
    """One readable line for each of a search's first ``most`` results.

    ``results`` has request_id, unique_id, trust_position, distance_km, trust_signal and summary.
    """
    shown = results.where(F.col("trust_position") <= most).select(
        "request_id", "unique_id", "trust_position", "distance_km", "trust_signal", "summary")
    listed = gold.join(shown.select("unique_id").distinct(), "unique_id", "left_semi")
    named = with_canonical(listed).select("unique_id", "c_name", "c_type")
    flags = [F.when(F.col(name), F.lit(label)) for name, label in LINE_LABELS.items()]
    spoken = F.when(F.size("languages") > 0, F.concat(F.lit("languages: "), F.array_join("languages", ", ")))
    labels = facility_attribute_flags(listed).select("unique_id", F.array_join(F.array(*flags, spoken), ", ").alias("labels"))
    distance = F.concat(F.regexp_replace(F.format_number("distance_km", 1), ",", ""), F.lit("km"))
    line = F.concat(
        "trust_position", F.lit(". "), "c_name", F.lit(" ("), or_default("c_type", "?"), F.lit(") - "), F.coalesce(distance, F.lit("?")),
        F.lit(" away - Trust: "), "trust_signal", F.when(F.col("labels") == "", "").otherwise(F.concat(F.lit(" ["), "labels", F.lit("]"))),
        F.lit(" - Evidence: "), "summary")
    return shown.join(named, "unique_id").join(labels, "unique_id").select("request_id", "unique_id", "trust_position", line.alias("line"))
