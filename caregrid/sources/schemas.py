"""Declared schemas of the raw input tables.

Raw tables are always read with these schemas instead of inferring them, so a
drifting file fails loudly at read time rather than silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw facility columns that arrive as text, in file order.
FACILITY_TEXT_HEAD = [
    "unique_id", "name", "organization_type", "facilityTypeId", "operatorTypeId", "affiliationTypeIds",
    "content_table_id", "address_line1", "address_line2", "address_line3", "address_city",
    "address_stateOrRegion", "address_zipOrPostcode", "address_country", "address_countryCode", "countries", "area",
]
FACILITY_TEXT_TAIL = [
    "coordinates", "cluster_id", "phone_numbers", "officialPhone", "email", "websites", "officialWebsite",
    "facebookLink", "yearEstablished", "acceptsVolunteers", "description", "specialties", "capability",
    "procedure", "equipment", "source_types", "source_ids", "source_urls", "source_content_id", "source",
    "numberDoctors", "capacity", "recency_of_page_update", "distinct_social_media_presence_count",
    "affiliated_staff_presence", "custom_logo_presence", "number_of_facts_about_the_organization",
    "post_metrics_most_recent_social_media_post_date", "post_metrics_post_count",
    "engagement_metrics_n_followers", "engagement_metrics_n_likes", "engagement_metrics_n_engagements",
]

FACILITIES = _struct(*[(c, S) for c in FACILITY_TEXT_HEAD], ("latitude", D), ("longitude", D),
                     *[(c, S) for c in FACILITY_TEXT_TAIL])

# Raw listing rows that landed after the listings were last published.
FACILITY_RECRAWLS = T.StructType([*_struct(("change_id", L), ("op", S), ("landed_at", TS)), *FACILITIES])

PINCODE_DIRECTORY = _struct(("pincode", L), ("officename", S), ("officetype", S), ("delivery", S),
                            ("district", S), ("statename", S), ("latitude", S), ("longitude", S),
                            ("regionname", S), ("divisionname", S), ("circlename", S))

INDICATOR_COLUMNS = [
    "households_surveyed", "institutional_birth_pct", "public_facility_birth_pct", "health_insurance_pct",
    "electricity_pct", "improved_water_pct", "improved_sanitation_pct", "clean_cooking_fuel_pct",
    "anaemic_women_pct", "anaemic_nonpregnant_women_pct", "child_diarrhoea_pct",
    "child_respiratory_infection_pct", "cervical_screening_pct", "breast_exam_pct",
    "high_blood_sugar_women_pct", "high_blood_sugar_men_pct", "high_blood_pressure_women_pct",
    "high_blood_pressure_men_pct",
]
DISTRICT_INDICATORS = _struct(("district_name", S), ("state_ut", S), *[(c, D) for c in INDICATOR_COLUMNS])

PLACE_GAZETTEER = _struct(("place_id", L), ("place_name", S), ("state", S), ("lat", D), ("lon", D), ("kind", S))

LOCATION = _struct(("lat", D), ("lng", D), ("label", S))
SEARCH_REQUESTS = _struct(("request_id", L), ("user_email", S), ("requested_at", TS), ("query", S),
                          ("location", LOCATION), ("location_text", S), ("radius_km", D),
                          ("specialties", T.ArrayType(S)), ("min_confidence", D), ("result_limit", I))

SCORER_RESPONSES = _struct(("request_id", L), ("batch_no", I), ("facility_ids", T.ArrayType(S)),
                           ("response_text", S), ("received_at", TS))

SCORER_HISTORY = _struct(("reply_id", L), ("facility_ids", T.ArrayType(S)), ("response_text", S), ("received_at", TS))

GEOCODE_RESPONSES = _struct(("unique_id", S), ("request_lat", D), ("request_lon", D), ("fetched_at", TS),
                            ("http_status", I), ("body", S))

SHORTLIST_CHANGES = _struct(("change_id", L), ("op", S), ("shortlist_id", S), ("user_email", S), ("name", S),
                            ("query", S), ("facility_ids", T.ArrayType(S)), ("notes", S),
                            ("chosen_facility_id", S), ("decision_reason", S), ("changed_at", TS),
                            ("received_at", TS))

USER_OVERRIDES = _struct(("override_id", S), ("user_email", S), ("facility_id", S), ("field_name", S),
                         ("old_value", S), ("new_value", S), ("reason", S), ("status", S), ("created_at", TS))

FACILITY_SUBMISSIONS = _struct(("id", S), ("status", S), ("submission_type", S), ("submitted_by", S),
                               ("submitted_at", TS), ("payload", S), ("captured_lat", D), ("captured_lng", D),
                               ("captured_at", TS), ("photo_url", S), ("notes", S), ("review_notes", S),
                               ("reviewed_by", S), ("reviewed_at", TS), ("merged_facility_id", S))

# Optional side table: text prepared for a semantic index, one row per listing id.
EMBEDDING_TEXT = _struct(("unique_id", S), ("search_text", S))

RAW = {
    "facilities": FACILITIES,
    "facility_recrawls": FACILITY_RECRAWLS,
    "pincode_directory": PINCODE_DIRECTORY,
    "district_indicators": DISTRICT_INDICATORS,
    "place_gazetteer": PLACE_GAZETTEER,
    "search_requests": SEARCH_REQUESTS,
    "scorer_responses": SCORER_RESPONSES,
    "scorer_history": SCORER_HISTORY,
    "geocode_responses": GEOCODE_RESPONSES,
    "shortlist_changes": SHORTLIST_CHANGES,
    "user_overrides": USER_OVERRIDES,
    "facility_submissions": FACILITY_SUBMISSIONS,
}
