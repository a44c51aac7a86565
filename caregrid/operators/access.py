"""Where care is out of reach: searches without a trusted listing nearby, specialties that districts lack, far places,
and where mobile clinics would help most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import json_string_array, lower_trim, norm_ws
from .spatial import RINGS_KM, nearest_point, radius_join
from .textindex import document_text, probes_and_postings
from .trust import TRUSTED_SIGNALS, base_trust

#: How far a search reaches that names no radius.
DEFAULT_REACH_KM = 100.0
SEARCHED_TEXT = ["name", "description", "specialties", "capability", "procedure", "equipment"]


def placed_needs(req: DataFrame, parsed: DataFrame, matches: DataFrame) -> DataFrame:
    """request_id, user_email, need, place_id, o_lat, o_lng and reach of searches that name a need and a known place."""
    reach = F.when(F.col("radius_km") > 0, F.col("radius_km")).otherwise(DEFAULT_REACH_KM)
    places = matches.where("place_id is not null").select("request_id", "place_id", F.col("lat").alias("o_lat"), F.col("lon").alias("o_lng"))
    return (req.select("request_id", "user_email", reach.alias("reach"))
            .join(parsed.select("request_id", norm_ws("capability_text").alias("need")), "request_id").where("need <> ''")
            .join(places, "request_id"))


def with_missed(needs: DataFrame, clean: DataFrame, store) -> DataFrame:
    """Add ``missed`` to searches: no trusted listing that names the need lies within reach of the place.

    Searches that share a place and a need share one look for the nearest such listing; its distance answers each of them.
    """
    needs = store(needs)
    trusted = base_trust(clean).where(F.col("base_trust_signal").isin(*TRUSTED_SIGNALS))
    text = document_text(*(F.lower(c) for c in SEARCHED_TEXT))
    rows = trusted.select(text.alias("text"), "latitude", "longitude", F.md5(F.concat_ws("|", "latitude", "longitude", text)).alias("row"))
    rows = store(rows.dropDuplicates(["row"]))
    asks = needs.groupBy("place_id", "need", "o_lat", "o_lng").agg(F.max("reach").alias("radius_km")).withColumn(
        "request_id", F.concat_ws("|", "place_id", "need"))
    probes, postings = probes_and_postings(asks.select("need").distinct(), "need", rows, "text", store)
    asks = store(asks.join(probes, "need"))

    def names_the_need(pairs: DataFrame) -> DataFrame:
        return (pairs.join(asks.select("request_id", "need"), "request_id").join(rows.select("row", "text"), "row")
                .where(F.instr("text", F.col("need")) > 0).select("request_id", "row", "distance_km"))

    nearest = nearest_point(asks, postings, store, "row", ["gram"], names_the_need)
    nearest = nearest.join(asks, "request_id").select("place_id", "need", "distance_km")
    missed = F.col("distance_km").isNull() | (F.col("distance_km") > F.col("reach"))
    return needs.join(nearest, ["place_id", "need"], "left").select(*needs.columns, missed.alias("missed"))


def unmet_demand(searches: DataFrame) -> DataFrame:
    """Per place and need: searches, their users, and those that :func:`with_missed` marks."""
    return searches.groupBy("place_id", "need").agg(
        F.count("*").alias("n_requests"), F.countDistinct("user_email").alias("n_users"), F.count_if("missed").alias("n_unmet"))


def outreach_plan(searches: DataFrame, places: DataFrame, store) -> DataFrame:
    """The places where a mobile clinic reaches the most missed searches, in the order in which to serve them.

    ``searches`` come from :func:`with_missed`, ``places`` have place_id, lat and lon.  Each stop is the place that
    reaches the most searches that no earlier stop reaches (ties: the smallest place_id), until all are reached.

    A place that beats every other place it shares an open search with keeps its number until its turn comes, so
    each round takes all such places at once, and their numbers alone give the order.  Searches count per place
    and reach, so the rounds' tables grow with the list of places and not with the searches.
    """
    asks = store(searches.where("missed").groupBy("place_id", "o_lat", "o_lng", "reach").agg(F.count("*").alias("searches"))
                 .withColumn("request_id", F.concat_ws("|", "place_id", "reach")))
    sites = places.select(F.col("place_id").alias("site"), "lat", "lon")
    near = radius_join(asks.withColumn("radius_km", F.col("reach")), sites, "site", "lat", "lon").select("request_id", "site")
    own = asks.select("request_id", F.col("place_id").alias("site"))
    waiting = store(near.union(own).distinct().join(asks.select("request_id", "searches"), "request_id"))
    stops = None
    while not waiting.isEmpty():
        gains = waiting.groupBy("site").agg(F.sum("searches").alias("new_requests"))
        offers = store(waiting.join(gains, "site"))
        first = offers.groupBy("request_id").agg(F.max(F.struct("new_requests", (-F.col("site")).alias("minus_site"))).alias("first"))
        chosen = store(offers.join(first, "request_id").groupBy("site", "new_requests")
                       .agg(F.bool_and(F.col("first.minus_site") == -F.col("site")).alias("wins")).where("wins").drop("wins"))
        stops = chosen if stops is None else stops.unionByName(chosen)
        reached = waiting.join(chosen, "site").select("request_id").distinct()
        waiting = store(waiting.join(reached, "request_id", "left_anti"))
    if stops is None:
        stops = waiting.select("site", F.col("searches").alias("new_requests"))
    # One row a place at most.
    order = Window.orderBy(F.desc("new_requests"), "site")
    return stops.select(F.row_number().over(order).alias("position"), F.col("site").alias("place_id"), "new_requests",
                        F.sum("new_requests").over(order).alias("reached_requests"))


def capability_gaps(districts: DataFrame, located: DataFrame, gazetteer: DataFrame, store) -> DataFrame:
    """Per survey district and specialty: listings, trusted ones, and the nearest trusted one from the district's centre.

    ``located`` are cleaned listings with their resolved ``district`` and ``state``.
    """
    offers = store(
        base_trust(located).select("unique_id", "latitude", "longitude", "district", "state",
                                   F.col("base_trust_signal").isin(*TRUSTED_SIGNALS).alias("trusted"),
                                   F.explode(json_string_array("specialties")).alias("specialty"))
        .withColumn("specialty", lower_trim("specialty")).where("specialty <> ''").distinct())
    supply = (offers.groupBy(F.col("district").alias("district_name"), F.col("state").alias("state_ut"), "specialty", "unique_id")
              .agg(F.max("trusted").alias("trusted")).groupBy("district_name", "state_ut", "specialty")
              .agg(F.count("*").alias("listings"), F.count_if("trusted").alias("trusted_listings")))
    centres = (gazetteer.where("kind = 'district'")
               .groupBy(lower_trim("place_name").alias("district_name"), lower_trim("state").alias("state_ut"))
               .agg(F.min(F.struct("place_id", F.col("lat").alias("o_lat"), F.col("lon").alias("o_lng"))).alias("centre")))
    # The result has a row for every pair of these two short lists.
    pairs = districts.select("district_name", "state_ut").distinct().crossJoin(offers.select("specialty").distinct())
    pairs = store(pairs.join(centres, ["district_name", "state_ut"], "left").select(
        F.concat_ws("|", "district_name", "state_ut", "specialty").alias("request_id"), *pairs.columns, "centre.o_lat", "centre.o_lng"))
    # Listings at one point are told apart by their id alone, so the smallest stands for all.
    points = offers.where("trusted").groupBy("specialty", "latitude", "longitude").agg(F.min("unique_id").alias("unique_id"))
    origins = pairs.where("o_lat is not null and o_lng is not null").withColumn("radius_km", F.lit(RINGS_KM[-1]))
    nearest = nearest_point(origins, store(points), store, block=["specialty"])
    return (pairs.join(supply, ["district_name", "state_ut", "specialty"], "left").join(nearest, "request_id", "left")
            .select("district_name", "state_ut", "specialty", F.coalesce("listings", F.lit(0)).alias("listings"),
                    F.coalesce("trusted_listings", F.lit(0)).alias("trusted_listings"),
                    (F.coalesce("trusted_listings", F.lit(0)) == 0).alias("is_gap"),
                    F.col("unique_id").alias("nearest_id"), F.col("distance_km").alias("nearest_km")))


def district_coverage(places: DataFrame, clean: DataFrame, store) -> DataFrame:
    """Per postal district: how far its places lie from the nearest trusted listing, and which lies farthest.

    ``places`` has pincode, district, statename, latitude and longitude.
    """
    places = store(places.where(F.col("statename").isNotNull() & (lower_trim("statename") != "na")).select(
        "pincode", lower_trim("district").alias("district"), lower_trim("statename").alias("state"), F.col("latitude").alias("o_lat"),
        F.col("longitude").alias("o_lng"), F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                                                  F.concat_ws("|", "latitude", "longitude")).alias("request_id")))
    trusted = base_trust(clean).where(F.col("base_trust_signal").isin(*TRUSTED_SIGNALS))
    points = trusted.groupBy("latitude", "longitude").agg(F.min("unique_id").alias("unique_id"))
    origins = places.where("request_id is not null").select("request_id", "o_lat", "o_lng", F.lit(RINGS_KM[-1]).alias("radius_km"))
    nearest = nearest_point(store(origins.dropDuplicates(["request_id"])), store(points), store)
    far = F.max(F.when(F.col("distance_km").isNotNull(), F.struct("distance_km", (-F.col("pincode")).alias("minus_pincode"))))
    return (places.join(nearest, "request_id", "left").groupBy("district", "state")
            .agg(F.count("*").alias("places"), F.count("request_id").alias("located_places"), F.avg("distance_km").alias("mean_km"), far.alias("far"))
            .select("district", "state", "places", "located_places", "mean_km", F.col("far.distance_km").alias("farthest_km"),
                    (-F.col("far.minus_pincode")).alias("farthest_pincode")))
