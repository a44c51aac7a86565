"""Batch referral search: a whole table of searches ranked against gold listings.

Searches are split by what drives their candidate set:

* non-empty query text - candidates come from the trigram index (one lookup
  per *distinct* query text, so a popular query costs one index probe), are
  verified with exact substring tests, then filtered by radius;
* empty text with an origin and a radius - the bucketed radius join;
* empty text without an origin - every listing ties on distance, so the
  answer is the global trust ranking (a bounded top-200 broadcast);
* empty text with an origin but no radius - every listing is a candidate and
  distance breaks trust ties; served by an exact k-nearest search over a
  counting pyramid of grid cells (see :func:`_nearest_trust_topk`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, distance_decay, great_circle_km
from .spatial import block_cells, block_radius_km, point_cell_counts, radius_join
from .textindex import document_text, postings, substring_candidates

MAX_K = 200
TEXT_WEIGHTS = [("name_l", 3.0), ("desc_l", 1.0), ("spec_l", 2.5), ("cap_l", 1.5), ("proc_l", 1.5), ("equip_l", 1.0)]
HALF_GLOBE_KM = math.pi * EARTH_RADIUS_KM + 1.0


def prepare_requests(search_requests: DataFrame) -> DataFrame:
    """One row per request_id with origin, radius and k normalised."""
    loc = F.col("location")
    has_origin = loc.getField("lat").isNotNull() & loc.getField("lng").isNotNull()
    return search_requests.dropDuplicates(["request_id"]).select(
        "request_id", "user_email", "requested_at",
        F.trim("query").alias("q"), F.lower(F.trim("query")).alias("ql"),
        F.when(has_origin, loc.getField("lat")).alias("o_lat"),
        F.when(has_origin, loc.getField("lng")).alias("o_lng"),
        loc.getField("label").alias("location_label"), "location_text",
        F.col("radius_km"),
        F.when(F.col("radius_km") > 0, F.col("radius_km")).alias("r"),
        F.least(F.lit(MAX_K), F.greatest(F.lit(1), F.coalesce("result_limit", F.lit(1)))).alias("k"),
        "specialties", "min_confidence",
    )


def listing_text(gold: DataFrame) -> DataFrame:
    """Lower-cased searchable fields of each gold listing (raw JSON text for lists)."""
    return gold.select(
        "unique_id", "latitude", "longitude", "trust_rank",
        F.lower("name").alias("name_l"), F.lower("description").alias("desc_l"),
        F.lower("specialties").alias("spec_l"), F.lower("capability").alias("cap_l"),
        F.lower("procedure").alias("proc_l"), F.lower("equipment").alias("equip_l"),
    )


#: The published table of :func:`listing_postings`.
TEXT_INDEX = "listing_trigrams"


def listing_postings(lst: DataFrame) -> DataFrame:
    """The text index over all searchable fields of ``listing_text`` rows."""
    return postings(lst.select("unique_id", document_text(*[c for c, _ in TEXT_WEIGHTS]).alias("_doc")), "unique_id", "_doc")


def substring_score(ql: str = "ql") -> F.Column:
    total = F.lit(0.0)
    for c, w in TEXT_WEIGHTS:
        total = total + F.when(F.coalesce(F.instr(F.col(c), F.col(ql)) > 0, F.lit(False)), F.lit(w)).otherwise(0.0)
    return total


def text_matches(req: DataFrame, lst: DataFrame, persist=None) -> DataFrame:
    """(ql, unique_id, text_score > 0) for every distinct non-empty query text, with the listing's place and trust rank.

    ``persist`` (e.g. a reliable checkpoint) is applied to the trigram postings,
    which the index probes read three times.
    """
    persist = persist or (lambda df: df)
    pats = req.filter(F.col("q") != "").select("ql").distinct()
    docs = lst.select("unique_id", document_text(*[c for c, _ in TEXT_WEIGHTS]).alias("_doc"))
    cands = substring_candidates(pats, "ql", persist(listing_postings(lst)), "unique_id", docs)
    return (with_candidates(cands, "ql", lst)
            .withColumn("text_score", substring_score())
            .filter(F.col("text_score") > 0)
            .select("ql", "unique_id", "text_score", "latitude", "longitude", "trust_rank"))


def with_candidates(cands: DataFrame, pattern: str, lst: DataFrame) -> DataFrame:
    """The rows of ``lst`` once per pattern that may occur in them; a listing's text is moved only once for all."""
    held = cands.groupBy("unique_id").agg(F.collect_set(pattern).alias("_held"))
    # Neither side fits the driver when there are many listings, which a broadcast would need.
    return lst.join(held.hint("merge"), on="unique_id").withColumn(pattern, F.explode("_held")).drop("_held")


def within_reach(asks: DataFrame, matches: DataFrame, carry: list[str], anywhere: DataFrame | None = None) -> DataFrame:
    """Pairs of a request and a match of its text that the request's radius allows, or whose distance is unknown.

    ``asks`` has request_id, ql, o_lat, o_lng and r; ``matches`` has ql, unique_id, latitude, longitude and the columns
    ``carry``.  A request with an origin and a radius only meets the matches around it.  The others meet all matches of
    their text, or those in ``anywhere``.  Columns: request_id, unique_id, distance_km, r and ``carry``.
    """
    bounded = F.col("o_lat").isNotNull() & F.col("r").isNotNull()
    near = radius_join(asks.filter(bounded & (F.col("r") >= 0)).withColumnRenamed("r", "radius_km"), matches, block=["ql"],
                       carry=["radius_km", *carry]).withColumnRenamed("radius_km", "r")
    unplaced = matches.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
    others = asks.filter(~bounded).join(matches if anywhere is None else anywhere, "ql").unionByName(
        asks.filter(bounded).join(unplaced, "ql"), allowMissingColumns=True)
    others = others.withColumn("distance_km", great_circle_km("o_lat", "o_lng", "latitude", "longitude"))
    columns = ["request_id", "unique_id", "distance_km", "r", *carry]
    return near.select(*columns).unionByName(others.select(*columns))


def best_anywhere(matches: DataFrame, score: F.Column) -> DataFrame:
    """The matches of each text that can be among the first ``MAX_K`` where ``score`` counts before the distance.

    Whole classes of equal score stay, down to the one that the last place falls in.
    """
    scored = matches.withColumn("_score", score)
    higher = Window.partitionBy("ql").orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    classes = (scored.groupBy("ql", "_score").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0))).filter(F.col("_above") < MAX_K))
    return scored.join(classes.select("ql", "_score"), ["ql", "_score"], "left_semi").select(*matches.columns)


def candidate_pairs(req: DataFrame, lst: DataFrame, persist=None, store=None) -> DataFrame:
    """Pairs that pass the text and radius filters, for requests with query text or
    with an origin and a radius (the others rank every listing; see
    :func:`_global_trust_topk` and :func:`_nearest_trust_topk`).  Pairs that cannot be among
    the first ``MAX_K`` of a request without an origin or a radius may be left out.

    ``store`` (e.g. a reliable checkpoint) is applied to the text matches, which are read several times.
    Columns: request_id, unique_id, text_score, distance_km, trust_rank, r.
    """
    matches = (store or (lambda df: df))(text_matches(req, lst, persist))
    asks = req.filter(F.col("q") != "").select("request_id", "ql", "o_lat", "o_lng", "r")
    fixed = F.col("text_score") + F.lit(0.3) * F.coalesce(F.col("trust_rank"), F.lit(0))
    with_text = within_reach(asks, matches, ["text_score", "trust_rank"], best_anywhere(matches, fixed))
    empty_geo = req.filter((F.col("q") == "") & F.col("o_lat").isNotNull() & F.col("r").isNotNull())
    near = (radius_join(empty_geo.select("request_id", "o_lat", "o_lng", F.col("r").alias("radius_km")), lst,
                        carry=["radius_km", "trust_rank"])
            .withColumnRenamed("radius_km", "r").withColumn("text_score", F.lit(0.0)))
    cols = ["request_id", "unique_id", "text_score", "distance_km", "trust_rank", "r"]
    return with_text.select(*cols).unionByName(near.select(*cols))


def rank_score() -> F.Column:
    return (F.col("text_score") + F.lit(2.0) * distance_decay("distance_km", "r")
            + F.lit(0.3) * F.coalesce(F.col("trust_rank"), F.lit(0)))


def _global_trust_topk(req: DataFrame, lst: DataFrame) -> DataFrame:
    """Empty query, no origin: the first k of one global trust ranking.

    The ranking is cut at 200 rows (the largest k), so the broadcast side is
    bounded no matter how many listings exist.
    """
    top = (lst.select("unique_id", "trust_rank").orderBy(F.desc("trust_rank"), F.asc("unique_id")).limit(MAX_K)
           .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("trust_rank"), F.asc("unique_id")))))
    who = req.filter((F.col("q") == "") & F.col("o_lat").isNull()).select(
        "request_id", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("rank"))
    return (who.join(F.broadcast(top), on="rank", how="inner")
            .select("request_id", "unique_id", F.lit(0.0).alias("text_score"),
                    F.lit(None).cast("double").alias("distance_km"),
                    (F.lit(0.3) * F.col("trust_rank")).alias("rank_score"), F.col("rank").cast("int"),
                    "trust_rank"))


def _nearest_trust_topk(req: DataFrame, lst: DataFrame) -> DataFrame:
    """Empty query, origin, no radius: every listing ranks by trust rank, then distance.

    Exact k-nearest without comparing a search with every listing:

    * trust bands are few (1-5), so the band that the k-th result falls in
      (``cut``) and how many results it must supply (``m``) follow from five
      global counts; every band above ``cut`` holds fewer than k <= 200
      listings in total, so it is joined in whole;
    * inside ``cut`` a counting pyramid (listings per grid cell at five levels)
      gives, per search, the finest level whose 3x3 block around the origin
      already holds ``m`` listings; all of them lie within the block's
      distance bound, so the radius join at that bound contains the m nearest.
    """
    who = req.filter((F.col("q") == "") & F.col("o_lat").isNotNull() & F.col("r").isNull())
    geo = lst.select("unique_id", "latitude", "longitude", F.coalesce("trust_rank", F.lit(0)).alias("band"))
    # Five or fewer rows: the listing count of each trust band.
    bands = sorted(((r.band, r.n) for r in geo.groupBy("band").agg(F.count(F.lit(1)).alias("n")).collect()),
                   reverse=True)
    if not bands:
        return None
    table, above = [], 0
    for band, n in bands:
        table.append(F.struct(F.lit(band).alias("band"), F.lit(above).alias("above"), F.lit(n).alias("n")))
        above += n
    entries = F.array(*table)
    pick = F.coalesce(F.get(F.filter(entries, lambda e: e.getField("above") + e.getField("n") >= F.col("k")), 0),
                      F.element_at(entries, -1))
    plan = (who.withColumn("_p", pick)
            .select("request_id", "o_lat", "o_lng", "k", F.col("_p.band").alias("cut"),
                    F.least(F.col("k") - F.col("_p.above"), F.col("_p.n")).alias("m")))
    upper = (plan.select("request_id", "o_lat", "o_lng", "cut",
                         F.explode(F.filter(F.array(*[F.lit(b) for b, _ in bands]), lambda b: b > F.col("cut")))
                         .alias("band"))
             .join(geo, on="band")
             .select("request_id", "unique_id", "band", "o_lat", "o_lng", "latitude", "longitude"))
    counts = point_cell_counts(geo, "latitude", "longitude", ["band"])
    reach = (block_cells(plan.select("request_id", "o_lat", "o_lng", F.col("cut").alias("band"), "m"))
             .join(counts, on=["level", "band", "cell_y", "cell_x"], how="inner")
             .groupBy("request_id", "level", "m").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= F.col("m"))
             .groupBy("request_id").agg(F.min("level").alias("level"))
             .withColumn("radius_km", F.least(block_radius_km(F.col("level")), F.lit(HALF_GLOBE_KM))))
    inner = radius_join(plan.join(reach, on="request_id").select("request_id", "o_lat", "o_lng", "radius_km",
                                                                 F.col("cut").alias("band")),
                        geo, block=["band"])
    ranked = (upper.withColumn("distance_km", great_circle_km("o_lat", "o_lng", "latitude", "longitude"))
              .select("request_id", "unique_id", "distance_km", "band")
              .unionByName(inner.join(geo.select("unique_id", "band"), on="unique_id")
                           .select("request_id", "unique_id", "distance_km", "band")))
    w = Window.partitionBy("request_id").orderBy(F.desc("band"), F.asc("distance_km"), F.asc("unique_id"))
    return (ranked.join(plan.select("request_id", "k"), on="request_id")
            .withColumn("rank", F.row_number().over(w))
            .filter((F.col("rank") <= MAX_K) & (F.col("rank") <= F.col("k")))
            .join(lst.select("unique_id", "trust_rank"), on="unique_id")
            .select("request_id", "unique_id", F.lit(0.0).alias("text_score"), "distance_km",
                    (F.lit(0.3) * F.coalesce(F.col("trust_rank"), F.lit(0))).alias("rank_score"),
                    F.col("rank").cast("int"), "trust_rank"))


def ranked_once(req: DataFrame, rank) -> DataFrame:
    """The results of ``rank`` (a function of requests) for all of ``req``, ranking requests that ask the same only once.

    Requests ask the same if they share text, origin and radius; without an origin the radius plays no part.  The
    one that is ranked has the largest k of its group, and every other one takes the first k of its results.
    """
    radius = F.when(F.col("o_lat").isNotNull(), F.col("radius_km"))
    req = req.withColumn("ask", F.md5(F.to_json(F.struct("ql", "o_lat", "o_lng", radius.alias("radius_km")))))
    first = F.min(F.struct("request_id", "q", "ql", "o_lat", "o_lng", "r", "radius_km")).alias("first")
    asked = req.groupBy("ask").agg(first, F.max("k").alias("k"))
    results = rank(asked.select("first.*", "k"))
    others = req.select("request_id", "k", "ask").join(asked.select("ask", F.col("first.request_id").alias("asked_id")), "ask").drop("ask")
    return (results.withColumnRenamed("request_id", "asked_id").join(others, "asked_id").where("rank <= k")
            .select(*results.columns))


def topk_substring(req: DataFrame, lst: DataFrame, persist=None, store=None) -> DataFrame:
    """The ranking of :func:`_rank_substring`, made once for all requests that ask the same."""
    return ranked_once(req, lambda asked: _rank_substring(asked, lst, persist, store))


def _rank_substring(req: DataFrame, lst: DataFrame, persist=None, store=None) -> DataFrame:
    """Per request the k best listings by rank_score desc, distance asc (nulls
    last), trust_rank desc, unique_id asc; rank numbers them 1..k.

    No k exceeds ``MAX_K``; that constant bound lets Spark keep only the best rows
    of each request before the shuffle.
    """
    pairs = candidate_pairs(req, lst, persist, store).withColumn("rank_score", rank_score())
    w = Window.partitionBy("request_id").orderBy(
        F.desc("rank_score"), F.asc_nulls_last("distance_km"), F.desc("trust_rank"), F.asc("unique_id"))
    ranked = (pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= MAX_K)
              .join(req.select("request_id", "k"), on="request_id").filter(F.col("rank") <= F.col("k"))
              .select("request_id", "unique_id", "text_score", "distance_km", "rank_score",
                      F.col("rank").cast("int"), "trust_rank"))
    out = ranked.unionByName(_global_trust_topk(req, lst))
    nearest = _nearest_trust_topk(req, lst)
    return out if nearest is None else out.unionByName(nearest)


TOPK_COLUMNS = ["request_id", "unique_id", "text_score", "distance_km", "rank_score", "rank"]
