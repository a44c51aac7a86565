"""Per-result evidence and trust scoring for shortlisted (request, listing) rows.

Everything is a column expression over the shortlist joined once to the
listing profile, so each request's rows are scored in the same stage with no
per-row Python.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fuzzy import sequence_ratio
from ..functions.text import clamp01, non_empty, or_default, populated, two_decimals
from .canonical import evidence_cards_column, with_canonical

COMPLETENESS_FIELDS = ["specialties", "capability", "procedure", "equipment", "description", "address_line1",
                       "pincode", "facilityTypeId"]
# Request terms that a clinic, dentist or pharmacy cannot plausibly serve.
HIGH_ACUITY_TERMS = ["icu", "nicu", "transplant", "neurosurgery", "cardiac surgery", "trauma", "burn unit",
                     "dialysis"]
SMALL_PRACTICE_TYPES = ["clinic", "dentist", "pharmacy"]
# Display tiers of scorer trust signals used when reranking externally scored rows.
SIGNAL_TIERS = {"strong_evidence": 4, "partial_evidence": 3, "weak_evidence": 2, "suspicious": 1}

_LOG6 = math.log1p(5.0)


def listing_profile(gold: DataFrame) -> DataFrame:
    """Per gold listing: canonical columns, decoded lists and the request-independent signals."""
    c = with_canonical(gold)
    accred = (F.when(F.col("mentions_nabh"), 0.45).otherwise(0.0)
              + F.when(F.col("mentions_jci"), 0.45).otherwise(0.0)
              + F.when(F.col("mentions_pmjay"), 0.10).otherwise(0.0)
              + F.when(F.col("mentions_cghs"), 0.10).otherwise(0.0)
              + F.when(F.col("mentions_esi"), 0.10).otherwise(0.0))
    populated_n = sum(populated(f).cast("int") for f in COMPLETENESS_FIELDS)
    d = F.col("distinct_source_count")
    items = F.concat("_specialties", "_services", "_procedures", "_equipment")
    return c.select(
        "unique_id", "name", "description", "source", "c_type", "c_name", "_specialties", "_services",
        "_procedures", "_equipment", "c_address", "address_city", "c_state",
        F.col("trust_rank").alias("gold_trust_rank"), "distinct_source_count",
        F.least(F.lit(1.0), accred).alias("accreditation"),
        (populated_n / 8.0).alias("completeness"),
        F.when(d > 0, F.least(F.lit(1.0), F.log1p(d.cast("double")) / _LOG6)).alias("source_signal"),
        F.transform(items, lambda x: F.lower(x)).alias("_items_l"),
    )


def signal_entries(text_score: str = "text_score") -> F.Column:
    """Map of available per-signal confidences, in fixed key order."""
    t = F.col("gold_trust_rank")
    ts = F.col(text_score)
    entries = F.array(
        F.struct(F.lit("trust_rank").alias("k"),
                 F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), t / 5.0))).alias("v")),
        F.struct(F.lit("source_count").alias("k"), F.col("source_signal").alias("v")),
        F.struct(F.lit("accreditation").alias("k"), F.when(F.col("accreditation") > 0, F.col("accreditation")).alias("v")),
        F.struct(F.lit("completeness").alias("k"), F.when(F.col("completeness") > 0, F.col("completeness")).alias("v")),
        F.struct(F.lit("match_breadth").alias("k"), F.when(ts > 0, F.least(F.lit(1.0), ts / 6.0)).alias("v")),
    )
    return F.map_from_entries(F.filter(entries, lambda e: e.getField("v").isNotNull()))


def map_mean(m, default: float | None = 0.5) -> F.Column:
    vals = F.map_values(m)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / F.size(vals)
    return F.when(F.size(vals) > 0, mean).otherwise(F.lit(default))


def request_terms(req: DataFrame) -> DataFrame:
    """Terms of each request: trimmed non-blank specialties, else the trimmed query, else none."""
    specs = F.filter(F.transform(F.coalesce("specialties", F.array().cast("array<string>")), lambda x: F.trim(x)),
                     lambda x: x.isNotNull() & (x != ""))
    q = F.trim("q")
    terms = F.when(F.size(specs) > 0, specs).when(q != "", F.array(q)).otherwise(F.array().cast("array<string>"))
    return req.select("request_id", terms.alias("terms"), F.lower(F.trim("q")).alias("q_trim_l"))


def scored_rows(topk: DataFrame, req: DataFrame, profile: DataFrame) -> DataFrame:
    """Shortlist rows joined to their listing profile and request terms, with every
    rule-based evidence column computed once."""
    rows = (topk.drop("trust_rank")
            .join(profile, on="unique_id", how="inner")
            .join(request_terms(req), on="request_id", how="inner"))
    m = signal_entries()
    rows = rows.withColumn("signals", m).withColumn("conf_mean", map_mean("signals"))
    # quality blend
    t = F.col("gold_trust_rank")
    t_norm = F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), t / 5.0))).otherwise(0.5)
    s_norm = F.coalesce(F.col("source_signal"), F.lit(0.5))
    b = F.when(F.col("text_score") > 0, F.least(F.lit(1.0), F.col("text_score") / 6.0)).otherwise(0.0)
    rows = rows.withColumn("quality", 0.25 * t_norm + 0.15 * s_norm + 0.20 * F.col("accreditation")
                           + 0.15 * F.col("completeness") + 0.25 * b)
    # request-specific trust signal
    terms_l = F.transform("terms", lambda x: F.lower(x))
    in_struct = F.exists(terms_l, lambda tt: F.exists(
        "_items_l", lambda i: (F.instr(i, tt) > 0) | (F.instr(tt, i) > 0)))
    in_free = F.exists(terms_l, lambda tt: F.coalesce(F.instr(F.lower("description"), tt) > 0, F.lit(False)))
    suspicious = F.coalesce(F.lower("c_type").isin(*SMALL_PRACTICE_TYPES), F.lit(False)) & \
        F.exists(terms_l, lambda tt: tt.isin(*HIGH_ACUITY_TERMS))
    corroborated = F.size("signals")
    sig = (F.when(suspicious, F.struct(F.lit("suspicious"), F.lit(2)))
           .when(in_struct & (corroborated >= 3), F.struct(F.lit("strong_evidence"), F.lit(5)))
           .when(in_struct, F.struct(F.lit("partial_evidence"), F.lit(4)))
           .when(in_free, F.struct(F.lit("weak_evidence"), F.lit(3)))
           .otherwise(F.struct(F.lit("no_evidence"), F.lit(1))))
    rows = (rows.withColumn("_sig", sig)
            .withColumn("trust_signal", F.col("_sig.col1"))
            .withColumn("trust_rank", F.col("_sig.col2").cast("int"))
            .withColumn("corroborated", corroborated.cast("int"))
            .drop("_sig"))
    # quality boost
    n = F.size("signals")
    avg = map_mean("signals", 0.0)
    reasons = F.filter(F.array(
        F.when(n >= 4, F.concat(n.cast("string"), F.lit(" fields corroborated"))),
        F.when(avg >= 0.75, F.concat(F.lit("avg confidence "), two_decimals(avg))),
        F.when(non_empty("source"), F.concat(F.lit("sourced from "), F.col("source"))),
        F.when(F.size("_services") >= 3, F.concat(F.size("_services").cast("string"), F.lit(" services listed"))),
        F.when(F.coalesce(F.length("description") >= 200, F.lit(False)), F.lit("rich description")),
    ), lambda x: x.isNotNull())
    rows = rows.withColumn("reasons", reasons).withColumn("quality_boost", F.size("reasons").cast("int"))
    # missing evidence
    missing = F.filter(F.array(
        F.when(n == 0, F.lit("No per-field confidence scores")),
        F.when(F.size("_services") == 0, F.lit("No structured services list")),
        F.when(F.size("_procedures") == 0, F.lit("No procedures listed")),
        F.when(F.size("_equipment") == 0, F.lit("No equipment data")),
        F.when(F.col("description").isNull() | (F.length("description") < 80), F.lit("Description is sparse")),
        F.when(~non_empty("source"), F.lit("No source attribution")),
    ), lambda x: x.isNotNull())
    rows = rows.withColumn("missing", missing)
    # summary sentence
    N = or_default("name", "Facility")
    T = F.when(F.size("terms") > 0, F.array_join(F.slice("terms", 1, 3), ", ")).otherwise(F.lit("the request"))
    S = or_default("source", "directory")
    Y = or_default("c_type", "small practice")
    C = n.cast("string")
    summary = (
        F.when(F.col("trust_signal") == "strong_evidence",
               F.concat(N, F.lit(" lists "), T, F.lit(" as a core specialty and is corroborated by "), C,
                        F.lit(" structured fields from "), S, F.lit(".")))
        .when(F.col("trust_signal") == "partial_evidence",
              F.concat(N, F.lit(" mentions "), T, F.lit(" in its directory listing (from "), S,
                       F.lit(") but secondary corroboration is limited.")))
        .when(F.col("trust_signal") == "weak_evidence",
              F.concat(N, F.lit(" references "), T,
                       F.lit(" only in its free-text description — directly verify before referring.")))
        .when(F.col("trust_signal") == "suspicious",
              F.concat(N, F.lit(" is classified as a "), Y, F.lit(" but the request ("), T,
                       F.lit(") typically requires a hospital — likely a data-quality issue.")))
        .otherwise(F.concat(F.lit("No evidence found that "), N, F.lit(" provides "), T, F.lit(".")))
    )
    rows = rows.withColumn("summary", summary)
    return with_exact_evidence(rows)


def with_exact_evidence(rows: DataFrame) -> DataFrame:
    """First exact hit of the trimmed, lower-cased query in lists, then name, then description."""
    q = F.col("q_trim_l")
    qlen = F.length(q)

    def first_item(col):
        return F.get(F.filter(col, lambda x: F.instr(F.lower(x), q) > 0), 0)

    desc = F.col("description")
    pos = F.instr(F.lower(desc), q) - 1
    start = F.greatest(F.lit(0), pos - 60)
    end = F.least(F.length(desc), pos + qlen + 80)
    snippet = F.concat(F.when(start > 0, F.lit("…")).otherwise(F.lit("")),
                       F.substring(desc, start + 1, end - start),
                       F.when(end < F.length(desc), F.lit("…")).otherwise(F.lit("")))
    cands = F.array(
        F.struct(F.lit("specialties").alias("field"), first_item("_specialties").alias("snippet"), F.lit(0.85).alias("base")),
        F.struct(F.lit("services").alias("field"), first_item("_services").alias("snippet"), F.lit(0.85).alias("base")),
        F.struct(F.lit("procedures").alias("field"), first_item("_procedures").alias("snippet"), F.lit(0.85).alias("base")),
        F.struct(F.lit("equipment").alias("field"), first_item("_equipment").alias("snippet"), F.lit(0.85).alias("base")),
        F.struct(F.lit("name").alias("field"),
                 F.when(F.instr(F.lower("name"), q) > 0, F.col("name")).alias("snippet"), F.lit(0.95).alias("base")),
        F.struct(F.lit("description").alias("field"),
                 F.when(pos >= 0, snippet).alias("snippet"), F.lit(0.60).alias("base")),
    )
    hit = F.get(F.filter(cands, lambda x: x.getField("snippet").isNotNull()), 0)
    hit = F.when(qlen > 0, hit)
    return (rows.withColumn("_hit", hit)
            .withColumn("evidence_field", F.col("_hit.field"))
            .withColumn("evidence_snippet", F.col("_hit.snippet"))
            .withColumn("evidence_confidence",
                        clamp01(F.lit(0.4) * F.col("_hit.base") + F.lit(0.6) * F.col("quality")))
            .drop("_hit"))


def with_trust_position(rows: DataFrame) -> DataFrame:
    """Stable reorder per request by request trust rank, boost and distance (NULL = 99999)."""
    w = Window.partitionBy("request_id").orderBy(
        F.desc("trust_rank"), F.desc("quality_boost"), F.asc(F.coalesce(F.col("distance_km"), F.lit(99999.0))),
        F.asc("rank"))
    return rows.withColumn("trust_position", F.row_number().over(w).cast("int"))


def display_confidence(rows: DataFrame) -> DataFrame:
    conf = F.coalesce(F.col("evidence_confidence"),
                      F.when(F.size("signals") > 0, F.col("conf_mean")), F.lit(0.5))
    band = F.when(conf >= 0.8, "verified").when(conf >= 0.6, "likely").otherwise("unverified")
    return rows.withColumn("conf", conf).withColumn("band", band).withColumn("shown", conf >= 0.6)


ITEM_TYPE = "array<struct<field:string,snippet:string,confidence:double>>"


def evidence_items(rows: DataFrame) -> DataFrame:
    """Exact hit then cards, deduplicated by (field, snippet) keeping the first,
    sorted by confidence desc with NULLs last, stable."""
    hit = F.when(F.col("evidence_field").isNotNull(), F.struct(
        F.col("evidence_field").alias("field"), F.col("evidence_snippet").alias("snippet"),
        F.col("evidence_confidence").alias("confidence")))
    cards = F.transform(evidence_cards_column(), lambda c: F.struct(
        c.getField("label").alias("field"), c.getField("value").alias("snippet"),
        c.getField("confidence").alias("confidence")))
    items = F.concat(F.filter(F.array(hit), lambda x: x.isNotNull()), cards)
    indexed = F.transform(items, lambda x, i: F.struct(x.alias("e"), i.alias("i")))
    kept = F.filter(indexed, lambda x: ~F.exists(indexed, lambda y: (y.getField("i") < x.getField("i")) & (
        y.getField("e").getField("field").eqNullSafe(x.getField("e").getField("field"))) & (
        y.getField("e").getField("snippet").eqNullSafe(x.getField("e").getField("snippet")))))
    keyed = F.transform(kept, lambda x: F.struct(
        F.coalesce(x.getField("e").getField("confidence"), F.lit(-1.0)).alias("neg_key"),
        x.getField("e").getField("confidence").isNull().alias("is_null"),
        x.getField("i").alias("i"), x.getField("e").alias("e")))

    def cmp(a, b):
        an, bn = a.getField("is_null"), b.getField("is_null")
        ac, bc = a.getField("neg_key"), b.getField("neg_key")
        ai, bi = a.getField("i"), b.getField("i")
        return (F.when(an & ~bn, 1).when(~an & bn, -1)
                .when(ac > bc, -1).when(ac < bc, 1)
                .when(ai < bi, -1).when(ai > bi, 1).otherwise(0))

    ordered = F.transform(F.array_sort(keyed, cmp), lambda x: x.getField("e"))
    return rows.withColumn("items", ordered.cast(ITEM_TYPE))


def min_confidence_counts(req: DataFrame, lst: DataFrame, profile: DataFrame, store=None) -> DataFrame:
    """Per request with min_confidence > 0: candidates before the top-k cut and how
    many pass the mean per-signal confidence threshold (an empty map passes).

    Every listing matches an empty text.  A listing's confidence for a text is the same for all requests, so
    matches are counted per text and confidence, and requests without an origin or a radius read those counts.
    ``store`` (e.g. a reliable checkpoint) is applied to the text index and the matches.
    """
    from .search import text_matches, within_reach

    store = store or (lambda df: df)
    want = req.filter((F.col("min_confidence") > 0) & F.col("q").isNotNull())
    every = lst.select(F.lit("").alias("ql"), "unique_id", F.lit(0.0).alias("text_score"), "latitude", "longitude")
    matches = text_matches(want, lst, store).select(*every.columns).unionByName(every)
    signals = profile.select("unique_id", "gold_trust_rank", "source_signal", "accreditation", "completeness")
    matches = store(matches.join(signals, on="unique_id").withColumn("signals", signal_entries())
                    .select("ql", "unique_id", "latitude", "longitude", map_mean("signals", None).alias("conf")))
    passing = F.sum(F.when(F.col("conf").isNull() | (F.col("conf") >= F.col("min_confidence")), F.col("n")).otherwise(0))
    counts = [F.sum("n").alias("n_candidates"), passing.alias("n_pass")]

    bounded = F.col("o_lat").isNotNull() & F.col("r").isNotNull()
    near = (within_reach(want.filter(bounded).select("request_id", "ql", "o_lat", "o_lng", "r"), matches, ["conf"])
            .groupBy("request_id", "conf").agg(F.count(F.lit(1)).alias("n"))
            .join(want.select("request_id", "min_confidence"), on="request_id").groupBy("request_id").agg(*counts))
    anywhere = want.filter(~bounded).select("request_id", "ql", "min_confidence")
    per_text = (anywhere.select("ql", "min_confidence").distinct()
                .join(matches.groupBy("ql", "conf").agg(F.count(F.lit(1)).alias("n")), on="ql")
                .groupBy("ql", "min_confidence").agg(*counts))
    found = near.unionByName(anywhere.join(per_text, on=["ql", "min_confidence"]).select(*near.columns))
    return want.select("request_id").join(found, on="request_id", how="left").select(
        "request_id", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.coalesce("n_pass", F.lit(0)).cast("bigint").alias("n_pass"))


FUZZY_EVIDENCE_FLOOR = 0.65


def fuzzy_evidence(rows: DataFrame, floor: float = FUZZY_EVIDENCE_FLOOR) -> DataFrame:
    """For shortlist rows without an exact hit: the list item closest to the query by
    sequence-match ratio (>= floor), with confidence blended from 0.45 * ratio.

    Only the already-cut shortlist rows are expanded, and pairs whose length
    bound 2*min/(sum) cannot reach the floor skip the Python ratio entirely.
    """

    miss = rows.filter(F.col("evidence_field").isNull() & (F.length("q_trim_l") > 0))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(col).alias("items"))
                       for name, col in [("specialties", "_specialties"), ("services", "_services"),
                                         ("procedures", "_procedures"), ("equipment", "_equipment")]])
    ex = (miss.select("request_id", "unique_id", "q_trim_l", "quality", F.posexplode(fields).alias("fi", "f"))
          .select("request_id", "unique_id", "q_trim_l", "quality", "fi", F.col("f.field").alias("field"),
                  F.posexplode("f.items").alias("ii", "item")))
    la, lb = F.length("q_trim_l"), F.length("item")
    bound = 2.0 * F.least(la, lb) / (la + lb)
    cand = ex.filter(bound >= floor).withColumn("ratio", sequence_ratio(F.col("q_trim_l"), F.lower("item")))
    best = (cand.filter(F.col("ratio") >= floor)
            .groupBy("request_id", "unique_id")
            .agg(F.max_by(F.struct("field", "item", "ratio", "quality"),
                          F.struct(F.col("ratio"), -F.col("fi"), -F.col("ii"))).alias("b")))
    return best.select("request_id", "unique_id", F.col("b.field").alias("field"), F.col("b.item").alias("snippet"),
                       F.col("b.ratio").alias("ratio"),
                       clamp01(F.lit(0.4) * (0.45 * F.col("b.ratio")) + F.lit(0.6) * F.col("b.quality"))
                       .alias("confidence"))


WORD_RATIO_FLOOR = 0.6
_AROUND_WORDS = ".,;:()-"


def meant_words(results: DataFrame, store) -> DataFrame:
    """The word of a result's description that a misspelt need most likely meant: request_id, unique_id, word, ratio.

    ``results`` has request_id, unique_id, need (lower-case) and description.  Needs that the description holds as
    written are left out.  Words that length or letters rule out are dropped first, and each pair of a need and a word is
    scored once, however many results hold it.
    """
    missed = results.where((F.col("need") != "") & (F.instr(F.lower("description"), F.col("need")) == 0))
    texts = missed.select("need", "unique_id", "description").distinct()
    tokens = texts.select("need", "unique_id", F.posexplode(F.split("description", r"(?U)\s+")).alias("place", "token"))
    words = tokens.select("need", "unique_id", "place", F.btrim("token", F.lit(_AROUND_WORDS)).alias("word"),
                          F.lower(F.btrim("token", F.lit(_AROUND_WORDS + "/"))).alias("plain")).where(F.length("plain") >= 3)

    def shared(a: str, b: str) -> F.Column:
        return F.length(a) - F.length(F.expr(f"translate({a}, {b}, '')"))

    most = 2 * F.least(shared("need", "plain"), shared("plain", "need")) / (F.length("need") + F.length("plain"))
    words = store(words.where(most >= WORD_RATIO_FLOOR - 1e-9))
    scored = words.select("need", "plain").distinct().withColumn("ratio", sequence_ratio("need", "plain"))
    best = (words.join(scored.where(F.col("ratio") >= WORD_RATIO_FLOOR), ["need", "plain"]).groupBy("need", "unique_id")
            .agg(F.max_by(F.struct("word", "ratio"), F.struct("ratio", -F.col("place"))).alias("best")))
    return missed.join(best, ["need", "unique_id"]).select("request_id", "unique_id", "best.word", "best.ratio")
