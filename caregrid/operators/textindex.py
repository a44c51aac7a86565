"""Inverted character-trigram index for exact substring search at scale.

A document's text gets two separator characters appended, so every character
of the document starts at least one indexed trigram.  Then:

* a pattern of 3+ characters can only occur in documents holding every one of
  its trigrams, so it is joined with the postings of just its rarest trigram;
* a pattern of 1-2 characters occurs exactly in documents holding a trigram
  that starts with it.

Long patterns, such as a need with a place, seldom occur anywhere although each of
their trigrams is common.  Given the texts, patterns of 8 or more characters are looked
up by the 8 or 16 characters around their rarest trigram instead.

The candidate pairs are a superset of the true matches; callers verify them
with an exact ``instr``.  Every step is an equi-join or an aggregation, so
no pattern is ever compared with every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEP = "\u0001"


# Zero-width lookahead: one match per position, capturing the next three characters.
# (A lambda over sequence()+substr() is quadratic on long UTF-8 text.)
TRIGRAM_AT_EACH_POSITION = r"(?s)(?=(.{3}))"


def _grams_of(text: F.Column) -> F.Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TRIGRAM_AT_EACH_POSITION), 1))


def document_text(*cols) -> F.Column:
    """Fields joined by a separator that user text never contains."""
    return F.concat_ws(SEP, *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols])


def postings(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(gram, doc_id) for every distinct trigram of each document."""
    t = F.concat(F.col(text), F.lit(SEP + SEP))
    return docs.select(F.col(doc_id), F.explode(_grams_of(t)).alias("gram"))


#: Characters by which long patterns are looked up; each takes the most that it has.
STRETCHES = [8, 16]
#: Up to so many patterns are sent to every executor; more are joined by a shuffle.
BROADCAST_PATTERNS = 1_000_000


def _stretch_candidates(rarest: DataFrame, docs: DataFrame, doc_id: str, text: str, few: bool) -> DataFrame:
    """(_p, doc_id) of documents that hold the characters around the rarest trigram (``gram``) of a pattern."""
    size = F.length("_p")
    n = F.when(size >= STRETCHES[1], STRETCHES[1]).otherwise(STRETCHES[0])
    start = F.greatest(F.lit(1), F.least(F.expr("instr(_p, gram)") - F.floor(n / 2).cast("int") + 1, size - n + 1))
    probes = rarest.select("_p", F.substring("_p", start, n).alias("stretch"))
    held = F.concat(*(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{k}}}))"), 1) for k in STRETCHES))
    stretches = docs.select(doc_id, F.explode(F.array_distinct(held)).alias("stretch"))
    return stretches.join(F.broadcast(probes) if few else probes.hint("merge"), "stretch").select("_p", doc_id)


def substring_candidates(patterns: DataFrame, pattern: str, posts: DataFrame, doc_id: str, docs: DataFrame | None = None,
                         text: str = "_doc") -> DataFrame:
    """(pattern, doc_id) pairs where the pattern may occur in the document.

    ``patterns`` should already be distinct non-empty strings.  ``docs`` has the documents of ``posts`` with their text.
    """
    p = patterns.select(F.col(pattern).alias("_p")).filter(F.length("_p") > 0)
    long_p = p.filter(F.length("_p") >= 3)
    pg = long_p.select("_p", F.explode(_grams_of(F.col("_p"))).alias("gram"))
    n_grams = pg.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    df = posts.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    # A row per trigram of every pattern is too much to broadcast, though the patterns themselves are small.
    present = pg.join(df.hint("merge"), on="gram", how="inner")
    rarest = (present.groupBy("_p")
              .agg(F.min(F.struct("_df", "gram")).alias("_m"), F.count(F.lit(1)).alias("_present"))
              .join(n_grams, on="_p")
              .filter(F.col("_present") == F.col("_n"))
              .select("_p", F.col("_m.gram").alias("gram")))
    few = patterns.count() <= BROADCAST_PATTERNS
    by_stretch = None
    if docs is not None:
        has_stretch = F.length("_p") >= STRETCHES[0]
        by_stretch = _stretch_candidates(rarest.filter(has_stretch), docs, doc_id, text, few)
        rarest = rarest.filter(~has_stretch)
    # The postings are the largest table of a search, so they stay where they are read.
    long_c = posts.join(F.broadcast(rarest) if few else rarest, on="gram", how="inner").select("_p", doc_id)
    long_c = long_c if by_stretch is None else long_c.unionByName(by_stretch)

    short_c = None
    for n in (1, 2):
        sp = p.filter(F.length("_p") == n)
        # There are no more such patterns than pairs of characters.
        starts = posts.select(doc_id, F.col("gram").substr(1, n).alias("_p"))
        c = starts.join(F.broadcast(sp), on="_p", how="inner").select("_p", doc_id).distinct()
        short_c = c if short_c is None else short_c.unionByName(c)
    return long_c.unionByName(short_c).withColumnRenamed("_p", pattern)


def probes_and_postings(patterns: DataFrame, pattern: str, docs: DataFrame, text: str, store) -> tuple[DataFrame, DataFrame]:
    """(pattern, gram) to look each pattern up by, and ``docs`` without their text once per gram that a pattern has.

    A pattern is looked up by its rarest trigram, or by itself if it is shorter; patterns with a trigram that no document
    has are left out.
    """
    short = F.length(pattern) < 3
    wanted = store(patterns.select(pattern, F.explode(F.when(short, F.array(pattern)).otherwise(_grams_of(F.col(pattern)))).alias("gram")))
    grams = _grams_of(F.concat(F.col(text), F.lit(SEP + SEP)))
    if not patterns.where(short).isEmpty():
        grams = F.array_distinct(F.concat(grams, *(F.transform(grams, lambda g, n=n: F.substring(g, 1, n)) for n in (1, 2))))
    posted = store(docs.withColumn("gram", F.explode(grams)).drop(text).join(wanted.select("gram").distinct(), "gram", "left_semi"))
    rarest = wanted.join(posted.groupBy("gram").count(), "gram", "left").groupBy(pattern).agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "gram")).alias("rarest"))
    return rarest.where("rarest.count > 0").select(pattern, "rarest.gram"), posted
