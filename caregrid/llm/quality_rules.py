"""Rule-based document filter whose cutoffs limit how many good documents are lost.

Each rule measures one fault of a text and fails it from a cutoff on.  The
cutoffs of all rules are learned together, for short and long texts apart:

1. The poor labelled documents and a part of the good ones rate every possible
   cutoff by how surely it hits poor documents only.  Taking the cutoffs in the
   order of their rating gives a row of rule sets from mild to strict.
2. The other good documents test these sets from the mildest on.  A set is
   allowed if an exact binomial test shows that all of its rules together reject
   at most ``most_lost`` of the good documents.  The first set that fails ends
   the row, so the tests of a row need no correction for their number; the two
   length groups share ``error``, the chance that any allowed set loses more.

Of the allowed sets, the one that rejects the most poor documents wins, each
good one counting against ``GOOD_WEIGHT`` poor ones.  With too few labels no set
passes the test, and only the fixed rules apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .frames import WHITE_SPACE, stored, word_count, words_of

LONG_TEXT_WORDS = 200
#: Measures are kept as whole percents (or tenths, for word length) up to this number.
TOP = 1000
GOOD_WEIGHT = 20
#: One in so many good documents helps to order the cutoffs; the others test them.
GUIDES = 4
MEASURES = ("symbols", "repeated_lines", "repeated_words", "capitals", "exclamations", "word_length")


def text_counts(documents: DataFrame) -> DataFrame:
    """Add the counts of each text to ``documents``; all are 0 for a null text.

    n_words; word_chars, the code points in words; n_symbols, the characters ``#*$%&|<>``; n_lines, the lines
    with a word; n_dup_lines, those equal to an earlier one; n_repeat_words, the words in windows of three that
    occur twice or more in the text; n_capitals, A to Z; n_exclamations.  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""), lambda line: F.xxhash64(line))
    counted = documents.withColumns({
        "word_chars": F.length(text) - count(r"[ \t-\r]"), "n_symbols": count(r"[#*$%&|<>]"),
        "n_capitals": count("[A-Z]"), "n_exclamations": count("!"), "_lines": lines, "_words": words_of("text")})
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3),
                          lambda i: F.xxhash64(F.col("_words")[i], F.col("_words")[i + 1], F.col("_words")[i + 2]))
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") > 2, windows).otherwise(F.array().cast("array<bigint>"))}).drop("_words", "_lines")
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    counted = counted.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    # Equal windows are neighbours now.
    twins = F.filter("_sorted", lambda w, k: (w.h == F.get("_sorted", k - 1).h) | (w.h == F.get("_sorted", k + 1).h))
    covered = F.flatten(F.transform(twins, lambda w: F.array(w.i, w.i + 1, w.i + 2)))
    return counted.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")).drop("_sorted")


def _measures() -> dict[str, Column]:
    """Measures of a text's faults, higher being worse."""
    words = F.greatest("n_words", F.lit(1))
    parts = {"symbols": 100 * F.col("n_symbols") / words, "repeated_words": 100 * F.col("n_repeat_words") / words,
             "repeated_lines": 100 * F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
             "capitals": 100 * F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
             "exclamations": 100 * F.col("n_exclamations") / words, "word_length": 10 * F.col("word_chars") / words}
    return {name: F.least(F.floor(parts[name]), F.lit(TOP)).cast("int") for name in MEASURES}


def most_rejected(good: str, share: float, error: float) -> Column:
    """The most of ``good`` documents that a rule may reject to show, with an error of ``error``, that it
    rejects at most ``share`` of all good ones; -1 if even none would not show it."""
    odds = share / (1 - share)
    return F.expr(f"""
        aggregate(sequence(0, cast(ceil({good} * {share}D) as int)),
                  named_struct('chance', {good} * ln(1 - {share}D), 'sum', 0D, 'most', -1),
                  (s, k) -> named_struct(
                      'chance', s.chance + coalesce(ln(({good} - k) / (k + 1D) * {odds}D), -1e9D),
                      'sum', s.sum + exp(s.chance),
                      'most', if(s.sum + exp(s.chance) <= {error}D, k, s.most)),
                  s -> s.most)""")


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_cutoffs(counts: DataFrame, labels: DataFrame, most_lost: float = 0.03, error: float = 0.1) -> dict[tuple[bool, str], int]:
    """Cutoffs by (long text, measure) from ``counts`` with ``labels`` (doc_id, quality 0 or 1).

    A text fails a rule if its measure reaches the cutoff.  Of the good documents that pass the fixed rules, all
    cutoffs of a length group together reject at most ``most_lost``.  Rules that aren't used are missing.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    named = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in _measures().items()))
    poor, guide = F.col("quality") == 0, F.pmod(F.xxhash64("doc_id"), F.lit(GUIDES)) == 0
    role = F.when(poor, "poor").when(guide, "guide").otherwise("test")
    labelled = stored(counts.where(~_base_failed()).join(labels, "doc_id").select(
        "doc_id", (F.col("n_words") >= LONG_TEXT_WORDS).alias("long"), role.alias("role"), F.explode(named).alias("m"))
        .select("doc_id", "long", "role", "m.*"), "labelled-measures")

    # From here on, tables have at most one row per length group, measure and value.
    rule = Window.partitionBy("long", "measure")
    from_top = rule.orderBy(F.desc("value"))
    caught, lost = F.sum("poor").over(from_top), F.sum("guides").over(from_top)
    cutoffs = stored(
        labelled.groupBy("long", "measure", "value").agg(F.count_if(F.col("role") == "poor").alias("poor"),
                                                         F.count_if(F.col("role") == "guide").alias("guides"))
        .withColumn("sure", caught / (caught + GOOD_WEIGHT * lost + 1))
        .select("long", "measure", "value", F.max("sure").over(rule.orderBy("value")).alias("sure")), "rated-cutoffs")

    # A rule set holds all cutoffs rated at least ``sure``, so it rejects the documents that reach one of these.
    sets = (labelled.join(cutoffs, ["long", "measure", "value"]).groupBy("doc_id", "long", "role").agg(F.max("sure").alias("sure"))
            .groupBy("long", "sure").agg(F.count_if(F.col("role") == "poor").alias("poor"), F.count_if(F.col("role") == "test").alias("tests")))
    group = Window.partitionBy("long")
    from_mild = group.orderBy(F.desc("sure"))
    tried = sets.select("long", "sure", F.sum("tests").over(from_mild).alias("lost"), F.sum("poor").over(from_mild).alias("caught"),
                        F.sum("tests").over(group).alias("all_tests"))
    limits = tried.select("long", "all_tests").distinct().select("long", most_rejected("all_tests", most_lost, error / 2).alias("allowed"))
    gain = F.col("caught") - GOOD_WEIGHT * F.col("lost")
    best = (tried.join(limits, "long").where((F.col("lost") <= F.col("allowed")) & (gain > 0))
            .groupBy("long").agg(F.max_by("sure", F.struct(gain, "sure")).alias("least")))
    chosen = cutoffs.join(best, "long").where("sure > 0 and sure >= least").groupBy("long", "measure").agg(F.min("value").alias("cutoff"))
    return {(r["long"], r["measure"]): r["cutoff"] for r in chosen.collect()}


def judge(documents: DataFrame, labels: DataFrame, most_lost: float = 0.03, error: float = 0.1) -> DataFrame:
    """doc_id, the counts of ``text_counts``, ``base_failed`` and ``kept`` for every row of ``documents`` (doc_id, text).

    Texts under 50 words, and those with more than half of their words in repeated windows, always fail.
    """
    counts = stored(text_counts(documents.select("doc_id", "text")).drop("text"), "text-counts")
    cutoffs = learn_cutoffs(counts, labels, most_lost, error)
    measures = _measures()
    fails = F.lit(False)
    for (long, name), cutoff in sorted(cutoffs.items()):
        fails |= ((F.col("n_words") >= LONG_TEXT_WORDS) == F.lit(long)) & (measures[name] >= cutoff)
    return counts.withColumn("base_failed", _base_failed()).withColumn("kept", ~F.col("base_failed") & ~fails)
