"""Mixing text sources to target weights, with exact word budgets.

Each source gets a share of all words by its weight, but never more than
``most_epochs`` times its own words; what it can't take goes to the others by
weight.  A source is repeated as often as it fits into its budget.  For the
rest, its documents are put in the order of a random hash key and taken up to
the word at which the budget is met.

Only sums travel: words per source and key range give the range in which the
budget ends, and just the documents of that range are sorted.  The outcome is a
few numbers per source, which every document is then compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .frames import stored, word_count

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
#: Leading bits of the hash key that name a key range.
RANGE_BITS = 12


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size): the words that the mix takes from each source.

    Sources take the weights in turn, by code point, null last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sized = (sizes.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
             .withColumn("most", F.col("source_size") * F.lit(float(most_epochs))))
    # In the order in which sources fill up: what is left for a source and those after it, for each unit of weight.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    onward, everything = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing), Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sized = sized.withColumn("level", left / F.sum("weight").over(onward))
    sized = sized.withColumn("place", F.when(F.col("most") >= F.col("level") * F.col("weight"), F.row_number().over(filling)))
    level = F.min_by("level", "place").over(everything)
    return (sized.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), "most")))
            .select("source", "source_size", "target"))


def plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: source_size, target, whole epochs, and where the last epoch ends.

    That epoch takes the documents with a key below ``cut_key``, and ``cut_words`` words of a document with that key.
    """
    sized = stored(documents.select("source", word_count("text").alias("size"), _key().alias("key")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(targets.withColumn("epochs", whole.cast("long")).withColumn(
        "rest", (F.round("target") - F.col("epochs") * F.col("source_size")).cast("long")), "targets")
    open_ = F.broadcast(targets.where("rest > 0").select(F.col("source").alias("of"), "rest"))
    ranged = sized.where("size > 0").withColumn("range", F.shiftright("key", 64 - RANGE_BITS)).join(
        open_, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def reached(frame: DataFrame, by: str) -> DataFrame:
        """The row of each source in whose words its budget ends."""
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy(by))
        return (frame.withColumn("before", so_far - F.col("words"))
                .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words"))))

    ends = reached(ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("words")), "range")
    ends = ends.select(F.col("source").alias("of"), F.col("range").alias("last"), F.col("before").alias("earlier"))
    inside = (ranged.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last")))
              .groupBy("source", "key", (F.col("rest") - F.col("earlier")).alias("rest"))
              .agg(F.sum("size").alias("words"), F.count("*").alias("copies")))
    cut = reached(inside, "key").select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words"))
    return stored(targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", "epochs", "cut_key", "cut_words"), "mix")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``times`` to every row of ``documents``.

    ``documents`` has doc_id, text and source.  ``taken`` counts the words that the mix takes of the document,
    repeats included; the one at which a budget ends may be taken in part.  ``times`` is for use with whole
    documents: how often to repeat this one, that last part rounded.  Null and blank texts have no words and
    are repeated as their neighbours are.  Repeated rows share their part.  Columns of these names are replaced.

    The plan has one row per source, which is small enough to be broadcast.
    """
    documents = documents.drop("size", "source_size", "target", "taken", "times")
    cuts = F.broadcast(plan(documents, weights, most_epochs).withColumnRenamed("source", "of"))
    sized = documents.withColumn("size", word_count("text")).withColumn("key", _key())
    part = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(F.lit(0)))
    in_part = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key")) & (2 * F.col("cut_words") >= F.col("size")))
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("taken", F.col("epochs") * F.col("size") + part)
            .withColumn("times", F.col("epochs") + F.coalesce(in_part, F.lit(False)).cast("long"))
            .select(*(sized[c] for c in documents.columns), "size", "source_size", "target", "taken", "times"))
