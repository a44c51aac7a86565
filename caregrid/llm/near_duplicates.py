"""Near-duplicate documents by compressed MinHash sketches, confirmed on full shingle sets.

1. Every text becomes the set of its five-word shingles and a sketch of 128
   registers.  A register keeps the smallest of the set's hashes under its own
   hash function as a leading-zero count and 11 mantissa bits (HyperMinHash).
2. Texts with equal sets are one node from then on, so copies cost nothing more.
3. Bands of four registers gather candidates.  A pair goes on if its estimated
   Jaccard similarity, corrected for registers that agree by chance, is not far
   below the threshold; its full sets decide.
4. Groups are the connected components of the confirmed links.

Within a band only pairs with one leading member are tried at first.  Further
pairs are tried only between nodes that are still in different groups, and in
crowded bands only if they share rare shingles, so the work does not grow with
the square of a group's size.  A pair at a
similarity of 0.75 shares none of the 32 bands with a probability of 5e-6.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .frames import map_texts, stored, with_ids
from .textblocks import mix, shingle_sets, text_blocks

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 11
#: Chance that two unrelated minima agree in leading zeros and mantissa.
CHANCE = 2.0 ** -MANTISSA_BITS / 3
#: Members of a band from which its texts are compared by their rarest shingles instead of one by one.
CROWD = 50
#: Shingle counts that order a crowd's shingles are kept in 2**22 buckets (16 MB), whatever the input's size.
FREQUENCY_BITS = 22
#: Five standard deviations of the estimate at a similarity of 0.75.
SLACK = 0.19

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each register's hash function."""
    low = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 512):
        h = values[None, at:at + 512] ^ _SHIFTS
        h *= _FACTORS
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x85EBCA6B)
        np.minimum(low, h.min(axis=1), out=low)
    return low


def compressed_bands(low: np.ndarray) -> np.ndarray:
    """Registers (texts x 128) as leading-zero counts and mantissas, four to a 64-bit band."""
    _, length = np.frexp(low.astype(np.float64))
    mantissa = (low.astype(np.uint64) << (33 - length).astype(np.uint64)) & np.uint64(2**32 - 1)
    short = (32 - length).astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa >> np.uint64(32 - MANTISSA_BITS)
    lanes = short.reshape(len(low), BANDS, ROWS) << (np.arange(ROWS, dtype=np.uint64) * np.uint64(16))
    return np.bitwise_or.reduce(lanes, axis=2).view(np.int64)


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the shingle set (set_a, set_b) and its sketch."""

    def sketch(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                sets = list(shingle_sets(data, offsets, SHINGLE_WORDS))
                low = np.stack([registers(s) for s in sets])
                sums = np.array([[s.sum(), mix(s).sum()] for s in sets], dtype=np.uint64).view(np.int64)
                bands = compressed_bands(low)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return map_texts(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), sketch,
        "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two sketches, corrected for chance agreement of registers."""
    lanes = " + ".join(f"if(x & {0xFFFF << (16 * k) if k < 3 else -(1 << 48)}L = 0, 1, 0)" for k in range(ROWS))
    equal = F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, x) -> n + {lanes})")
    return (equal / REGISTERS - CHANCE) / (1 - CHANCE)


def _similar_size(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """id and shingles, the full set, of the documents in ``ids`` (distinct doc_id, a stored table)."""

    def shingles(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                sets = list(shingle_sets(data, offsets, SHINGLE_WORDS))
                bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sets)),
                     pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))],
                    names=["id", "shingles"])

    wanted = with_ids(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ids)
    return stored(map_texts(wanted, shingles, "id long, shingles array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by at least ``percent`` of their union."""
    pairs = stored(pairs, "pairs")
    sets = _shingle_sets(documents, stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids"))
    both = (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
                    (F.size("of_a") + F.size("of_b")).alias("total")))
    return stored(both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
                  .select("a", "b"), "links")


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.uint64) >> np.uint64(64 - FREQUENCY_BITS)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall into each of 2**FREQUENCY_BITS buckets."""

    def count(batches):
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            np.add.at(total, _buckets(batch["shingles"].flatten().to_numpy()), 1)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 1 << 16):
            part = used[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], names=["bucket", "n"])

    counts = map_texts(sets.select("shingles"), count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint32)
    table[counts["bucket"].to_numpy()] = np.minimum(counts["n"].to_numpy(), 2**32 - 1)
    return table


def _pairs_by_rare_shingles(nodes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of ``nodes`` (node, component) in different groups that can reach ``percent``.

    Two sets that overlap so far must share one of the first ``100 - percent`` percent (and one more) of the
    shingles of each, in any order that both follow.  Here the rarest come first, by a table of counts whose
    size is fixed.  Copies of one text with many changes of their own have only their own shingles there.

    Of two sets in different groups, at least one lies outside the largest group of a shingle that they share.
    So only those outside meet all others, and a large group of near copies is never paired with itself.
    """
    sets = _shingle_sets(documents, stored(nodes.select(F.col("node").alias("doc_id")).distinct(), "crowd-ids"))
    shared = documents.sparkSession.sparkContext.broadcast(_frequencies(sets))

    def rarest(batches):
        table = shared.value
        for batch in batches:
            for node, shingles in zip(batch["id"].to_pylist(), batch["shingles"]):
                own = shingles.values.to_numpy()
                texts = table[_buckets(own)]
                first = np.lexsort((own, texts))[:len(own) + (-len(own) * percent // 100) + 1]
                left = len(own) - np.arange(len(first))
                common = texts[first] > 1
                size = int(common.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[first][common]), pa.array(np.full(size, node)), pa.array(np.full(size, len(own))),
                     pa.array(left[common])], names=["shingle", "node", "n", "left"])

    rare = map_texts(sets, rarest, "shingle long, node long, n long, left long")
    rare = stored(rare.join(nodes.distinct(), "node"), "rare-shingles")
    largest = (rare.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", "largest"))
    outside = stored(rare.join(largest, "shingle").where("component <> largest"), "outside-shingles")
    left, right = (side.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "n", "left")))
                   for name, side in (("a", outside), ("b", rare)))
    # From the first shingle that two sets share, so many are left to share at most.
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
    return (left.join(right, "shingle")
            .where((F.col("component_a") != F.col("component_b")) & enough)
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest id that each node of the links (a, b) reaches.

    Each round hooks every node to its smallest neighbour, shortens the paths and contracts the
    links, so the number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").distinct(), "contracted")
    found = None
    while True:
        near = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"))
        parent = stored(near.select("a", F.least("a", "low").alias("up")), "parents")
        for _ in range(2):
            parent = parent.join(parent.toDF("up", "top"), "up").select("a", F.col("top").alias("up"))
        parent = stored(parent, "parents")
        if found is None:
            found = parent.toDF("node", "component")
        else:
            found = stored(found.join(parent.toDF("component", "up"), "component", "left")
                           .select("node", F.coalesce("up", "component").alias("component")), "components")
        links = stored(links.join(parent.toDF("a", "up_a"), "a").join(parent.toDF("b", "up_b"), "b")
                       .where("up_a <> up_b").select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
                       .distinct(), "contracted")
        if links.isEmpty():
            return found


def _led_pairs(bands: DataFrame, leader: Column) -> DataFrame:
    """Each node of a band paired with the band's leader."""
    leaders = bands.groupBy("band", "registers").agg(leader.alias("lead"), F.count("*").alias("members")).where("members > 1")
    return (bands.join(leaders.select("band", "registers", F.col("lead.*")).toDF("band", "registers", "lead", "lead_n"),
                       ["band", "registers"]).where("node <> lead"))


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of at least ``percent`` reach, and ``kept`` marks
    the document that has it.  Null and blank texts have no shingles and stand alone.  Rows that repeat a
    doc_id count as one document.  A null doc_id takes the group of its text, if others share it.
    """
    made = stored(sketches(documents), "sketches")
    texts = made.where("n_shingles > 0")
    classes = texts.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    members = stored(
        texts.join(classes, ["set_a", "set_b"]).select(
            "doc_id", "n_shingles", "node", F.when(F.col("doc_id") == F.col("node"), F.col("sketch")).alias("sketch")),
        "members")
    nodes = members.where("sketch is not null").select("node", F.col("n_shingles").alias("n"), "sketch")
    bands = nodes.select("node", "n", F.posexplode("sketch").alias("band", "registers"))

    def promising(pairs: DataFrame) -> DataFrame:
        """Distinct pairs (node, lead) whose sketches look similar enough."""
        pairs = (pairs.where(_similar_size("n", "lead_n", percent))
                 .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct())
        own = nodes.select("node", "sketch")
        return (pairs.join(own.toDF("a", "of_a"), "a").join(own.toDF("b", "of_b"), "b")
                .where(estimated_similarity("of_a", "of_b") >= percent / 100 - SLACK).select("a", "b"))

    links = _confirmed(promising(_led_pairs(bands, F.min(F.struct("node", "n")))), documents, percent)
    groups = components(links)

    def unsettled() -> DataFrame:
        """Bands with three members or more that are not all in one group."""
        grouped = bands.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = (grouped.groupBy("band", "registers")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
                 .where("members > 2 and low < high").select("band", "registers", "members"))
        return stored(grouped.join(mixed, ["band", "registers"]), "unsettled")

    rest = unsettled()
    if not rest.where(F.col("members") > CROWD).isEmpty():
        # Other leaders, one for each band, bring most of a crowd together.
        leader = F.min_by(F.struct("node", "n"), F.xxhash64("node", "band"))
        links = links.union(_confirmed(promising(_led_pairs(rest.where(F.col("members") > CROWD), leader)), documents, percent))
        groups = components(links)
        rest = unsettled()

    # What is left is tried between groups only.
    few = rest.where(F.col("members") <= CROWD).join(nodes.select("node", "sketch"), "node")
    left, right = (few.select("band", "registers", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "component", "sketch")))
                   for side in "ab")
    pairs = left.join(right, ["band", "registers"]).where(
        (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
        & _similar_size("n_a", "n_b", percent)
        & (estimated_similarity("sketch_a", "sketch_b") >= percent / 100 - SLACK))
    pairs = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    crowd = rest.where(F.col("members") > CROWD).select("node", "component").distinct()
    if not crowd.isEmpty():
        pairs = pairs.union(_pairs_by_rare_shingles(crowd, documents, percent)).distinct()
    more = _confirmed(pairs, documents, percent)
    groups = components(links.union(more)) if not more.isEmpty() else groups

    linked = members.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    blank = made.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(blank).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
