"""Hard negatives for contrastive training, by exact search through rotated one-bit codes.

A vector is rotated and only the signs of its coordinates are kept, together with the vector's alignment: its inner
product with the unit vector that the signs stand for.  What the code misses is rotated and coded again, ``LAYERS`` times
in all.  An anchor's inner product with a vector is then estimated by counting bits, and the Cauchy-Schwarz inequality
bounds what the last remainder can add.  These intervals are certain, so a vector is left out only if enough others are
better, and the integer scores of the rest are exact: the result is that of a full search.

Anchors and vectors meet block by block.  A task holds one block of each, and only the best rows of each block travel on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .frames import stored

#: Components are scored as whole numbers of this part.
SCALE = 256
LAYERS = 5
#: Bits of an anchor's rotated coordinates in the estimates.
QUERY_BITS = 6
ANCHOR_BLOCK, VECTOR_BLOCK = 4096, 8192
#: Relative slack for rounding in the estimates.
ROUNDING = 1e-9


def rotations(dimensions: int, seed: int = 5) -> np.ndarray:
    """A random rotation for each layer (layers x dimensions x dimensions)."""
    random = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0] for _ in range(LAYERS)])


def encode(vectors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x layers x 64-bit words), alignments (rows x layers) and the length of what all codes miss (rows)."""
    rows, dimensions = vectors.shape
    left = vectors.astype(np.float64)
    codes = np.zeros((rows, len(turns), -(-dimensions // 64) * 8), dtype=np.uint8)
    aligned = np.zeros((rows, len(turns)))
    for layer, turn in enumerate(turns):
        turned = left @ turn.T
        positive = turned > 0
        packed = np.packbits(positive, axis=1, bitorder="little")
        codes[:, layer, :packed.shape[1]] = packed
        signs = np.where(positive, 1.0, -1.0) / np.sqrt(dimensions)
        aligned[:, layer] = (turned * signs).sum(axis=1)
        left = left - aligned[:, layer, None] * (signs @ turn)
    return codes.view(np.uint64), aligned, np.linalg.norm(left, axis=1)


class Estimator:
    """Certain intervals for the inner products of one anchor with many coded vectors."""

    def __init__(self, codes: np.ndarray, aligned: np.ndarray, missed: np.ndarray, turns: np.ndarray):
        self.codes = np.ascontiguousarray(codes.transpose(1, 2, 0))  # layers x words x rows
        self.aligned, self.missed, self.turns = np.ascontiguousarray(aligned.T), missed, turns
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)  # layers x rows
        self.lengths = np.sqrt((aligned ** 2).sum(axis=1) + missed ** 2)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dimensions = len(anchor)
        length = float(np.linalg.norm(anchor))
        estimate = np.zeros(len(self.missed))
        slack = (self.missed + ROUNDING * self.lengths) * length + ROUNDING
        for layer, turn in enumerate(self.turns):
            turned = turn @ anchor
            low, high = turned.min(), turned.max()
            step = (high - low) / (2**QUERY_BITS - 1) or 1.0
            levels = np.rint((turned - low) / step).astype(np.uint64)
            rough = low + levels * step
            total = np.zeros(len(self.missed))  # of the levels where the code has a one
            for bit in range(QUERY_BITS):
                plane = np.zeros(self.codes.shape[1] * 8, dtype=np.uint8)
                packed = np.packbits((levels >> np.uint64(bit)) & np.uint64(1) != 0, bitorder="little")
                plane[:len(packed)] = packed
                total += 2.0**bit * np.bitwise_count(self.codes[layer] & plane.view(np.uint64)[:, None]).sum(axis=0, dtype=np.int64)
            product = (2 * (low * self.ones[layer] + step * total) - rough.sum()) / np.sqrt(dimensions)
            estimate += self.aligned[layer] * product
            slack += np.abs(self.aligned[layer]) * (np.abs(turned - rough).sum() / np.sqrt(dimensions))
        return estimate - slack, estimate + slack


def integer_scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact as long as they fit into 64 bits."""
    if np.abs(vectors).max(initial=0) * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def _matrix(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def _best(lower: np.ndarray, wanted: int) -> float:
    """The ``wanted``-th highest of the lower ends, or minus infinity if there are fewer."""
    return np.partition(lower, -wanted)[-wanted] if len(lower) >= wanted else -np.inf


def _meet(anchors: DataFrame, vectors: DataFrame, choose, turns: np.ndarray, schema: str) -> DataFrame:
    """Rows that ``choose(anchor, ids, labels, points, intervals)`` yields for every anchor and block of vectors."""
    anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64()) for name in names])

    def answer(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(block):
            ids, labels, points = block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"])
            codes = _matrix(block["codes"], np.int64).view(np.uint64).reshape(len(ids), len(turns), -1)
            coded = Estimator(codes, _matrix(block["aligned"]), block["missed"].to_numpy(), turns)
            for anchor, point in zip(asked.drop_columns(["vector"]).to_pylist(), _matrix(asked["vector"])):
                found += choose(anchor, point, ids, labels, points, *coded.intervals(point))
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), schema=kinds)

    def blocks(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    asked = blocks(anchors, "anchor_block", anchor_blocks, "vector_block", vector_blocks).groupBy("anchor_block", "vector_block")
    filed = blocks(vectors, "vector_block", vector_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "vector_block")
    return asked.cogroup(filed).applyInArrow(answer, schema)


def _ranked(found: DataFrame, group: list[str], id_column: str, score: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors among its rows.  Components are rounded down
    to 1/256, and a score is the integer inner product in that unit.  An anchor's positives are its ``positives`` best other
    rows with the same label.  For each, the ``negatives`` best rows with another label are returned whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's.  Ties go to the smaller vec_id.  A positive without such
    rows is missing in the result.

    Rows with a null id or label, and vectors that are null or hold null or non-finite components, take no part.  Shorter
    vectors count as having zeros at their end.  Of different rows that share a vec_id, that with the smallest label and
    vector counts.  Scores must fit into 64 bits.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    embedding = F.col("embedding").cast("array<double>")
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & embedding.isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(embedding, lambda x: F.floor(SCALE * x).cast("double")).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "whole-vectors")
    dimensions = rows.agg(F.max(F.size("vector"))).head()[0]
    if not dimensions:
        return vectors.sparkSession.createDataFrame([], schema)
    turns = rotations(dimensions)

    def code(batches):
        for batch in batches:
            if len(batch):
                points = _matrix(pa.chunked_array([batch["vector"]]))
                codes, aligned, missed = encode(points, turns)
                lists = [pa.ListArray.from_arrays(np.arange(0, part.size + 1, part[0].size, dtype=np.int32), part.ravel())
                         for part in (codes.view(np.int64), aligned)]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "label", "vector", "asks")), *lists, pa.array(missed)],
                                                 names=["vec_id", "label", "vector", "asks", "codes", "aligned", "missed"])

    padded = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dimensions) - F.size("vector"))))
    coded = stored(padded.select("vec_id", "label", "vector", "asks").mapInArrow(
        code, "vec_id long, label long, vector array<double>, asks boolean, codes array<long>, aligned array<double>, missed double"), "coded-vectors")
    anchors = coded.where("asks").select(*(F.col(c).alias(c) for c in ("vec_id", "label", "vector")))  # columns of its own
    filed = coded.drop("asks")

    def nearest_of_label(anchor, point, ids, labels, points, low, high):
        same = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        open_rows = np.flatnonzero(same & (high >= _best(low[same], positives)))
        scores = integer_scores(points[open_rows], point)
        best = np.lexsort((ids[open_rows], -scores))[:positives]
        return [(anchor["vec_id"], int(ids[open_rows[k]]), int(scores[k])) for k in best]

    near = _meet(anchors, filed, nearest_of_label, turns, "anchor_id long, positive_id long, positive_score long")
    near = stored(_ranked(near, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "positives")

    def negatives_of_bands(anchor, point, ids, labels, points, low, high):
        other = labels != anchor["label"]
        bands = {score: (-(-least_percent * score // 100), most_percent * score // 100) for score in anchor["scores"]}
        wanted = np.zeros(len(ids), dtype=bool)
        for floor, top in bands.values():
            sure = low[other & (high <= top) & (low >= floor)]
            wanted |= other & (low <= top) & (high >= max(floor, _best(sure, negatives)))
        open_rows = np.flatnonzero(wanted)
        scores = integer_scores(points[open_rows], point)
        order = np.lexsort((ids[open_rows], -scores))
        for score, (floor, top) in bands.items():
            inside = order[(scores[order] >= floor) & (scores[order] <= top)][:negatives]
            yield from ((anchor["vec_id"], score, int(ids[open_rows[k]]), int(scores[k])) for k in inside)

    asked = anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores")), "vec_id")
    hard = _meet(asked, filed, negatives_of_bands, turns, "anchor_id long, positive_score long, negative_id long, negative_score long")
    hard = _ranked(hard, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
