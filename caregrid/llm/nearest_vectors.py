"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Every tree halves the space again and again by a plane between two random
points, at the median of a sample.  All vectors are filed in one leaf of each
tree.  A query walks all trees together: a shared priority queue always opens
the branch that lies nearest to it, until ``leaves`` leaves are found and those
of one tree hold enough vectors for a full answer.  The vectors filed there are
ranked by their exact inner product.

Queries and vectors meet leaf by leaf, so no task holds more than one block of
one leaf, and only the best ``k`` of each block travel on.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors that the planes are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Vectors that one task ranks at a time, about.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Forest:
    """Planes of complete binary trees: normals (trees x nodes x dimensions) and offsets (trees x nodes)."""

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def first_leaf(self) -> int:
        return self.offsets.shape[1]

    def leaf_of(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        """The leaf of each vector in one tree."""
        node = np.zeros(len(vectors), dtype=np.int64)
        while self.first_leaf and node[0] < self.first_leaf:
            side = np.einsum("ij,ij->i", vectors, self.normals[tree, node]) > self.offsets[tree, node]
            node = 2 * node + 1 + side
        return node

    def search(self, query: np.ndarray, leaves: int, filed: np.ndarray, least: int) -> list[tuple[int, int]]:
        """(tree, leaf) of the leaves nearest to a query, over all trees.

        There are ``leaves`` of them, or more until those of one tree hold ``least`` vectors; ``filed`` has the
        number of vectors in each node (trees x nodes).
        """
        margins = self.normals @ query - self.offsets
        queue = [(0.0, tree, 0) for tree in range(len(self.offsets))]
        found = []
        held = np.zeros(len(self.offsets), dtype=np.int64)
        while queue and (len(found) < leaves or held.max() < least):
            distance, tree, node = heapq.heappop(queue)
            while node < self.first_leaf:
                margin = margins[tree, node]
                right = int(margin > 0)
                heapq.heappush(queue, (max(distance, abs(float(margin))), tree, 2 * node + 2 - right))
                node = 2 * node + 1 + right
            found.append((tree, node))
            held[tree] += filed[tree, node]
        return found


def grow(sample: np.ndarray, trees: int, depth: int, seed: int = 3) -> Forest:
    """Fit the planes on a sample (rows x dimensions)."""
    random = np.random.default_rng(seed)
    nodes = 2**depth - 1
    normals = np.zeros((trees, nodes, sample.shape[1]))
    offsets = np.zeros((trees, nodes))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(nodes):
            own = members.pop(node)
            normal = random.normal(size=sample.shape[1])
            if len(own) > 1:
                a, b = sample[random.choice(own, 2, replace=False)]
                normal = a - b if (a != b).any() else normal
            normal /= np.linalg.norm(normal)
            along = sample[own] @ normal
            offsets[tree, node] = np.median(along) if len(own) else 0.0
            normals[tree, node] = normal
            right = along > offsets[tree, node]
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
    return Forest(normals, offsets)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, zero nor holding null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 10, depth: int = 6, leaves: int = 90) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest vectors found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among its rows.  The score is the inner
    product in double precision; ties go to the smaller vec_id.  A query doesn't find rows with its own vec_id,
    and rows that repeat one count once.  Null ids and vectors that are not ``usable`` take no part.  All other
    vectors must have the same length.

    Every query gets ``k`` rows, or all other vectors if there are fewer.

    More ``leaves`` find more of the true neighbours and cost more.  The default suits vectors without any
    clusters; clustered ones need far fewer, and deeper trees.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE_ROWS).toArrow()["embedding"]
    result = "query_id long, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = vectors.sparkSession.sparkContext.broadcast(grow(_matrix(sample), trees, depth))
    blocks = -(-rows.count() // (BLOCK_ROWS * 2**depth))

    def place(batches):
        for batch in batches:
            if len(batch):
                points = _matrix(batch["embedding"])
                cells = np.stack([shared.value.leaf_of(points, tree) * trees + tree for tree in range(trees)], axis=1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(list(cells), pa.list_(pa.int64()))], names=["vec_id", "cells"])

    # Rows that repeat a vec_id count once, in the leaves of one of them.
    places = rows.select("vec_id", "embedding").mapInArrow(place, "vec_id long, cells array<long>").groupBy("vec_id").agg(F.min("cells").alias("cells"))
    filled = np.zeros((trees, 2 ** (depth + 1) - 1), dtype=np.int64)
    for cell, n in places.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
        filled[cell % trees, cell // trees] = n
    least = min(k + 1, int(filled[0].sum()))  # the query itself is filed too

    def file(batches):
        for batch in batches:
            if len(batch):
                points = _matrix(batch["embedding"])
                for tree in range(trees):
                    cell = shared.value.leaf_of(points, tree) * trees + tree
                    yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(cell)],
                                                     names=["vec_id", "embedding", "cell"])

    def visit(batches):
        for batch in batches:
            for row, query in enumerate(_matrix(batch["embedding"]) if len(batch) else ()):
                cells = [leaf * trees + tree for tree, leaf in shared.value.search(query, leaves, filled, least)]
                yield pa.RecordBatch.from_arrays(
                    [batch[c].take(pa.array([row] * len(cells))) for c in ("vec_id", "embedding")] + [pa.array(cells, pa.int64())],
                    names=["vec_id", "embedding", "cell"])

    def rank(queries: pa.Table, filed: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(filed):
            ids, order = np.unique(filed["vec_id"].to_numpy(), return_index=True)
            points = _matrix(filed["embedding"])[order]
            for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["embedding"])):
                score = points @ query
                score[ids == query_id] = -np.inf
                if len(score) > k:  # equal vectors may differ in the last bits here, so near ties stay in
                    near = np.flatnonzero(score >= np.partition(score, -k)[-k] - 1e-9 * max(1.0, np.abs(query).max()))
                else:
                    near = np.arange(len(score))
                near = near[np.isfinite(score[near])]
                exact = (points[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    schema = "vec_id long, embedding array<double>, cell long"
    filed = (rows.select("vec_id", "embedding").mapInArrow(file, schema)
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))
    asked = (rows.where("asks").select("vec_id", "embedding").mapInArrow(visit, schema)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    found = asked.groupBy("cell", "block").cogroup(filed.groupBy("cell", "block")).applyInArrow(rank, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
