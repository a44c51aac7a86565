"""Document quality scores from a naive-Bayes support vector machine.

A text becomes the set of its hashed byte trigrams plus marks for runs of one
repeated word.  Each indicator is scaled by how much more often it occurs in
good than in poor documents (the class log-count ratio), and a linear
hinge-loss model is fitted to these vectors by dual coordinate descent.

The model is fitted on at most ``sample_rows`` labelled documents, picked by a
hash of their id; its size is fixed by ``FEATURES``.  Scoring is one narrow
pass over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .frames import extended_schema, map_texts
from .textblocks import byte_trigrams, text_blocks, word_hashes

FEATURES = 1 << 16
#: Indicators 1.. mark a word that stands so many times in a row.
REPEATS = (3, 4, 5, 6)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature scale and weight, and the bias; scores above 0.5 mean good."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        scaled = self.scale[features]
        length = np.sqrt(scaled @ scaled) or 1.0
        margin = scaled @ self.weights[features] / length + self.bias
        return float(1 / (1 + np.exp(-4 * margin)))


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text; feature 0 is in every text."""
    seen = np.zeros(FEATURES, dtype=bool)
    for _, data, offsets in text_blocks(column):
        grams = (byte_trigrams(data, offsets) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        words, begin = word_hashes(data, offsets)
        same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else words
        for row in range(len(offsets) - 1):
            seen[grams[offsets[row]:offsets[row + 1]]] = True
            seen[:len(REPEATS) + 1] = False
            seen[0] = True
            run = same[begin[row]:begin[row + 1]]
            for feature, times in enumerate(REPEATS, 1):
                seen[feature] = len(run) >= times and bool((run[times - 1:] - run[:1 - times] == times - 1).any())
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found.astype(np.uint16)


def fit(rows: list[tuple[np.ndarray, int]], cost: float = 1.0, epochs: int = 15) -> QualityModel:
    """Fit on (features, label) rows; label 1 is good.  Without both labels, every text scores alike."""
    counts = np.ones((2, FEATURES))
    for features, label in rows:
        counts[label, features] += 1
    totals = counts[:, 0]
    if min(totals) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 1.0 if totals[1] >= totals[0] else -1.0)
    scale = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    vectors = []
    for features, label in rows:
        v = scale[features]
        vectors.append((features, v / (np.sqrt(v @ v) or 1.0), 1.0 if label else -1.0))
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            features, v, sign = vectors[k]
            slope = sign * (weights[features] @ v + bias) - 1
            now = min(max(dual[k] - slope / (v @ v + 1), 0.0), cost)
            if now != dual[k]:
                step = (now - dual[k]) * sign
                weights[features] += step * v
                bias += step
                dual[k] = now
    return QualityModel(scale, weights, float(bias))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> QualityModel:
    """Fit on ``documents`` (doc_id, text) labelled by ``labels`` (doc_id, quality 0 or 1).

    Other labels and null ids are left out.  The sample holds ``sample_rows`` label rows at most,
    so it can be broadcast, and its features can be brought to the driver.
    """
    picked = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(sample_rows))
    texts = documents.select("doc_id", "text").join(
        F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "quality", "text")

    def featurise(batches):
        for batch in batches:
            sets = [f.tobytes() for f in text_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(sets, pa.binary())],
                                             names=["doc_id", "quality", "features"])

    rows = map_texts(texts, featurise, "doc_id long, quality int, features binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["features"]))
    return fit([(np.frombuffer(r["features"], dtype=np.uint16), r["quality"]) for r in rows])


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row of ``documents``.

    Null and empty texts score as a text without words.  A column of that name is replaced.
    """
    documents = documents.drop("quality_score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(f) for f in text_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "quality_score"])

    return map_texts(documents, score, extended_schema(documents, "quality_score double"))
