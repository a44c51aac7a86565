"""Language identification for texts that may mix languages.

Every word of a text is taken as drawn from one of the learned languages with
the probability of its byte trigrams there.  Expectation-maximisation estimates
the share of each language in the text, and a penalised likelihood decides how
many languages the text really holds: a further one must explain the words
better by more than half the logarithm of their number.

Trigram counts come from at most ``sample_rows`` texts per language, picked by
a hash of their id; the model's size is fixed by ``GRAMS``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from .frames import extended_schema, map_texts
from .textblocks import byte_trigrams, text_blocks, word_starts

GRAMS = 1 << 16
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned language names and the log probability of each hashed trigram in each (languages x GRAMS)."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (byte_trigrams(data, offsets, fold_case=True) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train(documents: DataFrame, sample_rows: int = 1000) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang); rows with a null text or lang teach nothing.

    At most ``sample_rows`` texts a language are read, whatever the number of documents.
    """
    known = (documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
             .select("lang", "doc_id", F.xxhash64("doc_id").alias("hash")))
    # Twice the sample's share of all hashes holds the smallest ones, so few rows of a common language are ranked.
    bound = 2 * sample_rows / F.approx_count_distinct("doc_id") * 2.0 ** 64 - 2.0 ** 63
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    picked = (known.join(F.broadcast(known.groupBy("lang").agg(bound.alias("bound"))), "lang").where(F.col("hash") <= F.col("bound"))
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_rows)
              .select(F.col("doc_id").alias("picked_id"), F.col("lang").alias("picked_lang")).distinct())
    texts = documents.join(F.broadcast(picked), (F.col("doc_id") == F.col("picked_id"))
                           & (F.col("lang") == F.col("picked_lang"))).select("lang", "text")

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for row, data, offsets in text_blocks(batch["text"]):
                grams = _grams(data, offsets)
                for k in range(len(offsets) - 1):
                    own = counts.setdefault(langs[row + k], np.zeros(GRAMS, dtype=np.int64))
                    own += np.bincount(grams[offsets[k]:offsets[k + 1]], minlength=GRAMS)
        if counts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts)), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                names=["lang", "counts"])

    def add(key, groups):
        total = sum(np.frombuffer(c.as_py(), dtype=np.int64) for c in groups["counts"])
        return pa.table({"lang": pa.array([key[0].as_py()]), "counts": pa.array([total.tobytes()], pa.binary())})

    rows = (map_texts(texts, count, "lang string, counts binary")
            .groupBy("lang").applyInArrow(add, "lang string, counts binary").collect())
    rows.sort(key=lambda r: r["lang"])
    if not rows:
        return LanguageModel((), np.zeros((0, GRAMS)))
    counts = np.stack([np.frombuffer(r["counts"], dtype=np.int64) for r in rows]) + 0.05
    return LanguageModel(tuple(r["lang"] for r in rows), np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(likelihood: np.ndarray, begin: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from the given shares (texts x languages); zero shares stay zero.

    Returns the shares and the log likelihood of each text.
    """
    sizes = np.diff(np.append(begin, len(likelihood)))
    for _ in range(rounds):
        joint = likelihood * np.repeat(shares, sizes, axis=0)
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), np.float32(1e-30))
        shares = np.add.reduceat(joint, begin, axis=0) / sizes[:, None].astype(np.float32)
    total = np.log(np.maximum((likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1), np.float32(1e-30)))
    return shares, np.add.reduceat(total, begin, dtype=np.float64)


def mixtures(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The share of each language in each text of a block (texts x languages); zeros for texts without words.

    Starting from all learned languages, the one with the smallest share is left out again and again.  Of these
    sets the one with the best penalised likelihood is taken, whatever its size.
    """
    starts, begin = word_starts(data, offsets)
    result = np.zeros((len(offsets) - 1, len(model.languages)))
    full = np.flatnonzero(np.diff(begin))
    if not len(full) or not len(model.languages):
        return result
    sizes, begin = np.diff(begin)[full], begin[full]
    grams = _grams(data, offsets)
    scores = np.stack([np.add.reduceat(column[grams], starts) for column in model.log_probability], axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    alone = np.add.reduceat(scores, begin, axis=0, dtype=np.float64)
    best = alone.max(axis=1)
    result[full, alone.argmax(axis=1)] = 1.0
    likelihood = np.exp(scores)
    penalty = 0.5 * np.log(np.maximum(sizes, 2))
    even = np.full((len(full), len(model.languages)), 1 / len(model.languages), dtype=np.float32)
    _, bound = _shares(likelihood, begin, even, 6)
    # No set of languages explains a text better than all of them together.
    mixed = np.flatnonzero(bound - penalty > best)
    if len(mixed):
        likelihood = np.concatenate([likelihood[begin[k]:begin[k] + sizes[k]] for k in mixed])
        begin = np.concatenate([[0], np.cumsum(sizes[mixed])[:-1]])
        best, penalty = best[mixed], penalty[mixed]
        chosen = np.ones((len(mixed), len(model.languages)), dtype=bool)
        for size in range(len(model.languages), 1, -1):
            candidate, fitted = _shares(likelihood, begin, chosen.astype(np.float32) / size, 20)
            better = fitted - penalty * (size - 1) > best
            best[better] = (fitted - penalty * (size - 1))[better]
            result[full[mixed[better]]] = candidate[better]
            chosen[np.arange(len(mixed)), np.where(chosen, candidate, np.inf).argmin(axis=1)] = False
    return result


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the language with the largest share, ``und`` for a text that is null or has no
    letter), ``lang_score`` (that share) and ``lang_shares`` (language to share, those selected only).

    Columns of these names are replaced.
    """
    documents = documents.drop("lang_pred", "lang_score", "lang_shares")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        learned = shared.value
        for batch in batches:
            letters = pc.match_substring_regex(pc.fill_null(batch["text"], ""), r"\p{L}").to_pylist()
            names, scores, shares = [], [], []
            for _, data, offsets in text_blocks(batch["text"]):
                for found in mixtures(data, offsets, learned):
                    known = letters[len(names)] and found.any()
                    names.append(learned.languages[int(found.argmax())] if known else UNKNOWN)
                    scores.append(min(float(found.max()), 1.0) if known else 0.0)
                    shares.append([(learned.languages[k], float(found[k])) for k in np.flatnonzero(found)] if known else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_shares"])

    added = "lang_pred string, lang_score double, lang_shares map<string,double>"
    return map_texts(documents, predict, extended_schema(documents, added))
