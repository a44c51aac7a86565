"""Packing tokenised documents into training sequences of equal length.

Documents are laid along a space-filling curve: the hashed word vector of each
text is projected to three dimensions, and its Hilbert key orders the texts, so
that similar ones come to share sequences.  The curve is cut into ranges of
about equally much text.  Each range is tokenised and filled into
sequences one after another; a document may run on into the next sequence.

What remains at the end of a range is cut into sequences whose lengths are
powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .frames import map_texts
from .textblocks import text_blocks, word_hashes

#: Stands for the end of a document; every document is followed by it.
END_OF_DOCUMENT = 1
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
DIMENSIONS, AXIS_BITS = 3, 10
#: Documents read to place the borders between ranges; they only balance the ranges.
BORDER_SAMPLE = 20_000
CACHED_WORDS, CACHED_LENGTH = 400_000, 40
_SPACE_RUN = re.compile(r"\s (?:\s|\Z)")


def hilbert_keys(points: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Position along the Hilbert curve of points (n x dimensions) with ``bits`` bits an axis."""
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of each level, from the largest cells to the smallest
        for k in range(len(axes)):
            inside = (axes[k] & q) != 0
            swap = np.where(inside, 0, (axes[0] ^ axes[k]) & (q - 1))
            axes[0] ^= np.where(inside, q - 1, swap)
            if k:
                axes[k] ^= swap
        q >>= 1
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def curve_positions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Curve keys of a block's texts, from the mean of their words' hashed vectors; 0 without words."""
    words, begin = word_hashes(data, offsets)
    sizes = np.diff(begin)
    full = np.flatnonzero(sizes)
    keys = np.zeros(len(sizes), dtype=np.int64)
    if len(full):
        means = [np.add.reduceat((words >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64), begin[full])
                 / (sizes[full] * 2.0**16) for k in range(DIMENSIONS)]
        # Means of long texts lie near the middle, so that part of the scale is stretched.
        spread = np.tanh((np.stack(means, axis=1) - 0.5) * 8) / 2 + 0.5
        keys[full] = hilbert_keys(np.clip(spread * 2**AXIS_BITS, 0, 2**AXIS_BITS - 1))
    return keys


class WordTokens(dict):
    """Token ids (little-endian 32-bit) of a word with the space before it, kept for the words met last."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.added = {content: array("I", [number]).tobytes() for content, number in added.items()}
        self.any_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.encode(" " + word)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        """Ids of a text.

        A marker that the tokenizer file adds to the vocabulary is one token wherever it stands.
        """
        if self.any_added is None or not self.any_added.search(text):
            return self.plain_ids(text)
        return b"".join([self.added.get(part) or self.plain_ids(part) for part in self.any_added.split(text) if part])

    def plain_ids(self, text: str) -> bytes:
        """Ids of a text without added markers.

        A space starts a token unless white space stands on both sides of it, so words can be encoded one by one.
        """
        if _SPACE_RUN.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join([self[word] for word in rest])


def _fill(documents, length: int):
    """Pieces (doc_id, start, ids, doc_tokens, sequence, offset) of (doc_id, ids) in order."""
    sequence, used, current = 0, 0, []
    for doc_id, ids in documents:
        total, at = len(ids) // 4, 0
        while at < total:
            part = min(total - at, length - used)
            current.append((doc_id, at, ids[4 * at:4 * (at + part)], total, sequence, used))
            at, used = at + part, used + part
            if used == length:
                yield from current
                sequence, used, current = sequence + 1, 0, []
    # The rest, in sequences of 1024, 512, ... as the bits of its length say.
    room = 1 << used.bit_length() >> 1
    filled = 0
    for doc_id, at, ids, total, _, _ in current:
        while ids:
            part = min(len(ids) // 4, room - filled)
            yield doc_id, at, ids[:4 * part], total, sequence, filled
            ids, at, filled = ids[4 * part:], at + part, filled + part
            if filled == room:
                used -= room
                room, filled, sequence = 1 << used.bit_length() >> 1, 0, sequence + 1


def pack(documents: DataFrame, tokenizer_folder: str, length: int = 2048) -> DataFrame:
    """The pieces of all ``documents`` (doc_id, text) in sequences of ``length`` tokens.

    Columns: doc_id; start, the piece's place among its document's tokens; ids, the tokens as
    little-endian unsigned 32-bit numbers; doc_tokens, the document's tokens with the end mark;
    sequence_id; offset, the piece's place in its sequence.  A null text counts as empty and has the end
    mark only.  Repeated rows are packed each for itself; other columns are left out.

    ``tokenizer_folder`` must be readable on every executor.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    # The low bits part copies, which have one place on the curve.
    documents = documents.withColumn("curve", F.xxhash64("doc_id").bitwiseAND(F.lit(2**30 - 1)))

    def placed(frame: DataFrame, borders: np.ndarray) -> DataFrame:
        def place(batches):
            for batch in batches:
                found = [curve_positions(data, offsets) for _, data, offsets in text_blocks(batch["text"])]
                if found:
                    curve = np.concatenate(found) << 30 | batch["curve"].to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"], batch["text"], pa.array(curve), pa.array(np.searchsorted(borders, curve), pa.int32())],
                        names=["doc_id", "text", "curve", "range"])

        return map_texts(frame, place, "doc_id long, text string, curve long, range int")

    share = max(1, documents.count() // BORDER_SAMPLE)
    sample = placed(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0), np.zeros(0, dtype=np.int64))
    steps = [k / ranges for k in range(1, ranges)] or [0.5]
    borders = sample.agg(F.percentile("curve", steps, F.length("text") + 1)).head()[0]
    borders = np.array(sorted(borders or [])[:ranges - 1]).astype(np.int64)

    def fill(batches):
        words = WordTokens(tokenizer_folder)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        first = TaskContext.get().partitionId() << 33
        texts = ((d.as_py(), words.text_ids(t.as_py()) + end) for batch in batches
                 for d, t in zip(batch["doc_id"], batch["text"]))
        rows = []
        for row in _fill(texts, length):
            rows.append(row)
            if len(rows) == 2000:
                yield table(rows, first)
                rows = []
        if rows:
            yield table(rows, first)

    def table(rows, first):
        doc_id, start, ids, total, sequence, offset = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64()),
             pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64())],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    ordered = (placed(documents, borders).repartitionById(ranges, F.col("range"))
               .sortWithinPartitions("curve", "doc_id", "text").select("doc_id", "text"))
    return map_texts(ordered, fill, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
