"""Finds passages of benchmark items in documents, by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words.  A document can only hold a window if it holds every
three-word shingle of it, so one shingle is enough to look for, and the rarest one meets the fewest documents:

1. all documents are read once to count how often each shingle of the benchmark occurs in them;
2. they are read again, and every occurrence of a window's rarest shingle proposes the place where the window would
   start; it must fit between the ends of the document, and all its words must agree.

Documents are never shuffled.  The windows are sent to every executor in blocks of at most ``BLOCK_WINDOWS``; a larger
benchmark takes more blocks, each with two readings of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .frames import map_texts, stored
from .textblocks import mix, text_blocks, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows that are sent to every executor at a time, at most (about 40 MB).
BLOCK_WINDOWS = 200_000
#: Pairs of an occurrence and a window that are compared at a time.
COMPARED = 1 << 16

#: Letters and digits of ASCII in lower case, and all bytes beyond it; the rest separates words.
_FOLDED = np.full(256, ord(" "), dtype=np.uint8)
for _first, _last, _shift in (("0", "9", 0), ("a", "z", 0), ("A", "Z", 32), ("\x80", "\xff", 0)):
    _FOLDED[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1) + _shift


def folded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, and where each text's words begin among them."""
    return word_hashes(_FOLDED[data], offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    found = words[:count] + np.uint64(size)
    for k in range(1, size):
        found = mix(found) + words[k:k + count]
    return found


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """item and words (hashes) of each distinct window of the items (item_id, text).

    An item with fewer words has one window with all of them; one without words has none.
    """

    def cut(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                words, begin = folded_words(data, offsets)
                for k, (a, b) in enumerate(zip(begin[:-1], begin[1:])):
                    if b > a:
                        size = min(window, b - a)
                        cuts = np.lib.stride_tricks.sliding_window_view(words[a:b].view(np.int64), size)
                        yield pa.RecordBatch.from_arrays(
                            [batch["item"].take(pa.array(np.full(len(cuts), row + k))),
                             pa.ListArray.from_arrays(np.arange(0, cuts.size + 1, size, dtype=np.int32), cuts.ravel())],
                            names=["item", "words"])

    return map_texts(benchmark.select(F.col("item_id").cast("string").alias("item"), "text"), cut,
                     "item string, words array<long>").distinct()


@dataclass
class Windows:
    """Distinct windows of a block: their words (padded with zeros), sizes and items."""

    words: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_start: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> Windows:
        sizes = rows["words"].combine_chunks().value_lengths().to_numpy()
        padded = np.zeros((len(sizes), window), dtype=np.uint64)
        padded[np.arange(window) < sizes[:, None]] = rows["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
        order = np.lexsort((*padded.T, sizes))
        padded, sizes = padded[order], sizes[order]
        fresh = np.ones(len(sizes), dtype=bool)
        fresh[1:] = (padded[1:] != padded[:-1]).any(axis=1) | (sizes[1:] != sizes[:-1])
        first = np.flatnonzero(fresh)
        items = np.array(rows["item"].to_pylist(), dtype=object)[order]
        return cls(padded[first], sizes[first], items, np.append(first, len(sizes)))

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Each window's shingles (padded on the right) and how many it has."""
        table = np.zeros((len(self.sizes), self.words.shape[1]), dtype=np.uint64)
        counts = np.maximum(self.sizes - SHINGLE_WORDS + 1, 1)
        for size in np.unique(np.minimum(self.sizes, SHINGLE_WORDS)).tolist():
            own = np.minimum(self.sizes, SHINGLE_WORDS) == size
            flat = shingles(np.append(self.words[own].ravel(), np.zeros(size - 1, dtype=np.uint64)), size)
            table[own] = flat.reshape(-1, self.words.shape[1])
        return table, counts


class Lookup:
    """Finds the members of a sorted set of hashes, past a bit table that holds off most others."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(10, min(26, int(len(keys)).bit_length() + 5)))
        self.possible = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.possible[keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions among ``hashes`` that hold a key, and the key's place."""
        at = np.flatnonzero(self.possible[hashes >> self.shift])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        equal = self.keys[place] == hashes[at]
        return at[equal], place[equal]


def _rarest(documents: DataFrame, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Each window's shingle that is rarest in ``documents``, and its place in the window."""
    table, counts = windows.shingles()
    used = np.arange(table.shape[1]) < counts[:, None]
    keys = np.unique(table[used])
    sizes = np.unique(np.minimum(windows.sizes, SHINGLE_WORDS)).tolist()
    shared = documents.sparkSession.sparkContext.broadcast(Lookup(keys))

    def count(batches):
        total = np.zeros(len(shared.value.keys), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                words, _ = folded_words(data, offsets)
                for size in sizes:
                    np.add.at(total, shared.value.find(shingles(words, size))[1], 1)
        met = np.flatnonzero(total)
        for start in range(0, len(met), 1 << 16):
            part = met[start:start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["key", "n"])

    found = map_texts(documents.select("text"), count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(keys), dtype=np.int64)
    frequency[found["key"].to_numpy()] = found["n"].to_numpy()
    rarity = np.where(used, frequency[np.minimum(np.searchsorted(keys, table), len(keys) - 1)], np.iinfo(np.int64).max)
    place = rarity.argmin(axis=1)
    return table[np.arange(len(table)), place], place


class Matcher:
    """Finds the windows of a block in runs of words, by each window's rarest shingle."""

    def __init__(self, windows: Windows, rarest: np.ndarray, place: np.ndarray):
        order = np.argsort(rarest, kind="stable")
        self.windows, self.order, self.place = windows, order, place[order]
        keys, self.first = np.unique(rarest[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.lookup = Lookup(keys)
        self.shingle_sizes = np.unique(np.minimum(windows.sizes, SHINGLE_WORDS)).tolist()

    def find(self, words: np.ndarray, begin: np.ndarray):
        """Arrays (first word, text, window) of all occurrences; texts begin at the words ``begin``."""
        for size in self.shingle_sizes:
            at, key = self.lookup.find(shingles(words, size))
            fans = self.first[key + 1] - self.first[key]
            bounds = np.cumsum(fans)
            for low in range(0, int(bounds[-1]) if len(bounds) else 0, COMPARED):
                pair = np.arange(low, min(low + COMPARED, int(bounds[-1])))
                row = np.searchsorted(bounds, pair, side="right")
                sorted_window = self.first[key[row]] + pair - (bounds[row] - fans[row])
                window = self.order[sorted_window]
                start = at[row] - self.place[sorted_window]
                text = np.searchsorted(begin, at[row], side="right") - 1
                length = self.windows.sizes[window]
                fits = (start >= begin[text]) & (start + length <= begin[text + 1])
                start, text, window, length = start[fits], text[fits], window[fits], length[fits]
                equal = np.ones(len(start), dtype=bool)
                for k in range(self.windows.words.shape[1]):
                    inside = k < length
                    equal[inside] &= words[start[inside] + k] == self.windows.words[window[inside], k]
                yield start[equal], text[equal], window[equal]


def _marked(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """doc_id, text_hash, n_words, hits and items of every document, for one block of windows."""
    shared = documents.sparkSession.sparkContext.broadcast(matcher)

    def mark(batches):
        own = shared.value.windows
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                words, begin = folded_words(data, offsets)
                texts = len(offsets) - 1
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                items = [set() for _ in range(texts)]
                for start, text, window in shared.value.find(words, begin):
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + own.sizes[window], -1)
                    for t, w in np.unique(np.stack([text, window], axis=1), axis=0).tolist():
                        items[t].update(own.items[own.item_start[w]:own.item_start[w + 1]])
                hits = np.flatnonzero(np.cumsum(edges[:-1]))
                bounds = np.searchsorted(hits, begin)
                local = hits - np.repeat(begin[:-1], np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, texts), batch["text_hash"].slice(row, texts), pa.array(np.diff(begin)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(local.astype(np.int32))),
                     pa.array([sorted(i for i in found if i is not None) for found in items], pa.list_(pa.string()))],
                    names=["doc_id", "text_hash", "n_words", "hits", "items"])

    return map_texts(documents, mark, "doc_id long, text_hash long, n_words long, hits array<int>, items array<string>")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """doc_id, n_words, hits and items for every row of ``documents`` (doc_id, text).

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z count as lower case.  ``hits``
    has the places (from 0) of the document's words that lie in any occurrence of ``window`` consecutive words of an item
    of ``benchmark`` (item_id, text), or of all words of a shorter item; ``items`` has the ids of those items as strings,
    sorted.  Null and wordless texts have no words and no hits, and such items match nothing.  Repeated rows are answered
    each for itself.  A passage of an item without an id still counts as hit.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    windows = stored(item_windows(benchmark, window), "benchmark-windows")
    blocks = -(-windows.count() // block_windows)
    if not blocks:
        windows, blocks = windows.limit(0), 1
    parts = []
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(blocks)) == block).toArrow()
        own = Windows.of(rows, window)
        parts.append(_marked(documents, Matcher(own, *_rarest(documents, own))))
    if len(parts) == 1:
        return parts[0].drop("text_hash")
    # Equal rows have equal answers, so each block's answers are merged once and then given to every copy.
    merged = reduce(DataFrame.unionAll, parts).groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("copies"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "n_words", "hits", "items")
