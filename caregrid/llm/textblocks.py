"""Vectorised text features over Arrow string columns.

Texts are handled as blocks of concatenated UTF-8 bytes, so one numpy call
serves many documents and memory follows the block size, not the batch size.
Words are maximal runs of bytes other than space and \\t..\\r; ASCII capitals
count as lower case when words are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_CODES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK_BYTES, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about BLOCK_BYTES; null texts are empty.

    A single longer text forms a block of its own.
    """
    column = column.cast(pa.large_string())
    column = pc.fill_null(column, "") if column.null_count else column
    if not len(column):
        return
    _, bounds, content = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def _piece_words(data: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1] | fresh[1:]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    sums = np.add.reduceat(_CODES[data] * _POWERS[:len(data)], starts)
    return starts, mix(sums * _INVERSES[starts])


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of a block's word starts, and where each text's words begin among them."""
    first = ~_SPACE[data]
    begins = first.copy()
    begins[1:] &= ~first[:-1]
    fresh = offsets[:-1][offsets[:-1] < len(data)]
    begins[fresh] = first[fresh]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a block's words in order, and where each text's words begin (one more entry than texts)."""
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets[:-1]] = True
    at, starts, hashes = 0, [], []
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        if stop < len(data):  # a long text is cut where white space allows it
            gaps = np.flatnonzero(_SPACE[data[at:stop]])
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:  # one word longer than a block
                rest = _SPACE[data[stop:]]
                stop = stop + int(rest.argmax()) if rest.any() else len(data)
                starts.append(np.array([at]))
                hashes.append(np.array([xxhash.xxh64_intdigest(_LOWER[data[at:stop]].tobytes())], dtype=np.uint64))
                at = stop
                continue
        s, h = _piece_words(data[at:stop], fresh[at:stop])
        starts.append(s + at)
        hashes.append(h)
        at = stop
    if not starts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    words, begin = word_hashes(data, offsets)
    whole = words * np.uint64(0x9E3779B97F4A7C15 | 1)
    for k in range(1, size):
        whole[:-k] = mix(whole[:-k]) + words[k:] * np.uint64(2 * k + 0xC2B2AE3D27D4EB4F)
    for a, b in zip(begin[:-1], begin[1:]):
        if b - a >= size:
            yield np.unique(whole[a:b - size + 1])
        elif b > a:
            h = np.uint64(b - a)
            for w in words[a:b]:
                h = mix(np.array([h ^ w]))[0]
            yield np.array([h], dtype=np.uint64)
        else:
            yield words[:0]


def byte_trigrams(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The three bytes from each position as one 24-bit number; zero where they would leave the text."""
    data = (_LOWER[data] if fold_case else data).astype(np.uint32)
    grams = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        grams[:-2] = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    for back in (1, 2):
        ends = offsets[1:] - back
        grams[ends[ends >= offsets[:-1]]] = 0
    return grams
