"""Vectorised word and shingle hashing over Arrow text columns.

Texts stay UTF-8 bytes: words are the stretches between ASCII white space
(space, tab, line feed to carriage return), and the letters A-Z count as a-z.
Everything here works on one Arrow batch inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
# Bytes hashed at once, so that the 8-byte helper arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 18
# Text handled at once, whatever the size of the Arrow batch.
SLICE_BYTES = 1 << 22

_rng = np.random.default_rng(20240607)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_POWERS = np.array([pow(0xD6E8FEB86659FD93, k, 2**64) for k in range(64)], dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of about ``size`` bytes: first row, bytes, row offsets.

    Null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(BLOCK_BYTES, int(_BASE))
_INVERSES = _powers(BLOCK_BYTES, pow(int(_BASE), -1, 2**64))


def word_spans(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None,
               separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of all words in a slice of texts; ``cuts`` marks bytes that begin another word.

    ``separators`` tells for each of the 256 bytes whether it stands between words.
    """
    word = ~separators[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    if cuts is not None:
        begins |= cuts & word
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = word[edges]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | begins[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches of bytes from ``begins`` to ``ends``, which are in order and don't overlap."""
    out = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        j = max(int(np.searchsorted(ends, begins[i] + BLOCK_BYTES, "right")), i + 1)
        b, e = begins[i:j] - begins[i], ends[i:j] - begins[i]
        # A single stretch longer than a block needs more powers; its inverse is that of place 0.
        powers = _POWERS if e[-1] <= BLOCK_BYTES else _powers(int(e[-1]), int(_BASE))
        sums = np.zeros(e[-1] + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[begins[i]:ends[j - 1]]] * powers[:e[-1]], out=sums[1:])
        out[i:j] = (sums[e] - sums[b]) * _INVERSES[b]
        i = j
    return mix64(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more at the end)."""
    begins, ends = word_spans(data, offsets, separators=separators)
    return span_hashes(data, begins, ends), np.searchsorted(begins, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` consecutive words."""
    n = len(words) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        total += words[k:k + n] * _SHINGLE_POWERS[k]
    return mix64(total)


def shingle_hashes_at(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The ``shingle_hashes`` of the stretches that begin at ``starts`` only."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        total += words[starts + k] * _SHINGLE_POWERS[k]
    return mix64(total)


def shingle_sets(column: pa.Array, size: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        shingles = shingle_hashes(words, size)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(shingles[a:b - size + 1])
            else:
                yield shingle_hashes(words[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)
