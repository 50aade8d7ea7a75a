"""Words of whole texts as 64-bit hashes, computed for a batch of texts at a time with numpy.

A word is a maximal run of bytes that are no separator; A-Z count as a-z.
The hash of a word is a polynomial in its bytes modulo 2**64, read from running
sums over the batch, so no word becomes a Python object. Equal words have equal
hashes everywhere; different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII characters that are neither letters nor digits, for callers that want bare words.
PUNCTUATION = bytes(c for c in range(0x80) if not chr(c).isalnum())

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def breaks(separators: bytes) -> np.ndarray:
    """A table that is True at the separators."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


AT_SPACES = breaks(SPACES)
AT_PUNCTUATION = breaks(PUNCTUATION)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(16, n.bit_length())
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def text_slices(column: pa.Array, max_bytes: int = 500_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, UTF-8 bytes, byte offsets) of limited size.

    A null text is empty. A text longer than the limit makes a slice of its own.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = AT_SPACES):
    """First and last byte of every word, and where each text's words begin in that list."""
    inside = ~separators[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begin[heads], last[tails] = inside[heads], inside[tails]
    begin, last = np.flatnonzero(begin), np.flatnonzero(last)
    return begin, last, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = AT_SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin in that list (one more entry than texts)."""
    begin, last, firsts = word_bounds(data, offsets, separators)
    if not len(begin):
        return np.zeros(0, np.uint64), firsts
    power, inverse = _power_tables(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[data] * power[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[last + 1] - sums[begin]) * inverse[begin]), firsts


def shingle_sets(words: np.ndarray, firsts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles.

    A text with fewer than ``size`` words is one shingle of all of them; one without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total += words[i:i + len(total)] * factors[i]
    total = mix(total)
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - first >= size:
            found = np.sort(total[first:end - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            few = words[first:end]
            yield mix((few * factors[:len(few)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(few)))[:len(few)]
