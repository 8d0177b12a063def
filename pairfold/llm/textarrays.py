"""Words and word hashes of whole Arrow text columns, as numpy arrays.

Tasks that look at every word of a corpus work on the UTF-8 bytes of a batch
at once. A slice of documents is read as one byte array, word borders come
from a 256-entry table, and a word's 64-bit hash is a difference of two
running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Bytes of text held as arrays at a time; a longer document is one slice of its own."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~_SPACE
"""Word bytes where words are separated by white space only."""

ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Word bytes where words hold ASCII letters and digits, and all non-ASCII characters."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]  # A-Z count as a-z


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_BASE, 0), _powers(_INVERSE, 0)]


def _tables(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _POWERS[:] = [_powers(_BASE, size), _powers(_INVERSE, size)]
    return _POWERS


@dataclass
class Slice:
    """Consecutive documents of a batch as one byte array."""

    first: int
    """Position of the first document in the batch."""
    data: np.ndarray
    offsets: np.ndarray
    """Where each document begins in ``data``, and the end of the last one."""

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """All words of a slice, in order."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Document i has the words bounds[i] .. bounds[i + 1]."""


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow string column in slices of about ``most`` bytes; null is empty."""
    column = column.cast(pa.large_string()).fill_null("") if column.null_count else column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield Slice(at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        at = to


def words(part: Slice, table: np.ndarray) -> Words:
    """Maximal runs of the bytes that ``table`` marks; no word crosses documents."""
    inside = table[part.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = part.offsets[:-1][part.offsets[:-1] < len(part.data)]
    begins[edges] = inside[edges]
    edges = part.offsets[1:][part.offsets[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, part.offsets))


def word_hashes(part: Slice, found: Words, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case``, words that differ only in the case of A-Z get the same."""
    power, inverse = _tables(len(part.data) + 1)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[part.data] * power[:len(part.data)], out=sums[1:])
    return mix((sums[found.ends] - sums[found.starts]) * inverse[found.starts])


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive words, by its first word."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * _BASE + hashes[k:k + count]
    return mix(out + np.uint64(width))


class WindowHashes:
    """Hashes of any stretch of a growing sequence of word hashes, in constant time each."""

    def __init__(self):
        self.sums = np.zeros(1, np.uint64)

    def __len__(self) -> int:
        return len(self.sums) - 1

    def append(self, hashes: np.ndarray) -> None:
        power, _ = _tables(len(self) + len(hashes))
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(hashes * power[len(self):len(self) + len(hashes)])])

    def of(self, starts: np.ndarray, width: int) -> np.ndarray:
        """The hash of the ``width`` words from each start on."""
        _, inverse = _tables(len(self))
        return (self.sums[starts + width] - self.sums[starts]) * inverse[starts]
