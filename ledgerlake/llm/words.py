"""Vectorised hashing of the words, character n-grams and shingles in Arrow text columns.

Texts are taken as UTF-8 bytes in slices of about a megabyte, so a task holds a
few arrays of that length (or of the longest text) whatever the table's size.
A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b"\t\n\x0b\x0c\r "

#: 0 for the separators of words, 1 for all other bytes.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[list(SPACES)] = 0

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def byte_values(lower: bool = True, spaces_equal: bool = False) -> np.ndarray:
    """The number that stands for each byte in a hash; A-Z may count as a-z, all separators as a space."""
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    if spaces_equal:
        values[list(SPACES)] = values[32]
    return values


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor & _MASK, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = (made[0], made[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Slice:
    """Some neighbouring rows: their first row number, bytes, and where each row's bytes start and end."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of rows with about ``limit`` bytes each; a longer text has a slice of its own."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Slice(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def prefix_hash(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a slice's bytes; ``span_hash`` takes the hash of any span from it."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers_to(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * _powers_to(len(prefix))[1][start])


def runs(part: Slice, classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes of one non-zero class, and the number of runs before each row's end.

    With the default classes the runs are the words. A run never crosses a row's end.
    """
    if len(part.data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(part.bounds), np.int64)
    kind = classes[part.data]
    edge = np.empty(len(kind) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[part.bounds] = True
    cuts = np.flatnonzero(edge)
    real = kind[cuts[:-1]] > 0
    start, end = cuts[:-1][real], cuts[1:][real]
    return start, end, np.searchsorted(start, part.bounds)


def word_hashes(part: Slice, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each row's words start and end among them."""
    start, end, rows = runs(part)
    return span_hash(prefix_hash(part.data, values), start, end), rows


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; a shorter text is one shingle, one without words none."""
    n = len(words)
    if n == 0:
        return words
    out = np.zeros(max(1, n - size + 1), np.uint64)
    for k in range(min(size, n)):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return mix(out + np.uint64(min(size, n)))
