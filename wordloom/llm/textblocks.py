"""Vectorized work on blocks of UTF-8 texts inside Spark tasks.

Arrow hands a task its string column as one byte buffer plus offsets. The
helpers here find words, hash words and hash arbitrary substrings of that
buffer with numpy, so that no Python object is made per word.

Substring hashes are polynomial: with ``v`` a fixed random 64-bit value per
byte and ``P[i]`` the sum of ``v[byte j] * B**j`` for ``j < i`` (modulo
2**64), the substring ``[s, e)`` hashes to ``(P[e] - P[s]) * B**-s``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are processed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

BASE = 0x5851F42D4C957F2D
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def spread(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


BYTE_VALUES = spread(256, 7)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A boolean table over bytes, true inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Word characters when words are separated by ASCII whitespace.
NOT_SPACE = ~byte_class((9, 13), (32, 32))
#: Word characters when only ASCII letters, digits and non-ASCII characters count.
ALPHANUMERIC = byte_class((48, 57), (65, 90), (97, 122), (128, 255))


class Powers:
    """``base ** i`` modulo 2**64 for as many ``i`` as asked for so far.

    Pickles without the values, which tasks compute anew.
    """

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def __reduce__(self):
        return Powers, (self.base,)

    def first(self, n: int) -> np.ndarray:
        known = self.known
        while len(known) < n:
            known = np.concatenate((known, known * np.uint64(pow(self.base, len(known), 1 << 64))))
        if n <= 4 * SLICE_BYTES:
            self.known = known
        return known[:n]


POWERS, INVERSE_POWERS = Powers(BASE), Powers(INVERSE_BASE)


@dataclass
class Texts:
    """Texts of some rows: their bytes end to end, and ``offsets`` of each."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """The texts with A-Z as a-z."""
        return Texts(_LOWER[self.data], self.offsets)


def texts_of(column: pa.Array) -> Texts:
    """The texts of a string column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def runs(texts: Texts, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Runs of consecutive texts of about ``max_bytes``; a longer text makes its own."""
    row, offsets = 0, texts.offsets
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        first, last = offsets[row], offsets[stop]
        yield slice(row, stop), Texts(texts.data[first:last], offsets[row:stop + 1] - first)
        row = stop


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Batches cut into runs of rows of about ``max_bytes`` of text."""
    for batch in batches:
        for rows, texts in runs(texts_of(batch.column(column)), max_bytes):
            yield batch.slice(rows.start, rows.stop - rows.start), texts


@dataclass
class Words:
    """Word positions in a block of texts: byte ``starts`` and ``ends``, and
    ``first``, the index of each text's first word (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` inside each text."""
    inside = word_bytes[texts.data]
    edges = np.zeros(len(inside) + 1, np.uint8)
    edges[:-1] = inside
    edges[1:] ^= inside
    bounds = texts.offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(inside))]
    bounds = bounds[inside[bounds - 1] & inside[bounds]] if len(bounds) else bounds
    cuts = np.flatnonzero(edges)
    if len(bounds):  # two texts meet inside what looks like one word
        bounds = bounds[np.concatenate(([True], bounds[1:] != bounds[:-1]))]
        cuts = np.sort(np.concatenate((cuts, bounds, bounds)), kind="stable")
    starts, ends = cuts[::2], cuts[1::2]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``P``: prefix sums from which any substring's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS.first(len(data)), out=sums[1:])
    return sums


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)``; equal strings hash alike anywhere."""
    return (prefix[ends] - prefix[starts]) * INVERSE_POWERS.first(len(prefix))[starts]


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return mix(substring_hashes(prefix_hashes(texts.data), words.starts, words.ends))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive values (crossing texts too)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k:k + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def sums_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each row ``i``."""
    total = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A boolean array of ``size``, true where some ``[start, end)`` covers."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0
