"""Words of an Arrow text column as NumPy arrays, one bounded block at a time.

A word is a maximal run of characters that are not ASCII white space.  All
separators are single bytes that never occur inside a multi-byte UTF-8
character, so the work is done on bytes and stays exact for any text.
Operators call `text_blocks` inside `mapInArrow`; a block holds whole texts
and about `block_bytes` of them, so memory does not depend on the size of a
record batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Bytes hashed at a time; small enough for the processor's cache.
SEGMENT = 1 << 15
SPACE = 32
#: Maps every byte to itself and each separator to a space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[9:14] = SPACE
_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end; spans are in order."""
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(out):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + SEGMENT)) - 1)
        low, high = int(starts[a]), int(ends[b - 1])
        power, inverse = _powers(1 << max(SEGMENT, high - low + 1).bit_length())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[low:high]] * power[:high - low], out=sums[1:])
        start = starts[a:b] - low
        out[a:b] = (sums[ends[a:b] - low] - sums[start]) * inverse[start]
        a = b
    return mix(out)


@dataclass
class Words:
    """The words of some consecutive rows of a column."""

    first: int            # the column's row that is row 0 here
    rows: int
    raw: np.ndarray       # the texts' bytes, each text followed by a space
    data: np.ndarray      # the same with folded bytes
    text_ends: np.ndarray  # where in data each text and its space end
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word, always a separator

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.rows), self.counts)

    @property
    def bounds(self) -> np.ndarray:
        """Row r holds the words bounds[r] to bounds[r + 1]."""
        return np.concatenate([[0], np.searchsorted(self.starts, self.text_ends)])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.starts, self.ends)

    def joined(self, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Kept words with one space after each, and where every row ends."""
        starts, ends = (self.starts, self.ends) if keep is None else (self.starts[keep], self.ends[keep])
        step = np.zeros(len(self.data) + 1, dtype=np.int8)
        step[starts] += 1
        step[ends + 1] -= 1
        inside = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
        sizes = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        data = PLAIN[self.data] if keep is None or keep.any() else self.data
        return data[inside], sizes[np.searchsorted(starts, self.text_ends)]


def windows(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of all runs of n words that lie in one row."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    last = len(hashes) - n + 1
    total = np.zeros(last, dtype=np.uint64)
    for k in range(n):
        total *= np.uint64(_STEP)
        total += hashes[k:k + last]
    at = np.flatnonzero(row[:last] == row[n - 1:])
    return at, mix(total[at])


def text_blocks(column: pa.Array, fold: np.ndarray = PLAIN,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The column's texts in blocks; a null text has no words.

    `fold` maps bytes before they are compared and hashed; bytes that it
    maps to a space separate words.
    """
    if not len(column):
        return
    wide = pa.large_binary()
    ended = pc.binary_join_element_wise(column.cast(wide).fill_null(b""), pa.scalar(b"", wide),
                                        pa.scalar(b" ", wide))
    _, offsets, data = ended.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[ended.offset:ended.offset + len(ended) + 1]
    whole = np.frombuffer(data, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1)
        raw = whole[ends[first]:ends[last]]
        part = fold[raw]
        word = part != SPACE
        before = np.concatenate([[False], word[:-1]])
        yield Words(first, last - first, raw, part, ends[first + 1:last + 1] - ends[first],
                    np.flatnonzero(word & ~before), np.flatnonzero(before & ~word))
        first = last
