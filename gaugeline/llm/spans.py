"""Vectorised words and word hashes of whole Arrow text columns.

A word is a maximal run of bytes of one class, so a 256-entry table defines it. Texts
are read in blocks cut between words: memory follows the block (or the longest word),
not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of many spans of one symbol array from a single running sum."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, BLOCK + 1024)
            up, down = np.full(size, _STEP), np.full(size, _STEP_INVERSE)
            up[0] = down[0] = 1
            self._up, self._down = np.cumprod(up), np.cumprod(down)
        return self._up, self._down

    def __call__(self, symbols: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Hashes of each group of spans, given as arrays of starts and ends."""
        up, down = self._powers(len(symbols) + 1)
        total = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=total[1:])
        return [mix((total[ends] - total[starts]) * down[starts]) for starts, ends in spans]


HASH = SpanHasher()


def byte_class(pattern_bytes: set[int]) -> np.ndarray:
    """Boolean table of the bytes that belong to words."""
    table = np.zeros(256, bool)
    table[sorted(pattern_bytes)] = True
    return table


#: Everything but blanks, and everything but ASCII punctuation and controls.
NOT_BLANK = byte_class(set(range(256)) - {32, *range(9, 14)})
ALPHANUMERIC = byte_class({*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)})
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)[LOWER]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, table: np.ndarray, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, A-Z lower-cased, and each row's offsets in them.

    For each length in ``heads`` a further array has the hashes of the words' first bytes.
    """
    data, offsets = text_bytes(column)
    counts, at = np.zeros(len(column), np.int64), 0
    hashes = [[np.zeros(0, np.uint64)] for _ in range(1 + len(heads))]
    borders = offsets[1:-1]
    while at < len(data):
        end = _cut(data, table, at, offsets)
        block, inside = data[at:end], table[data[at:end]]
        cut = borders[np.searchsorted(borders, at, "right"): np.searchsorted(borders, end)] - at
        before = np.concatenate(([False], inside[:-1]))
        before[cut] = False
        after = np.concatenate((inside[1:], [False]))
        after[cut - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        found = HASH(_SYMBOLS[block], (starts, ends), *((starts, np.minimum(starts + n, ends)) for n in heads))
        for kept, new in zip(hashes, found, strict=True):
            kept.append(new)
        rows = np.searchsorted(offsets, starts + at, "right") - 1
        counts += np.bincount(rows, minlength=len(column))
        at = end
    first, *rest = (np.concatenate(x) for x in hashes)
    return first, np.concatenate(([0], np.cumsum(counts))), *rest


def _cut(data: np.ndarray, table: np.ndarray, at: int, offsets: np.ndarray) -> int:
    """End of the block that begins at ``at``: a place where no word goes on."""
    end = at + BLOCK
    while end < len(data):
        stop = offsets[np.searchsorted(offsets, end)]
        gaps = np.flatnonzero(~table[data[end: min(end + BLOCK, stop)]])
        if len(gaps):
            return end + int(gaps[0])
        if stop <= end + BLOCK:
            return int(stop)
        end += BLOCK
    return len(data)


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and each row's offsets in them.

    A row of fewer words, but not none, has one run of all its words.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)
    whole = np.repeat(np.minimum(lengths, size), counts)
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for i in range(size):
        total = total * _STEP + np.where(whole > i, padded[starts + i], np.uint64(i))
    return mix(total), bounds


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and the rows' new offsets."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    ordered = np.empty_like(values)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        ordered[a:b] = np.sort(values[a:b])
    fresh = np.ones(len(values), bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]) | (rows[1:] != rows[:-1])
    counts = np.bincount(rows[fresh], minlength=len(offsets) - 1)
    return ordered[fresh], np.concatenate(([0], np.cumsum(counts)))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one take about ``most`` bytes."""
    for batch in batches:
        text = batch.column(column)
        _, offsets = text_bytes(text)
        at = 0
        while at < len(text):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
