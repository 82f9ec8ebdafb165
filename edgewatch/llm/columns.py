"""Words, lines and their hashes in Arrow text columns, found over the raw UTF-8 bytes."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_HASH_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES):
    """Cut record batches so that the texts of one piece hold about ``size`` bytes.

    A single text above that size forms a piece of its own, so memory follows
    the longest text and not the number of rows in a batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over their range."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of a fixed odd number and of its inverse, modulo 2**64."""
    ones = np.full((2, size), 1, np.uint64)
    ones[0, 1:], ones[1, 1:] = _BASE, _INVERSE
    return tuple(np.multiply.accumulate(ones, axis=1))


class Spans(NamedTuple):
    """Stretches of a text column: row, first byte, byte after the last, hash of the content."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray


class Texts:
    """A text column as one byte array with row offsets. A null counts as an empty text."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        if len(column):
            offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        else:
            offsets = np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    @classmethod
    def joined(cls, data: bytes, sizes: np.ndarray) -> Texts:
        """Texts that lie end to end in ``data``, with their sizes in bytes."""
        texts = cls.__new__(cls)
        texts.data = np.frombuffer(data, np.uint8)
        texts.offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch that depends on its bytes only, not on its place.

        The stretches come in ascending order and don't overlap. They are
        hashed a part of the bytes at a time, which bounds the memory.
        """
        value, at = np.empty(len(start), np.uint64), 0
        while at < len(start):
            low = start[at]
            to = max(at + 1, int(np.searchsorted(stop, low + _HASH_BYTES, "right")))
            size = int(stop[to - 1] - low)
            power, inverse = powers(max(_HASH_BYTES, 1 << size.bit_length() if size > _HASH_BYTES else 0))
            terms = np.zeros(size + 1, np.uint64)
            np.add(self.data[low : low + size], np.uint64(1), out=terms[1:])
            terms[1:] *= power[:size]
            np.cumsum(terms, out=terms)
            first = start[at:to] - low
            value[at:to] = (terms[stop[at:to] - low] - terms[first]) * inverse[first]
            at = to
        return mix(value + (stop - start).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))

    def _between(self, separator: np.ndarray) -> Spans:
        """The non-empty stretches without a separator; none crosses from one row into the next."""
        inside = ~separator
        filled = self.offsets[:-1] < self.offsets[1:]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first, last = inside.copy(), inside.copy()
        first[1:] &= separator[:-1]
        last[:-1] &= separator[1:]
        first[heads], last[tails] = inside[heads], inside[tails]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        row = np.searchsorted(self.offsets, start, "right") - 1
        return Spans(row, start, stop, self.hashes(start, stop))

    @functools.cached_property
    def words(self) -> Spans:
        """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
        return self._between(_IS_SPACE[self.data])

    @functools.cached_property
    def lines(self) -> Spans:
        """The non-empty lines, split at line feeds only."""
        return self._between(self.data == 0x0A)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.offsets])


def windows(row: np.ndarray, key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions and hashes of all runs of ``size`` neighbours within a row."""
    count = len(key) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = key[:count].copy()
    for step in range(1, size):
        total *= np.uint64(0x9FB21C651E98DF25)
        total += key[step : step + count]
    first = np.flatnonzero(row[:count] == row[size - 1 :])
    return first, mix(total[first])


def covered(count: int, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Flags for the positions that lie in a run of ``size`` starting at one of ``first``."""
    change = np.bincount(first, minlength=count + 1) - np.bincount(first + size, minlength=count + 1)
    return np.cumsum(change)[:count] > 0


def repeated(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share row and key with another entry, and which with an earlier one."""
    joint = mix(key + row.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(joint, kind="stable")
    same = joint[order][1:] == joint[order][:-1]
    later = np.zeros(len(key), bool)
    any_ = np.zeros(len(key), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return any_, later
