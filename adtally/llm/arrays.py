"""Batches of texts and other ragged data as flat numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio, and one from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | Sequence[bytes]) -> RaggedArray:
        """The bytes of each text; a null has none."""
        array = (
            column
            if isinstance(column, pa.Array)
            else pa.array(column, pa.large_binary())
        )
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def flat(self, rows: slice) -> np.ndarray:
        """The values of some consecutive rows."""
        return self.values[self.offsets[rows.start] : self.offsets[rows.stop]]

    def parts(self, budget: int) -> Iterator[tuple[slice, RaggedArray]]:
        """Runs of whole rows with about ``budget`` values, each with its span in ``values``."""
        for rows in iter_batch_slices(self.lengths, budget):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield slice(offsets[0], offsets[-1]), RaggedArray(
                self.flat(rows), offsets - offsets[0]
            )

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def row_starts(self) -> np.ndarray:
        """For each value, where its row begins."""
        return np.repeat(self.offsets[:-1], self.lengths)

    def room(self) -> np.ndarray:
        """For each value, how many of its row are left, itself included."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        totals = np.zeros(len(self.offsets) - 1, dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Each row's memory as one binary value."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to ``budget`` at most; a larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + budget, side="right")) - 1
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Cut a column into runs of about ``budget`` bytes."""
    return iter_batch_slices(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), budget
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal values."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def shift_values(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places earlier (later, if negative), or zero beyond the ends."""
    moved = np.zeros_like(values)
    if by > 0:
        moved[by:] = values[:-by]
    else:
        moved[:by] = values[-by:]
    return moved


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers in which every input bit moves the high bits."""
    mixed = values * np.uint64(_HASH_BASE)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_MIX_MULTIPLIER)
    return mixed


class SpanHashes:
    """Polynomial hashes of any spans of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._prefixes = np.full(len(values) + 1, _HASH_BASE, np.uint64).cumprod()
        self._prefixes[1:] *= values
        self._prefixes.cumsum(out=self._prefixes)
        self._unshift = np.full(
            len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` values from each place that has so many left."""
        return self.between(slice(None, -width), slice(width, None))
