"""NumPy building blocks for work inside a task: rows of unequal length, runs and hashing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each integer (SplitMix64). For one seed, no two integers collide."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts when rows of these lengths lie end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_boundaries(marks: np.ndarray) -> np.ndarray:
    """Where each stretch of true marks starts and where it ends, in turn."""
    padded = np.zeros(len(marks) + 2, bool)
    padded[1:-1] = marks
    return np.flatnonzero(padded[1:] != padded[:-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def index_within_run(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand directly before it."""
    places = np.arange(len(values))
    return places - np.maximum.accumulate(np.where(run_start_mask(values), places, 0))


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length that fill one flat array: row i is `values[bounds[i]:bounds[i+1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """A view of a binary column without nulls, whose bytes hold items of type `dtype`."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """The bytes of each row as a binary column."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        """The rows as a list column."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> Self:
        """The given rows, in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return type(self)(
            self.values[concat_ranges(self.bounds[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, keep: np.ndarray) -> Self:
        """The same rows with only the marked values."""
        places = np.flatnonzero(keep)
        return type(self)(self.values[places], np.searchsorted(places, self.bounds))

    def sums(self, dtype=np.int64) -> np.ndarray:
        """The sum of each row; 0 for an empty one."""
        sums = np.zeros(len(self), dtype)
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(
            self.values, self.bounds[:-1][filled], dtype=dtype
        )
        return sums

    def distinct(self) -> Self:
        """The distinct values of each row, ascending."""
        ordered = type(self)(self.values.copy(), self.bounds)
        for row in range(len(self)):
            ordered[row].sort()
        first = run_start_mask(ordered.values)
        first[self.bounds[:-1][self.lengths > 0]] = True
        return ordered.where(first)
