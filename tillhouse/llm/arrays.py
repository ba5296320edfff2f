"""Ragged arrays stored as flat values plus offsets, with conversion to and from Arrow binary columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets are 64-bit."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        """Build a ragged array from one or more rows."""
        return cls(np.concatenate(rows), sizes_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Read a binary or string column as rows of ``dtype`` values. Nulls become empty rows."""
        binary = column.cast(pa.large_binary()).fill_null(b"")
        binary = (
            binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
        )
        if len(binary) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        return self._cells().cast(pa.binary())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in that order."""
        return Ragged.from_binary(self._cells().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row. Expects one number or boolean per value."""
        sums = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def _cells(self) -> pa.Array:
        offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(len(indices))
    return indices


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct keys and the indices at which each occurs, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    starts = np.flatnonzero(run_starts(sorted_keys))
    return sorted_keys[starts], Ragged(order, np.append(starts, len(keys)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits
