"""Variable-length rows, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def iter_row_spans(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``max_values`` values or a single row."""
    start = 0
    while start < len(offsets) - 1:
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        offsets = sizes_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(
            np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
        )

    @classmethod
    def of_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Convert an Arrow list array. Null lists become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def stack(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        if not arrays:
            return cls.of_lists([])
        sizes = np.concatenate([array.sizes for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def sums(self) -> np.ndarray:
        return np.bincount(self.owners(), self.values, len(self)).astype(np.float64)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def appended(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to every row."""
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            sizes_to_offsets(self.sizes + 1),
        )

    def lagged(self, fill_value: int) -> RaggedArray:
        """Lag values by one within each row, using ``fill_value`` for the first position."""
        shifted = np.roll(self.values, 1)
        shifted[self.offsets[:-1][self.sizes > 0]] = fill_value
        return self.holding(shifted)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        sizes = self.offsets[1:][row_indices] - starts
        offsets = sizes_to_offsets(sizes)
        source_indices = np.repeat(starts - offsets[:-1], sizes)
        source_indices += np.arange(offsets[-1])
        return RaggedArray(self.values[source_indices], offsets)

    def expanded(self, lookup_table: RaggedArray) -> RaggedArray:
        """Replace each value ``i`` with the values of ``lookup_table[i]``."""
        gathered = lookup_table.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def part(self, row_slice: slice) -> RaggedArray:
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
