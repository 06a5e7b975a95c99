"""Ragged arrays: variable-length rows in one flat array, for processing a batch of texts without a Python loop."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray | pa.Array
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray | pa.Array, lengths: np.ndarray) -> Ragged:
        """Split ``values`` into consecutive rows of the given lengths."""
        bounds = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return cls(values, bounds)

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> Ragged:
        """Build a ragged array from a list of lists."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.of_lengths(np.fromiter(chain.from_iterable(rows), dtype), lengths)

    @classmethod
    def of_arrow(cls, list_array: pa.Array) -> Ragged:
        """Build a ragged array from a numeric Arrow list array. Null lists become empty rows."""
        return cls.of_lengths(
            list_array.flatten().to_numpy(),
            list_array.value_lengths().fill_null(0).to_numpy(),
        )

    @classmethod
    def singles(cls, values: np.ndarray | pa.Array) -> Ragged:
        """Build a ragged array with one value per row."""
        return cls(values, np.arange(len(values) + 1))

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Build a ragged array in which row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
        bounds = cls.of_lengths(starts, lengths).bounds
        values = np.repeat(starts - bounds[:-1], lengths)
        values += np.arange(len(values))
        return cls(values, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.lengths())

    def holding(self, values: np.ndarray | pa.Array) -> Ragged:
        """Return a ragged array with the same row bounds and the given values."""
        return Ragged(values, self.bounds)

    def take(self, row_indices: np.ndarray) -> Ragged:
        """Select rows by index. Indices may repeat."""
        starts = self.bounds[row_indices]
        value_indices = Ragged.ranges(starts, self.bounds[1:][row_indices] - starts)
        return value_indices.holding(self.values.take(value_indices.values, axis=0))

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean ``mask``, keeping rows that become empty."""
        value_indices = np.flatnonzero(mask)
        return Ragged(
            self.values.take(value_indices), np.searchsorted(value_indices, self.bounds)
        )

    def reduce(self, ufunc: np.ufunc, empty: float = 0) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning ``empty`` for rows with no values."""
        is_nonempty = self.lengths() > 0
        result = np.full((len(self), *self.values.shape[1:]), empty, self.values.dtype)
        result[is_nonempty] = ufunc.reduceat(
            self.values, self.bounds[:-1][is_nonempty], axis=0
        )
        return result

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_structs(self, **fields: np.ndarray | pa.Array) -> pa.Array:
        """Build an Arrow list-of-structs array from ``fields``, using this array's row bounds."""
        return self.holding(
            pa.StructArray.from_arrays(list(fields.values()), list(fields))
        ).to_arrow()
