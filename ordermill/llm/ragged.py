"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized operations across many documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_ids(cls, rows: Sequence[Sequence[int]]) -> Self:
        """Build from Python lists of token ids."""
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), np.int32),
            np.fromiter(map(len, rows), np.int64),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from an Arrow list array. Nulls become empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = binary.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def stack(cls, parts: Sequence[Self]) -> Self:
        """Concatenate the rows of one or more ragged arrays, in order."""
        return cls.of_lengths(
            np.concatenate([p.values for p in parts]),
            np.concatenate([p.lengths for p in parts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer `weights` (one per value) by row. Unsigned sums wrap on overflow."""
        return np.diff(np.cumulative_sum(weights, include_initial=True)[self.offsets])

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        starts = np.ones(len(self.values) + 1, bool)
        starts[1:-1] = self.values[1:] != self.values[:-1]
        starts[self.offsets] = True
        return starts[:-1]

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = type(self)(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(sorted_rows.run_starts())

    def split_at(self, row: int) -> tuple[Self, Self]:
        """Split into the rows before index `row` and the remaining rows."""
        split, cls = self.offsets[row], type(self)
        return cls(self.values[:split], self.offsets[: row + 1]), cls(
            self.values[split:], self.offsets[row:] - split
        )

    def ending_with(self, value: int) -> Self:
        """Return a copy with `value` appended to each row."""
        return self.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def ragged_arange(lengths: np.ndarray) -> Ragged:
    """Return a ragged array where row `i` is `arange(lengths[i])`."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return Ragged.of_lengths(
        np.arange(np.sum(lengths, dtype=np.int64)) - np.repeat(ends - lengths, lengths),
        lengths,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
