"""Ragged arrays backed by one flat NumPy array, for vectorised processing of text batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes], dtype=np.uint8) -> "Ragged":
        byte_lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        values = np.frombuffer(b"".join(rows), dtype)
        return cls.of_lengths(values, byte_lengths // values.itemsize)

    @classmethod
    def of_texts(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return a ragged array with one row per ``[start, end)`` slice of ``values``."""
        return Ragged.of_lengths(
            self.values[concat_ranges(starts, ends - starts)], ends - starts
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        selected = Ragged.of_texts(self.to_binary().take(row_indices))
        return Ragged(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        rows = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
        return rows.cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def prefix_sums(counts: Sequence[int]) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first entry and any that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal entries."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def python_values(column: pa.Array) -> list:
    """Convert a string or binary column to a list, avoiding ``to_pylist``'s per-value scalars."""
    return column.to_numpy(zero_copy_only=False).tolist()
