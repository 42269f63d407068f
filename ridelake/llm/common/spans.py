"""Half-open intervals within the rows of a batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: long, end: long>>"

_ROW_STRIDE = 1 << 32


@dataclass(frozen=True)
class Spans:
    """A batch of spans, where span ``i`` covers ``[starts[i], ends[i])`` in row ``rows[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Spans":
        """Build spans from a :data:`SPANS_TYPE` column, treating nulls as empty lists."""
        column = column.fill_null(pa.scalar([], column.type))
        starts, ends = (field.to_numpy() for field in column.flatten().flatten())
        return cls(pc.list_parent_indices(column).to_numpy(), starts, ends)

    def __add__(self, other: "Spans") -> "Spans":
        return Spans(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.starts, other.starts]),
            np.concatenate([self.ends, other.ends]),
        )

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans and return them in sorted order."""
        if not len(self.rows):
            return self
        row_offsets = self.rows.astype(np.int64) * _ROW_STRIDE
        starts = np.sort(row_offsets + self.starts)
        ends = np.sort(row_offsets + self.ends)
        has_gap = starts[1:] > ends[:-1]
        rows, starts = np.divmod(starts[np.r_[True, has_gap]], _ROW_STRIDE)
        return Spans(rows, starts, ends[np.r_[has_gap, True]] % _ROW_STRIDE)

    def covered(self, n_rows: int) -> np.ndarray:
        """Return the total span length for each row."""
        return np.bincount(self.rows, self.ends - self.starts, n_rows).astype(np.int64)

    def outside(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the values not covered by any span, given the row ``offsets``.

        The spans must already be merged.
        """
        boundaries = (
            np.column_stack([self.starts, self.ends]) + offsets[self.rows, None]
        )
        lengths = np.diff(boundaries.ravel(), prepend=0, append=offsets[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

    def to_lists(self, n_rows: int) -> pa.Array:
        """Convert to a :data:`SPANS_TYPE` column. The spans must already be sorted."""
        offsets = np.searchsorted(self.rows, np.arange(n_rows + 1))
        fields = [pa.array(self.starts, pa.int64()), pa.array(self.ends, pa.int64())]
        spans = pa.StructArray.from_arrays(fields, ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
