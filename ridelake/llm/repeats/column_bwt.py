"""Column-wise suffix sorting of a string collection (BCR; Bauer, Cox and Rosone, 2013).

Step ``j`` inserts the length-``j`` suffix of every string that is long enough. The partial result
is stored in a file with one entry per suffix: the preceding symbol (the collection's
Burrows-Wheeler transform, BWT), the longest common prefix (LCP) length with the previous entry, and
the start position. Each step scans that file once and writes the next one, recording the few
entries needed to compute the next step's insertion positions.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from ridelake.llm.common.ragged import Ragged, run_start_mask, prefix_sums

BLOCK_ENTRIES = 1 << 15

ENTRY = np.dtype([("before", "<i4"), ("common", "<i4"), ("suffix", "<i4")])
# Sentinel used as the preceding symbol of a suffix that spans its entire string.
START = 0

_RAW_ENTRY = np.dtype((np.void, ENTRY.itemsize))
_UNLIMITED = np.iinfo(np.int32).max


@dataclass(frozen=True)
class _ColumnInsertions:
    """One step's new entries, their ascending positions, and each one's LCP with its successor."""

    entries: np.ndarray
    places: np.ndarray
    common_with_next: np.ndarray


def sorted_suffixes(strings: Ragged, scratch_uri: str) -> np.ndarray:
    """Return an :data:`ENTRY` per non-empty suffix, in sorted order. Symbols must be positive.

    ``suffix`` is an index into ``strings.values``. Equal suffixes keep the order of their strings.
    Temporary files are written to a new folder under ``scratch_uri``, which is deleted afterwards.
    """
    file_system, parent = FileSystem.from_uri(scratch_uri)
    temp_folder = f"{parent}/{uuid.uuid4().hex}"
    file_system.create_dir(temp_folder)
    try:
        return _insert_columns(strings, file_system, temp_folder)
    finally:
        file_system.delete_dir(temp_folder)


def _insert_columns(
    strings: Ragged, file_system: FileSystem, folder: str
) -> np.ndarray:
    ends = strings.offsets[1:][strings.lengths > 0]
    prev_symbols = np.concatenate([[START], strings.values])
    prev_symbols[strings.offsets] = START
    # Suffixes are bucketed by first symbol. Empty suffixes sort first, in bucket 0.
    bucket_sizes = np.zeros(strings.values.max(initial=0) + 1, np.int64)
    bucket_sizes[0] = len(ends)

    zero_lcp = np.zeros(len(ends), np.int32)
    empty_suffixes = _make_entries(strings.values[ends - 1], zero_lcp, ends)
    column = _ColumnInsertions(empty_suffixes, np.arange(len(ends)), zero_lcp)
    step = 0
    file_system.open_output_stream(f"{folder}/{step}").close()
    while len(column.entries):
        counts = np.bincount(column.entries["before"], minlength=len(bucket_sizes))
        counts[START] = 0
        bucket_sizes += counts
        occurrences = _SymbolOccurrences(counts > 0)
        with (
            file_system.open_input_stream(f"{folder}/{step}") as source,
            file_system.open_output_stream(f"{folder}/{step + 1}") as sink,
        ):
            for block in _merged_blocks(source, column):
                sink.write(block.view(np.uint8))
                occurrences.read(block)
        file_system.delete_file(f"{folder}/{step}")
        column = occurrences.next_column(
            column, prefix_sums(bucket_sizes), prev_symbols
        )
        step += 1

    with file_system.open_input_stream(f"{folder}/{step}") as result_file:
        return np.frombuffer(result_file.readall(), ENTRY)[len(ends) :]


def _make_entries(
    before: np.ndarray, common: np.ndarray, suffix: np.ndarray
) -> np.ndarray:
    entries = np.empty(len(suffix), ENTRY)
    entries["before"], entries["common"], entries["suffix"] = before, common, suffix
    return entries


def _merged_blocks(
    source: pa.NativeFile, column: _ColumnInsertions
) -> Iterator[np.ndarray]:
    """Merge the entries of ``column`` into those of ``source`` and yield the result in blocks."""
    start, successors = 0, column.places + 1
    while True:
        bounds = [start, start + BLOCK_ENTRIES]
        inserts = slice(*np.searchsorted(column.places, bounds))
        n_new = inserts.stop - inserts.start
        existing = np.frombuffer(
            source.read((BLOCK_ENTRIES - n_new) * ENTRY.itemsize), _RAW_ENTRY
        )
        if not len(existing) + n_new:
            return
        positions = column.places[inserts] - start - np.arange(n_new)
        block = np.insert(
            existing, positions, column.entries[inserts].view(_RAW_ENTRY)
        ).view(ENTRY)

        # Update the LCP of each entry that now follows an inserted one; it can never decrease.
        changed = slice(*np.searchsorted(successors, [start, start + len(block)]))
        block["common"][successors[changed] - start] = column.common_with_next[changed]
        yield block
        start += BLOCK_ENTRIES


class _SymbolOccurrences:
    """Collect the BWT occurrences of the selected symbols while a file is being written.

    Each occurrence is recorded with its LCP with the previously recorded one.
    """

    def __init__(self, symbol_mask: np.ndarray) -> None:
        self._is_wanted = symbol_mask
        self._places = []
        self._symbols = []
        self._common = []
        self._n_read = 0
        self._common_since_note = _UNLIMITED

    def read(self, block: np.ndarray) -> None:
        matches = np.flatnonzero(self._is_wanted.take(block["before"]))
        lcp = np.append(block["common"], np.int32(_UNLIMITED))
        lcp[0] = min(lcp[0], self._common_since_note)
        lcp = np.minimum.reduceat(lcp, np.concatenate([[0], matches + 1]))
        self._places.append(self._n_read + matches)
        self._symbols.append(block["before"][matches])
        self._common.append(lcp[:-1])
        self._n_read, self._common_since_note = self._n_read + len(block), lcp[-1]

    def next_column(
        self,
        column: _ColumnInsertions,
        bucket_starts: np.ndarray,
        prev_symbols: np.ndarray,
    ) -> _ColumnInsertions:
        """Extend each suffix in ``column`` with its preceding symbol (LF mapping).

        Suffixes with the same first symbol are ordered by their tails, so a new suffix's
        neighbours come from the entries nearest to its tail that have the same BWT symbol.
        """
        positions = np.concatenate(self._places)
        symbols = np.concatenate(self._symbols)
        can_extend = column.entries["before"] != START
        tails = np.full(len(positions), -1)
        tail_indices = np.searchsorted(positions, column.places[can_extend])
        tails[tail_indices] = column.entries["suffix"][can_extend]

        sorted_keys = np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols)))
        symbols = sorted_keys >> 32
        order = sorted_keys & 0xFFFFFFFF
        inserts = np.flatnonzero(tails[order] >= 0)
        ranks = inserts - np.searchsorted(symbols, symbols[inserts])

        same_symbol_as_prev = np.append(~run_start_mask(symbols), False)
        right = np.concatenate([inserts, inserts + 1])
        has_prev = same_symbol_as_prev[right]
        lcp = np.zeros(len(right), np.int32)
        lcp[has_prev] = 1 + _range_minima(
            np.concatenate(self._common),
            order[right[has_prev] - 1] + 1,
            order[right[has_prev]] + 1,
        )

        suffixes = tails[order[inserts]] - 1
        entries = _make_entries(prev_symbols[suffixes], lcp[: len(inserts)], suffixes)
        return _ColumnInsertions(
            entries, bucket_starts[symbols[inserts]] + ranks, lcp[len(inserts) :]
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer non-empty range minimum queries, each from two overlapping power-of-two ranges."""
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        width = 1 << level
        queries = np.flatnonzero(levels == level)
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima
