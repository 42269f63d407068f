"""Split texts into segments so that identical windows always get the same partition key.

A window is a fixed number of consecutive units (words or bytes). Its *anchor* is the n-gram inside
it with the smallest hash (a minimizer; Roberts et al., 2004). The anchor depends only on the
window's content, so identical windows have the same anchor at the same offset. Adjacent windows
usually share an anchor, and together form one segment. Every window of a text belongs to exactly
one segment, and a segment contains only the windows assigned to it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ridelake.llm.common.ragged import Ragged, concat_ranges, find_runs
from ridelake.llm.common.tasks import Columns
from ridelake.llm.common.words import ngram_hashes, split_words

# ``lead`` is the anchor's offset in the segment and ``start`` is the segment's offset in its text,
# both in units. In a periodic region, consecutive identical segments are collapsed into one row;
# ``drift`` is the distance in units from the first to the last of them.
SEGMENTS_SCHEMA = "text_key binary, key long, lead int, start int, drift int, byte_start int, n_bytes int"
PIECES_SCHEMA = "text_key binary, key long, lead int, start int, drift int, copies long, text binary"

_FAN_OUT = 8
_POSITION_BITS = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``size`` words or bytes, partitioned by n-grams of ``anchor_size``."""

    size: int
    anchor_size: int
    of_words: bool

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_size <= self.size:
            raise ValueError(
                "a window must hold its anchor, and the anchor at least one unit"
            )

    @property
    def n_offsets(self) -> int:
        return self.size - self.anchor_size + 1

    def segments(self, batch: pa.RecordBatch) -> Columns:
        """Return the keys and positions of each text's segments as :data:`SEGMENTS_SCHEMA`."""
        texts = Ragged.of_texts(batch["text"])
        units = _Units(texts, self.of_words)
        symbols = units.symbols
        hashes = ngram_hashes(symbols.values, self.anchor_size)
        windows = concat_ranges(
            symbols.offsets[:-1], np.maximum(symbols.lengths - self.size + 1, 0)
        )
        anchors = _leftmost_minima(hashes, self.n_offsets)[windows]

        run_starts, n_windows = find_runs(anchors)
        starts = windows[run_starts]
        anchors = anchors[run_starts]
        ends = starts + n_windows + self.size - 1
        retained, drifts = _collapse_periods(symbols, starts, ends, hashes[anchors])
        starts = starts[retained]
        ends = ends[retained]
        anchors = anchors[retained]

        rows = symbols.rows_at(starts)
        byte_starts, byte_ends = units.byte_ranges(starts, ends)
        return {
            "text_key": batch["text_key"].take(rows),
            "key": hashes[anchors].view(np.int64),
            "lead": anchors - starts,
            "start": starts - symbols.offsets[rows],
            "drift": drifts,
            "byte_start": byte_starts - texts.offsets[rows],
            "n_bytes": byte_ends - byte_starts,
        }

    def refinements(self) -> list[int]:
        """Return decreasing band sizes for :meth:`refine`; each divides the previous one."""
        bands, band = [], 1
        while band < self.n_offsets:
            bands.append(band)
            band *= _FAN_OUT
        return bands[::-1]

    def refine(self, batch: pa.RecordBatch, band: int) -> Columns:
        """Split :data:`PIECES_SCHEMA` rows into pieces of at most ``band`` windows and re-key them.

        Windows whose anchor offsets fall in the same band overlap beyond the anchor, so hashing the
        whole overlap gives a more selective key. With a band of 1, the entire window is hashed.
        """
        texts = Ragged.of_texts(batch["text"])
        units = _Units(texts, self.of_words)
        symbols = units.symbols
        max_offsets = batch["lead"].to_numpy().astype(np.int64)
        min_offsets = max_offsets - (symbols.lengths - self.size)
        n_bands = max_offsets // band - min_offsets // band + 1
        rows = np.repeat(np.arange(len(texts)), n_bands)
        low = concat_ranges(min_offsets // band, n_bands) * band
        high = np.minimum(low + band, self.n_offsets) - 1

        anchors = symbols.offsets[rows] + max_offsets[rows]
        starts = anchors - np.minimum(high, max_offsets[rows])
        ends = anchors - np.maximum(low, min_offsets[rows]) + self.size
        seeds = batch["key"].to_numpy().view(np.uint64)[rows] ^ low.astype(np.uint64)
        overlaps = zip(
            (anchors - low).tolist(),
            (anchors - high + self.size).tolist(),
            seeds.tolist(),
        )
        keys = [
            xxhash.xxh3_64_intdigest(symbols.values[a:b], seed)
            for a, b, seed in overlaps
        ]

        content = texts.values.tobytes()
        byte_ranges = zip(
            *(bounds.tolist() for bounds in units.byte_ranges(starts, ends))
        )
        return {
            **{
                name: batch[name].take(rows) for name in ("text_key", "drift", "copies")
            },
            "key": np.array(keys, np.uint64).view(np.int64),
            "lead": anchors - starts,
            "start": batch["start"].to_numpy()[rows] + starts - symbols.offsets[rows],
            "text": [content[start:end] for start, end in byte_ranges],
        }


class _Units:
    """A batch's words or bytes as integer symbols, with a mapping back to byte offsets."""

    def __init__(self, texts: Ragged, of_words: bool) -> None:
        self._words = split_words(texts) if of_words else None
        self.symbols = self._words.hashes() if of_words else texts

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._words is None:
            return starts, ends
        return self._words.starts[starts], self._words.ends[ends - 1]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes & ~_POSITION_BITS
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_BITS).view(np.int64)


def _collapse_periods(
    symbols: Ragged, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse runs of identical overlapping segments; return each run's first index and drift.

    Otherwise, a text of one repeated character would produce a segment for every window.
    """
    is_duplicate = np.zeros(len(starts) + 1, bool)
    candidates = np.flatnonzero((keys[1:] == keys[:-1]) & (starts[1:] < ends[:-1]))
    if len(candidates):
        content = symbols.values.tobytes()
        width = symbols.values.itemsize
        offsets = (
            starts[candidates],
            ends[candidates],
            starts[candidates + 1],
            ends[candidates + 1],
        )
        matches = (
            content[a:b] == content[c:d]
            for a, b, c, d in zip(*(x * width for x in offsets))
        )
        is_duplicate[candidates + 1] = np.fromiter(matches, bool, len(candidates))
    run_bounds = np.flatnonzero(~is_duplicate)
    return run_bounds[:-1], starts[run_bounds[1:] - 1] - starts[run_bounds[:-1]]
