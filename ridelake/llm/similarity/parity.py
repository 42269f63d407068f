"""Parity sketches of sets: each element flips the bit selected by its hash.

An element shared by two sets flips the same bit in both. The Hamming distance between sketches is
therefore at most the size of the sets' symmetric difference, which a similarity threshold bounds.

Sketches are used at two widths. The *wide* sketch has one bit per 64-bit hash. It is split into more
parts than similar sets can differ in, so by the pigeonhole principle they match on at least one. A
part is represented by its *signature*, which is derived from the XOR of its set bit positions.
The *folded* sketch has a few bits per element and is used to compute Hamming distances.

The number of parts scales with set size. Sizes are grouped into bands between powers of two, and
each pair of sets is matched in the band of the smaller set.
"""

from dataclasses import dataclass

import numpy as np

from ridelake.llm.common.ragged import Ragged, run_start_mask, prefix_sums
from ridelake.llm.common.words import mix64

# Metadata for a set's sketch in one band: its signature count, and how many signatures must be
# probed to find every similar set, which is the maximum number of differing parts plus one.
SKETCH = np.dtype(
    [("row", "<i8"), ("band", "<i1"), ("n_parts", "<i4"), ("n_probes", "<i4")]
)

_MIN_BAND = 6
_SPARE_PARTS = 128
_FOLDED_BITS_PER_ELEMENT = 4


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are similar if their intersection is at least ``percent`` of their union."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes are still similar."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent


def compute_signatures(
    sets: Ragged, threshold: JaccardThreshold
) -> tuple[np.ndarray, Ragged]:
    """Return a :data:`SKETCH` and its signatures for each non-empty set in each required band.

    Empty parts are omitted because they would match across unrelated sets. If two similar sets
    match only on empty parts, both have fewer parts than probes, so such sketches get a shared
    sentinel signature.
    """
    set_bands = _size_band(sets.lengths)
    n_bands = set_bands - _size_band(threshold.smallest_partner(sets.lengths)) + 1
    rows = np.repeat(np.arange(len(sets)), n_bands * (sets.lengths > 0))
    bands = set_bands[rows] - (np.arange(len(rows)) - np.searchsorted(rows, rows))
    sizes = sets.lengths[rows]
    band_limits = 1 << bands
    max_match_sizes = np.where(
        bands == set_bands[rows], threshold.largest_partner(sizes), band_limits
    )
    n_probes = threshold.max_difference(sizes, max_match_sizes) + 1
    widths = (
        threshold.max_difference(band_limits, threshold.largest_partner(band_limits))
        * 3
        // 2
        + _SPARE_PARTS
    )

    elements = sets.take(rows)
    part_ids = (elements.values >> 32) * np.repeat(
        widths.astype(np.uint64), sizes
    ) >> 32
    is_part_start = run_start_mask(part_ids)
    is_part_start[elements.offsets[:-1]] = True
    part_starts = np.flatnonzero(is_part_start)
    parities = np.bitwise_xor.reduceat(elements.values, part_starts)
    offsets = np.searchsorted(part_starts, elements.offsets)

    is_sparse = np.diff(offsets) < n_probes
    parities = np.insert(parities, offsets[1:][is_sparse], 0)
    n_parts = np.diff(offsets) + is_sparse
    sketches = np.rec.fromarrays([rows, bands, n_parts, n_probes], SKETCH)
    signatures = mix64(parities + np.repeat(bands.astype(np.uint64), n_parts))
    return np.asarray(sketches), Ragged.of_lengths(signatures, n_parts)


def folded_sketches(sets: Ragged) -> Ragged:
    """Return each set's sketch as a power-of-two number of 64-bit words."""
    n_words = (1 << _size_band(sets.lengths)) * _FOLDED_BITS_PER_ELEMENT // 64
    offsets = prefix_sums(n_words)
    rows = sets.owners()
    word_indices = offsets[rows] + (
        (sets.values >> 6).view(np.int64) & (n_words[rows] - 1)
    )
    words = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (sets.values & 63))
    return Ragged(words, offsets)


def fold_to_width(sketches: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold each sketch to ``n_words`` words. The Hamming distance remains a lower bound."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, n_words), axis=1)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(size))`` for each size, with a minimum of ``_MIN_BAND``."""
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)
