"""An FM-index of a collection of sequences (Ferragina and Manzini, 2000).

It stores the Burrows-Wheeler transform in a wavelet tree, along with the suffix tree topology, but
neither the sequences nor their suffix array. Matching statistics follow Ohlebusch et al. (2010).
"""

import numpy as np

from ridelake.llm.common.ragged import Ragged, run_start_mask
from ridelake.llm.repeats.wavelet_tree import BitVector, WaveletTree

_END = 0


class FMIndex:
    """Index rows of symbols from a dense alphabet: every value from 0 to the maximum must occur.

    A match in a row flagged in ``counts_twice`` counts as two occurrences.
    """

    def __init__(self, rows: Ragged, counts_twice: np.ndarray) -> None:
        text = np.insert(rows.values.astype(np.int32) + 1, rows.offsets[1:], _END)
        suffixes, lcp = _sort_suffixes(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._doubles = BitVector(np.repeat(counts_twice, rows.lengths + 1)[suffixes])
        self._common = lcp.astype(np.min_scalar_type(lcp.max()))
        self._wider = _enclosing_intervals(self._common)

    def matching_statistics(self, queries: Ragged, min_count: int = 1) -> Ragged:
        """Return the length of the longest match starting at each position of each query.

        A match must occur at least ``min_count`` times in the index. All queries are scanned
        backwards in lockstep. Each step prepends a symbol to a query's match or, if the result
        would have too few occurrences, truncates the match on the right.
        """
        statistics = np.zeros(len(queries.values), np.int32)
        starts = queries.offsets[:-1]
        positions = queries.offsets[1:] - 1
        lengths = np.zeros(len(queries), np.int64)
        bounds = np.stack([lengths, lengths + self._size])
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            lengths = lengths[active]
            bounds = bounds[:, active]
            next_bounds = self._prepend(queries.values[positions] + 1, bounds)
            weighted_start, weighted_end = next_bounds + self._doubles.ones_before(
                next_bounds
            )
            matches = weighted_end - weighted_start >= min_count
            statistics[positions[matches]] = lengths[matches] + 1
            positions = positions - (matches | (lengths == 0))

            lcp_indices = np.where(
                self._common[bounds[0]] >= self._common[bounds[1]], *bounds
            )
            bounds = np.where(matches, next_bounds, self._wider[:, lcp_indices])
            lengths = np.where(matches, lengths + 1, self._common[lcp_indices])
        return Ragged(statistics, queries.offsets)

    def _prepend(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run one backward search step. An unknown symbol yields an empty interval."""
        n_smaller = self._transform.n_smaller
        is_known = symbols < len(n_smaller) - 1
        symbols = symbols * is_known
        ranks = self._transform.rank(np.tile(symbols, 2), bounds.ravel()).reshape(2, -1)
        return n_smaller[symbols] + ranks * is_known


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the longest common prefix (LCP) array.

    End markers are treated as distinct, so a common prefix never crosses a row boundary.
    The LCP array has one extra entry; its first and last entries are 0.
    """
    size = len(text)
    is_end = text == _END
    keys = np.where(is_end, np.cumsum(is_end), text + np.int64(size))
    suffixes, ranks_by_level = np.argsort(keys), []
    keys = keys[suffixes]
    while not (is_run_start := run_start_mask(keys)).all():
        sorted_ranks = np.cumsum(is_run_start)
        ranks = np.empty(size, np.int32)
        ranks[suffixes] = sorted_ranks
        next_ranks = ranks.take(suffixes + (1 << len(ranks_by_level)), mode="clip")
        ranks_by_level.append(ranks)
        keys = sorted_ranks * (size + 1) + next_ranks
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]

    lcp = np.zeros(size + 1, np.int64)
    inner = lcp[1:-1]
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        inner += (ranks[suffixes[:-1] + inner] == ranks[suffixes[1:] + inner]) * (
            1 << level
        )
    return suffixes, lcp


def _enclosing_intervals(lcp: np.ndarray) -> np.ndarray:
    """Locate each entry's previous and next smaller value; entries of 0 get the array's ends."""
    bounds = np.zeros((2, len(lcp)), np.int32)
    bounds[1] = len(lcp) - 1
    remaining = np.arange(len(lcp), dtype=np.int32)
    for depth in range(int(lcp.max()), 0, -1):
        is_shallower = lcp < depth
        at_depth = np.flatnonzero(~is_shallower)
        deepest = remaining[at_depth]
        remaining = remaining[is_shallower]
        lcp = lcp[is_shallower]
        successors = at_depth - np.arange(len(at_depth))
        bounds[0, deepest], bounds[1, deepest] = (
            remaining[successors - 1],
            remaining[successors],
        )
    return bounds
