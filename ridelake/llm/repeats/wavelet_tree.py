"""A wavelet tree with vectorised rank queries.

Each node splits its symbols evenly by total frequency rather than by alphabet size. Frequent symbols
are therefore near the root, and the tree uses at most two bits per symbol above the sequence's entropy.
"""

import numpy as np

from ridelake.llm.common.ragged import prefix_sums


class BitVector:
    """A packed bit vector with a cumulative popcount for each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = prefix_sums(np.bitwise_count(self._words)).astype(np.uint32)

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ones.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_masks
        )


class WaveletTree:
    """A wavelet tree over a sequence that must contain every symbol from 0 to its maximum.

    An internal node's id is the first symbol of its right subtree, which leaves 0 to mark a leaf.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.n_smaller = prefix_sums(np.bincount(sequence))
        n_symbols = len(self.n_smaller) - 1
        self._children = np.zeros(2 * n_symbols, np.int64)
        self._offsets = np.zeros(n_symbols, np.int64)

        lows, highs = np.array([0]), np.array([n_symbols])
        nodes = self._nodes_of(lows, highs)
        self._root = int(nodes[0])
        levels, n_bits = [], 0
        while len(nodes):
            is_internal = nodes > 0
            sizes = self.n_smaller[highs] - self.n_smaller[lows]
            sequence = sequence[np.repeat(is_internal, sizes)]
            lows = lows[is_internal]
            highs = highs[is_internal]
            nodes = nodes[is_internal]
            sizes = sizes[is_internal]
            self._offsets[nodes] = n_bits + prefix_sums(sizes)[:-1]
            goes_right = sequence >= np.repeat(nodes, sizes)
            levels.append(goes_right)
            n_bits += len(sequence)

            # Stable partition, left children first: each node's symbols stay contiguous and in order.
            sequence = sequence[np.argsort(goes_right, kind="stable")]
            lows = np.concatenate([lows, nodes])
            highs = np.concatenate([nodes, highs])
            slots = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = self._nodes_of(lows, highs)
            self._children[slots] = nodes

        self.bits = BitVector(np.concatenate(levels))
        self._ones_before_node = self.bits.ones_before(self._offsets).astype(np.int64)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = positions.astype(np.int64)
        queries = np.arange(len(symbols) if self._root else 0)
        nodes = np.full(len(queries), self._root)
        positions = ranks[queries]
        while len(queries):
            ones = self.bits.ones_before(self._offsets[nodes] + positions)
            ones = ones - self._ones_before_node[nodes]
            goes_right = symbols >= nodes
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._children[2 * nodes + goes_right]
            if not nodes.all():
                ranks[queries] = positions
                active = np.flatnonzero(nodes)
                queries = queries[active]
                symbols = symbols[active]
                nodes = nodes[active]
                positions = positions[active]
        return ranks

    def _nodes_of(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return the split that best balances frequency in each symbol range, or 0 for a leaf."""
        doubled_midpoints = self.n_smaller[:-1] + self.n_smaller[1:]
        splits = np.searchsorted(
            doubled_midpoints, self.n_smaller[lows] + self.n_smaller[highs]
        )
        return np.where(highs - lows > 1, np.clip(splits, lows + 1, highs - 1), 0)
