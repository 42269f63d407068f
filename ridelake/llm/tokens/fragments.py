"""Cached tokenisation that encodes each distinct text fragment once.

A fragment is a span of text, typically a word, whose boundaries no token crosses. Most words in a
corpus are repeats, and a cache lookup is an order of magnitude cheaper than rerunning the merges.
"""

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from ridelake.llm.common.ragged import Ragged, python_values

_MAX_FRAGMENT_BYTES = 32


class FragmentEncoder:
    """Encodes texts fragment by fragment, calling ``encode_uncached`` for cache misses.

    ``can_merge[x, y]`` is true if adjacent bytes ``x`` and ``y`` must stay in the same fragment.
    Multi-byte characters are never split. Up to ``capacity`` short fragments are cached, at about
    150 bytes each.
    """

    def __init__(
        self,
        can_merge: np.ndarray,
        encode_uncached: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 1_000_000,
    ) -> None:
        can_split = ~can_merge
        can_split[:, 0x80:0xC0] = False
        self._is_cut = can_split.ravel()
        self._encode_new = encode_uncached
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text as 32-bit integers."""
        content = texts.values
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._is_cut[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[texts.offsets] = True
        fragments = Ragged(content, np.flatnonzero(is_boundary))

        encoded = fragments.to_binary().dictionary_encode()
        tokens = self._look_up(encoded.dictionary).take(encoded.indices)
        first_fragment_indices = np.searchsorted(fragments.offsets, texts.offsets)
        return Ragged(tokens.values, tokens.offsets[first_fragment_indices])

    def _look_up(self, distinct_fragments: pa.Array) -> Ragged:
        fragments = python_values(distinct_fragments)
        tokens = list(map(self._known.get, fragments))
        cache_misses = [i for i, ids in enumerate(tokens) if ids is None]
        new_tokens = self._encode_new(
            [fragments[i].decode(errors="replace") for i in cache_misses]
        )
        for i, ids in zip(cache_misses, new_tokens, strict=True):
            tokens[i] = array("i", ids).tobytes()
            if len(fragments[i]) <= _MAX_FRAGMENT_BYTES:
                self._known[fragments[i]] = tokens[i]

        # Evict the newest entries first, since frequent fragments tend to be cached early.
        while len(self._known) > self._capacity:
            self._known.popitem()
        return Ragged.of_bytes(tokens, np.int32)
