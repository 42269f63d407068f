"""Word tokenisation and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ridelake.llm.common.ragged import Ragged, python_values

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """A tokenised batch, where text ``i`` has the word indices ``[offsets[i], offsets[i + 1])``.

    ``starts`` and ``ends`` are byte offsets into the whole batch.
    """

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def ids(self) -> Ragged:
        """Dictionary-encode the words as zero-based IDs, comparable only within this batch."""
        return Ragged(
            self.spellings.dictionary_encode().indices.to_numpy(), self.offsets
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, stable across batches."""
        encoded = self.spellings.dictionary_encode()
        vocab_hashes = map(xxhash.xxh3_64_intdigest, python_values(encoded.dictionary))
        return Ragged(
            np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()],
            self.offsets,
        )


def split_words(texts: Ragged, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words, defined as maximal runs of bytes not in ``separators``."""
    lookup_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(texts.values.tobytes().translate(lookup_table), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    tokens = Ragged.of_lengths(texts.values[is_word_byte], ends - starts).to_binary()
    return Words(tokens, starts, ends, np.searchsorted(starts, texts.offsets))


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``size`` symbols in ``log2(size)`` passes.

    Each pass combines the hashes of two shorter n-grams that are adjacent or overlapping.
    """
    hashes = symbols.astype(np.uint64) + np.uint64(1)
    ngram_length = 1
    while ngram_length < size:
        step = min(ngram_length, size - ngram_length)
        combined = hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO, ngram_length, 1 << 64))
        combined += hashes[step:]
        hashes = combined
        ngram_length = ngram_length + step
    return mix64(hashes)
