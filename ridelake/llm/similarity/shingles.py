"""Build the word shingle sets used to measure similarity."""

import numpy as np
import pyarrow as pa

from ridelake.llm.common.ragged import Ragged, run_start_mask, prefix_sums
from ridelake.llm.common.words import ngram_hashes, lower_ascii, split_words


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields none.
    """
    word_hashes = split_words(lower_ascii(Ragged.of_texts(texts))).hashes()
    padding = shingle_words - 1
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
    )
    starts = word_hashes.offsets[:-1] + padding * np.arange(len(word_hashes))
    counts = np.maximum(
        word_hashes.lengths - padding, np.minimum(word_hashes.lengths, 1)
    )
    shingles = Ragged(ngram_hashes(padded, shingle_words), starts).cut(
        starts, starts + counts
    )
    for row in shingles:
        row.sort()
    is_run_start = np.append(run_start_mask(shingles.values), True)
    is_run_start[shingles.offsets] = True
    return Ragged(
        shingles.values[is_run_start[:-1]], prefix_sums(is_run_start)[shingles.offsets]
    )
