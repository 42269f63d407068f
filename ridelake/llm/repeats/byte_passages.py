"""Byte-level suffix-array deduplication, with a column-wise suffix sort per shard.

The sort makes one pass over a shard per symbol of its longest string, so up to eight bytes are
packed into each symbol. This is safe because identical windows have their anchor at the same
offset: aligning symbols to the anchor packs them identically. The longest common prefix (LCP) then
matches a window's full symbols, and the unaligned bytes at either end are compared afterwards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.common.documents import repartition_small_input, join_text_results
from ridelake.llm.common.ragged import Ragged, find_runs
from ridelake.llm.common.spans import SPANS_TYPE, Spans
from ridelake.llm.common.tasks import Columns, map_texts
from ridelake.llm.common.workspace import workspace
from ridelake.llm.repeats.column_bwt import sorted_suffixes
from ridelake.llm.repeats.segments import WindowConfig
from ridelake.llm.repeats.shards import Shard, find_repeated_spans
from ridelake.storage import files

_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first, repeats within a document and overlapping
    ones. Matches never cross document boundaries. Rows with the same text are duplicates regardless
    of their ids. Null text is treated as empty, and only ``doc_id`` and ``text`` are read.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as byte offsets, and ``kept_bytes``, which is binary because a span may end inside a
    multi-byte character.
    """
    spark = documents.sparkSession
    window_config = WindowConfig(
        min_bytes, max(1, min(64, min_bytes // 4)), of_words=False
    )
    with workspace(spark) as work:
        scratch_uri = files.to_arrow_uri(spark, work.folder)
        search_shard = partial(
            _find_repeated_windows, size=min_bytes, scratch_uri=scratch_uri
        )
        spans = find_repeated_spans(documents, window_config, search_shard, work)
    with_spans = join_text_results(
        repartition_small_input(documents.select("doc_id", "text")),
        spans,
        "doc_id",
        "text",
    )
    return map_texts(with_spans, _remove_bytes, _RESULT_SCHEMA)


def _find_repeated_windows(shard: Shard, size: int, scratch_uri: str) -> Spans:
    width = next((w for w in (8, 4, 2) if size % w == 0 and size > w), 1)
    texts = shard.texts
    padding = -shard.anchors % width
    symbols = _pack_symbols(texts, padding, width)
    _, symbol_ids = np.unique(symbols.values, return_inverse=True)
    entries = sorted_suffixes(Ragged(symbol_ids + 1, symbols.offsets), scratch_uri)

    # At any alignment, a window contains ``min_lcp`` full symbols plus ``width`` boundary bytes.
    min_lcp = size // width - 1
    matches_prev = entries["common"] >= min_lcp
    rows = symbols.owners()[entries["suffix"]]
    has_match = (
        matches_prev | np.append(matches_prev[1:], False) | shard.counts_twice[rows]
    )
    groups = np.cumsum(~matches_prev)[has_match]
    suffixes = entries["suffix"][has_match].astype(np.int64)
    rows = rows[has_match]
    weights = 1 + shard.counts_twice[rows]
    aligned_starts = (suffixes - symbols.offsets[rows]) * width - padding[rows]
    max_starts = texts.lengths[rows] - size
    prev_symbols = symbols.values[suffixes - 1]
    next_symbols = symbols.values.take(suffixes + min_lcp, mode="clip")

    repeated_spans = Spans(rows[:0], rows[:0], rows[:0])
    for n_leading_bytes in range(width):
        starts = aligned_starts - n_leading_bytes
        in_bounds = np.flatnonzero((starts >= 0) & (starts <= max_starts))
        low_mask = np.uint64((1 << 8 * n_leading_bytes) - 1)
        edge_bytes = (
            prev_symbols[in_bounds] & low_mask | next_symbols[in_bounds] & ~low_mask
        )
        hits = in_bounds[
            _find_duplicate_entries(groups[in_bounds], edge_bytes, weights[in_bounds])
        ]
        repeated_spans += Spans(rows[hits], starts[hits], starts[hits] + size).merged()
    return repeated_spans


def _pack_symbols(texts: Ragged, padding: np.ndarray, width: int) -> Ragged:
    """Left-pad texts with ``padding`` zero bytes and pack as ``width``-byte big-endian integers."""
    padded = [
        bytes(left_pad) + text.tobytes() + bytes(-(left_pad + len(text)) % width)
        for left_pad, text in zip(padding.tolist(), texts)
    ]
    symbols = Ragged.of_bytes(padded, f">u{width}")
    return Ragged(symbols.values.astype(np.uint64), symbols.offsets)


def _find_duplicate_entries(
    groups: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of entries whose (group, value) pair has a total weight of at least 2."""
    order = np.lexsort((values, groups))
    run_starts, run_lengths = find_runs(groups[order], values[order])
    return order[
        np.repeat(np.add.reduceat(weights[order], run_starts) > 1, run_lengths)
    ]


def _remove_bytes(batch: pa.RecordBatch) -> Columns:
    texts = Ragged.of_texts(batch["text"])
    spans = Spans.of_lists(batch["spans"]).merged()
    n_removed = spans.covered(len(batch))
    cleaned = Ragged.of_lengths(
        texts.values[spans.outside(texts.offsets)], texts.lengths - n_removed
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "spans": spans.to_lists(len(batch)),
        "kept_bytes": cleaned.to_binary(),
    }
