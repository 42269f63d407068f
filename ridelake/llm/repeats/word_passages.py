"""Word-level substring deduplication, with one FM-index per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridelake.llm.common.documents import repartition_small_input, join_text_results
from ridelake.llm.common.ragged import Ragged, prefix_sums
from ridelake.llm.common.spans import SPANS_TYPE, Spans
from ridelake.llm.common.tasks import Columns, map_texts
from ridelake.llm.common.words import split_words
from ridelake.llm.common.workspace import workspace
from ridelake.llm.repeats.fm_index import FMIndex
from ridelake.llm.repeats.segments import WindowConfig
from ridelake.llm.repeats.shards import Shard, find_repeated_spans

_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_words(documents: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including the first and repeats within one document. Duplicate rows count as repeats
    regardless of their ids. Null text is treated as empty, and columns other than ``doc_id`` and
    ``text`` are ignored.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    word positions, and ``kept_text``, the remaining words joined by single spaces.
    """

    def search_shard(shard: Shard) -> Spans:
        word_ids = split_words(shard.texts).ids()
        # Each text matches itself in the index, so a repeat needs at least two occurrences.
        statistics = FMIndex(word_ids, shard.counts_twice).matching_statistics(
            word_ids, min_count=2
        )
        match_positions = np.flatnonzero(statistics.values >= min_words)
        rows = word_ids.rows_at(match_positions)
        starts = match_positions - word_ids.offsets[rows]
        return Spans(rows, starts, starts + statistics.values[match_positions])

    window_config = WindowConfig(min_words, max(1, min_words // 4), of_words=True)
    with workspace(documents.sparkSession) as work:
        spans = find_repeated_spans(documents, window_config, search_shard, work)
    with_spans = join_text_results(
        repartition_small_input(documents.select("doc_id", "text")),
        spans,
        "doc_id",
        "text",
    )
    return map_texts(with_spans, _remove_words, _RESULT_SCHEMA)


def _remove_words(batch: pa.RecordBatch) -> Columns:
    words = split_words(Ragged.of_texts(batch["text"]))
    spans = Spans.of_lists(batch["spans"]).merged()
    n_words = np.diff(words.offsets)
    n_removed = spans.covered(len(batch))
    remaining_words = pa.ListArray.from_arrays(
        pa.array(prefix_sums(n_words - n_removed), pa.int32()),
        words.spellings.filter(spans.outside(words.offsets)),
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": n_words,
        "n_removed": n_removed,
        "spans": spans.to_lists(len(batch)),
        "kept_text": pc.binary_join(remaining_words, b" ").view(pa.string()),
    }
