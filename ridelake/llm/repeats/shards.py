"""Partition the search for repeated windows into independent shards.

A single text index over the whole corpus does not fit in one task, and comparing all pairs of
shards is quadratic in corpus size. Shards are therefore partitioned by content (see
:mod:`.segments`), so all occurrences of a window land in the same shard. Segments with a unique
key, which covers nearly all original text, are never extracted, and identical segments are
deduplicated into one row with a count.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common.documents import (
    digest,
    repartition_small_input,
    text_key,
    text_or_empty,
)
from ridelake.llm.common.ragged import Ragged
from ridelake.llm.common.spans import SPANS_TYPE, Spans
from ridelake.llm.common.tasks import Columns, map_partitions, map_texts, split_batches
from ridelake.llm.common.workspace import Workspace
from ridelake.llm.repeats.segments import PIECES_SCHEMA, SEGMENTS_SCHEMA, WindowConfig
from ridelake.operators.joins import salted_join
from ridelake.storage.scratch import checkpoint

SHARD_BYTES = 2 * 1024 * 1024
# Keys with more distinct pieces than this are split further instead of searched in one shard.
PIECES_PER_KEY = 4096

_CACHE_BATCH_BYTES = 256 * 1024


class Shard(NamedTuple):
    """Distinct pieces, each with its anchor offset and whether it occurs more than once."""

    texts: Ragged
    anchors: np.ndarray
    counts_twice: np.ndarray


# Returns the windows that occur at least twice in a shard, as spans in window units.
ShardSearch = Callable[[Shard], Spans]


def find_repeated_spans(
    documents: DataFrame,
    window_config: WindowConfig,
    search: ShardSearch,
    work: Workspace,
) -> DataFrame:
    """Return ``text_key`` and ``spans`` for each text with repeated windows. Spans may overlap."""
    texts = repartition_small_input(documents.select(text_or_empty())).select(
        text_key(), "text"
    )
    pieces = work.store(_with_piece_key(_shared_pieces(texts, window_config, work)))
    span_dfs = []
    for band in window_config.refinements():
        skewed_keys = work.store(_find_skewed_keys(pieces))
        if skewed_keys.isEmpty():
            break
        unskewed_pieces = salted_join(
            _deduplicate_pieces(pieces), skewed_keys, ["key"], "anti", key_source=pieces
        )
        span_dfs.append(
            work.store(_to_text_spans(_search_pieces(unskewed_pieces, search), pieces))
        )
        skewed_pieces = salted_join(pieces, skewed_keys, ["key"], "semi")
        refined = map_texts(
            skewed_pieces, partial(window_config.refine, band=band), PIECES_SCHEMA
        )
        pieces = work.store(_with_piece_key(refined))
    span_dfs.append(
        work.store(
            _to_text_spans(_search_pieces(_deduplicate_pieces(pieces), search), pieces)
        )
    )

    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    return checkpoint(reduce(DataFrame.union, span_dfs).groupBy("text_key").agg(spans))


def _shared_pieces(
    texts: DataFrame, window_config: WindowConfig, work: Workspace
) -> DataFrame:
    """Extract from each distinct text the segments whose key occurs more than once."""
    segments = work.store(
        map_texts(texts, window_config.segments, SEGMENTS_SCHEMA, _CACHE_BATCH_BYTES)
    )
    occurrences = F.when(F.col("drift") > 0, 2).otherwise(1)
    shared_keys = (
        segments.groupBy("key").agg(F.sum(occurrences).alias("n")).filter("n > 1")
    )
    location = F.struct("key", "lead", "start", "drift", "byte_start", "n_bytes")
    locations_by_text = work.store(
        salted_join(segments, shared_keys, ["key"], "semi")
        .groupBy("text_key")
        .agg(F.collect_set(location).alias("places"))
    )

    distinct_texts = texts.groupBy("text_key").agg(
        F.first("text").cast("binary").alias("content"), F.count("*").alias("copies")
    )
    return (
        distinct_texts.join(locations_by_text, "text_key")
        .select("text_key", "content", "copies", F.inline("places"))
        .select(
            *("text_key", "key", "lead", "start", "drift"),
            (F.col("copies") * occurrences).alias("copies"),
            F.substring("content", F.col("byte_start") + 1, F.col("n_bytes")).alias(
                "text"
            ),
        )
    )


def _with_piece_key(pieces: DataFrame) -> DataFrame:
    """Add ``piece_key``, a digest of the content, which also determines ``key`` and ``lead``."""
    return pieces.withColumn("piece_key", digest(F.col("text")))


def _find_skewed_keys(pieces: DataFrame) -> DataFrame:
    piece_counts = pieces.groupBy("key").agg(
        F.count_distinct("piece_key").alias("n_pieces")
    )
    return piece_counts.filter(F.col("n_pieces") > PIECES_PER_KEY).select("key")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("piece_key", "key", "lead", "text").agg(
        F.sum("copies").alias("copies")
    )


def _search_pieces(distinct_pieces: DataFrame, search: ShardSearch) -> DataFrame:
    """Return each ``piece_key`` with the ``spans`` of its repeated windows."""
    partitioned = distinct_pieces.repartition("key").sortWithinPartitions("key")
    search_partition = partial(_search_shards, search=search)
    return map_partitions(
        partitioned, search_partition, f"piece_key binary, spans {SPANS_TYPE}"
    )


def _to_text_spans(piece_spans: DataFrame, pieces: DataFrame) -> DataFrame:
    """Map each span to ``text_key``, ``start`` and ``end`` for every occurrence of its piece."""
    locations = pieces.select("piece_key", "text_key", "start", "drift")
    return (
        salted_join(locations, piece_spans, ["piece_key"])
        .select("text_key", "start", "drift", F.explode("spans").alias("span"))
        .select(
            "text_key",
            (F.col("start") + F.col("span.start")).alias("start"),
            (F.col("start") + F.col("span.end") + F.col("drift")).alias("end"),
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: ShardSearch
) -> Iterator[Columns]:
    for batch in _rebatch_into_shards(batches):
        texts = Ragged.of_texts(batch["text"])
        copies = batch["copies"].to_numpy()
        spans = search(Shard(texts, batch["lead"].to_numpy(), copies > 1)).merged()
        yield {"piece_key": batch["piece_key"], "spans": spans.to_lists(len(batch))}


def _rebatch_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows into shards of about ``SHARD_BYTES`` without splitting a key."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, max(1, SHARD_BYTES // 4)):
        if buffered_bytes >= SHARD_BYTES:
            last_key = buffer[-1]["key"][-1].as_py()
            split_idx = int(np.searchsorted(batch["key"].to_numpy(), last_key, "right"))
            if split_idx < len(batch):
                yield pa.concat_batches([*buffer, batch.slice(0, split_idx)])
                buffer = []
                buffered_bytes = 0
                batch = batch.slice(split_idx)
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)
