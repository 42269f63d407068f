"""Benchmark contamination detection using an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes a single space. The automaton holds every word n-gram of
every item, padded with spaces, so one pass over a text finds all matches. Matching does not shuffle
the documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common.documents import repartition_small_input, row_as_struct
from ridelake.llm.common.ragged import Ragged, python_values, prefix_sums
from ridelake.llm.common.spans import SPANS_TYPE, Spans
from ridelake.llm.common.tasks import BATCH_BYTES, Columns, batch_builder, split_batches
from ridelake.llm.common.words import Words, lower_ascii, split_words
from ridelake.storage.scratch import checkpoint

# In each Python worker, an automaton uses about 500 bytes of memory per byte of benchmark text.
ITEM_BYTES_PER_AUTOMATON = 512 * 1024

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCHES_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"

BenchmarkItems = tuple[tuple[str | None, str], ...]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    item_bytes: int = ITEM_BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Find benchmark n-grams of ``window_words`` words. Shorter items must match in full.

    ``benchmark`` has ``item_id`` and ``text`` columns. A question and its answer may be one text,
    or two rows with the same ID. Items with no words never match. Items with a null ID produce
    matches but are omitted from ``item_ids``. If the items exceed ``item_bytes``, they are split
    across several automata. Each takes one pass over the documents, and the result is the same.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered
    by any match), the sorted ``item_ids`` as strings, and the merged matches, both as
    ``word_spans`` and as code point ``spans`` in the original text. A null text has no words. Other
    columns are ignored.
    """
    df = documents.select("doc_id", "text")
    with_matches = _with_benchmark_matches(
        df, F.col("text"), benchmark, window_words, item_bytes
    )
    return with_matches.select("doc_id", "findings.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    item_bytes: int = ITEM_BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    df = documents.select(row_as_struct())
    with_matches = _with_benchmark_matches(
        df, F.col("document.text"), benchmark, window_words, item_bytes
    )
    return with_matches.filter("findings.n_hit = 0").select("document.*")


def _with_benchmark_matches(
    df: DataFrame,
    text: Column,
    benchmark: DataFrame,
    window_words: int,
    item_bytes: int,
) -> DataFrame:
    to_batch = batch_builder(df.sparkSession, _MATCHES_SCHEMA)

    def make_scan_udf(items: BenchmarkItems):
        @F.arrow_udf(_MATCHES_SCHEMA)
        def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
            batches = split_batches(
                [pa.record_batch({"text": texts, "earlier": prior_matches})],
                BATCH_BYTES,
            )
            results = map(
                partial(_scan_batch, matcher=_get_matcher(items, window_words)), batches
            )
            return pa.concat_batches(map(to_batch, results)).to_struct_array()

        return scan

    df = repartition_small_input(df).withColumn(
        "findings", F.lit(None).cast(f"struct<{_MATCHES_SCHEMA}>")
    )
    for chunk_index, items in enumerate(_chunk_benchmark(benchmark, item_bytes)):
        # Checkpoint between passes so that a task never holds several automata in memory at once.
        df = checkpoint(df) if chunk_index else df
        df = df.withColumn("findings", make_scan_udf(items)(text, "findings"))
    return df


def _chunk_benchmark(benchmark: DataFrame, item_bytes: int) -> Iterator[BenchmarkItems]:
    """Yield one or more chunks of up to ``item_bytes``. An oversized item gets its own chunk."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    chunk, chunk_bytes = [], 0
    for item_id, text, text_bytes in items.select(
        "*", F.octet_length("text")
    ).toLocalIterator():
        if chunk and chunk_bytes + text_bytes > item_bytes:
            yield tuple(chunk)
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += text_bytes
    yield tuple(chunk)


class _Matcher:
    """An Aho-Corasick automaton, with the word count and source item IDs of each n-gram."""

    def __init__(self, items: BenchmarkItems, window_words: int) -> None:
        texts = Ragged.of_bytes([text.encode() for _, text in items])
        items_by_ngram = defaultdict(set)
        for (item_id, _), text in zip(items, _normalised_texts(_tokenise_words(texts))):
            words = [word for word in text.split(" ") if word]
            for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
                items_by_ngram[
                    f" {' '.join(words[start : start + window_words])} "
                ].add(item_id)

        self.item_ids = [ids - {None} for ids in items_by_ngram.values()]
        self.n_words = np.array(
            [ngram.count(" ") - 1 for ngram in items_by_ngram], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(items_by_ngram):
            self._automaton.add_word(ngram, ngram_id)
        self._automaton.make_automaton()

    def matches(self, normalised_text: str) -> list[tuple[int, int]]:
        """Return the position of the trailing space and the n-gram ID for each match."""
        return list(self._automaton.iter(normalised_text)) if self.item_ids else []


@lru_cache(maxsize=1)
def _get_matcher(items: BenchmarkItems, window_words: int) -> _Matcher:
    """Return a cached matcher, built once per Python worker."""
    return _Matcher(items, window_words)


def _tokenise_words(texts: Ragged) -> Words:
    return split_words(lower_ascii(texts), _SEPARATORS)


def _normalised_texts(words: Words) -> Iterator[str]:
    """Yield each text's words joined and padded with spaces, decoded as one character per byte."""
    word_lists = pa.ListArray.from_arrays(
        pa.array(words.offsets, pa.int32()), words.spellings
    )
    for joined in python_values(pc.binary_join(word_lists, b" ")):
        yield f" {joined.decode('latin-1')} "


def _scan_batch(batch: pa.RecordBatch, matcher: _Matcher) -> Columns:
    texts = Ragged.of_texts(batch["text"])
    words = _tokenise_words(texts)
    space_offsets = prefix_sums(words.ends - words.starts + 1)
    item_ids = [
        ids or [] for ids in pc.struct_field(batch["earlier"], "item_ids").to_pylist()
    ]

    hits = []
    for row, text in enumerate(_normalised_texts(words)):
        if matches := matcher.matches(text):
            hits.extend((row, position, ngram_id) for position, ngram_id in matches)
            item_id_sets = (
                matcher.item_ids[ngram_id]
                for ngram_id in {ngram_id for _, ngram_id in matches}
            )
            item_ids[row] = sorted(set(item_ids[row]).union(*item_id_sets))
    rows, positions, ngram_ids = np.array(hits, np.int64).reshape(-1, 3).T
    word_offsets = words.offsets[rows]
    ends = (
        np.searchsorted(space_offsets, space_offsets[word_offsets] + positions)
        - word_offsets
    )

    prior_spans = Spans.of_lists(pc.struct_field(batch["earlier"], "word_spans"))
    word_spans = (
        prior_spans + Spans(rows, ends - matcher.n_words[ngram_ids], ends)
    ).merged()
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": word_spans.covered(len(batch)),
        "item_ids": item_ids,
        "word_spans": word_spans.to_lists(len(batch)),
        "spans": _to_code_point_spans(word_spans, words, texts).to_lists(len(batch)),
    }


def _to_code_point_spans(word_spans: Spans, words: Words, texts: Ragged) -> Spans:
    continuation_bytes = np.flatnonzero(texts.values & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    rows = word_spans.rows
    word_offsets = words.offsets[word_spans.rows]
    text_starts = to_code_point_offsets(texts.offsets[rows])
    starts = (
        to_code_point_offsets(words.starts[word_offsets + word_spans.starts])
        - text_starts
    )
    ends = (
        to_code_point_offsets(words.ends[word_offsets + word_spans.ends - 1])
        - text_starts
    )
    return Spans(rows, starts, ends)
