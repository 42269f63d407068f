"""Test repeated-passage removal and its two text indexes against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.common.ragged import Ragged
from ridelake.llm.repeats import column_bwt, shards
from ridelake.llm.repeats.byte_passages import remove_repeated_bytes
from ridelake.llm.repeats.fm_index import FMIndex
from ridelake.llm.repeats.segments import WindowConfig
from ridelake.llm.repeats.wavelet_tree import WaveletTree
from ridelake.llm.repeats.word_passages import remove_repeated_words
from tests.llm import plain
from tests.llm.corpus import (
    assert_matches_expected,
    make_documents,
    make_dataframe,
    prose,
)
from tests.support.compare import read_input_rows
from tests.support.faults import inject_task_failures

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
SEQUENCES_STRATEGY = st.lists(
    st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=6
)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array(sum(rows, []), np.int64), [len(row) for row in rows]
    )


def make_texts_with_repeats(alphabet: list[str], passage_length: int) -> list[str]:
    """Generate texts with many chance repeats; half embed a shared passage in random context."""
    rng = random.Random(passage_length)
    passage = rng.choices(alphabet, k=passage_length)
    contexts = [rng.choices(alphabet, k=rng.randint(0, 40)) for _ in range(160)]
    return [
        "".join(contexts[n] + passage * (n % 2) + contexts[80 + n]) for n in range(80)
    ]


def test_substring_dedup(spark, any_corpus):
    expected = plain.substring_dedup(read_input_rows(any_corpus, "documents"))
    assert_matches_expected(queries.substring_dedup(spark, any_corpus), expected)


def test_suffix_array_dedup(spark, any_corpus):
    expected = plain.suffix_array_dedup(read_input_rows(any_corpus, "documents"))
    assert_matches_expected(queries.suffix_array_dedup(spark, any_corpus), expected)


def test_word_dedup_returns_spans_and_kept_text(spark):
    rows = make_documents("x a b\tc y a b", "a  b c d", "b c", "d e", "p p p p")
    deduped_df = remove_repeated_words(
        inject_task_failures(make_dataframe(spark, rows).select("doc_id", "text")), 3
    )
    assert sorted(deduped_df.select("doc_id", "spans", "kept_text").collect()) == [
        (0, [(1, 4)], "x y a b"),
        (1, [(0, 3)], "d"),
        (2, [], "b c"),
        (3, [], "d e"),
        (4, [(0, 4)], ""),
    ]


@pytest.mark.parametrize("pieces_per_key", [2, 10_000])
def test_word_dedup_handles_skewed_keys(spark, monkeypatch, pieces_per_key):
    monkeypatch.setattr(shards, "PIECES_PER_KEY", pieces_per_key)
    rows = make_documents(*make_texts_with_repeats(["a ", "bé\n", "a\t "], 30))
    deduped_df = remove_repeated_words(make_dataframe(spark, rows), min_words=14)
    digests_df = deduped_df.select(
        *deduped_df.columns[:3], F.sha2("kept_text", 256).alias("kept_sha256")
    )
    assert_matches_expected(digests_df, plain.substring_dedup(rows, 14))


@pytest.mark.parametrize(
    ("size", "pieces_per_key"), [(16, 2), (16, 10_000), (12, 30), (13, 30)]
)
def test_byte_dedup_handles_skewed_keys(spark, monkeypatch, size, pieces_per_key):
    monkeypatch.setattr(shards, "PIECES_PER_KEY", pieces_per_key)
    rows = make_documents(*make_texts_with_repeats(["a", "\x00", "é"], 40))
    deduped_df = remove_repeated_bytes(make_dataframe(spark, rows), size)
    digests_df = deduped_df.select(
        *deduped_df.columns[:3],
        F.size("spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    assert_matches_expected(digests_df, plain.suffix_array_dedup(rows, size))


def test_length_threshold_is_exact_at_every_alignment(spark):
    texts = [
        f"{'<' * (shift + copy_id)}{copy_id}{prose(seed, 99).encode().hex()[:length]}{copy_id}"
        for seed, (shift, length) in enumerate(
            (s, n) for s in range(8) for n in (399, 400, 401)
        )
        for copy_id in range(2)
    ]
    results = (
        remove_repeated_bytes(make_dataframe(spark, make_documents(*texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in results] == [0, 0, 400, 400, 401, 401] * 8


def test_periodic_text_produces_few_segments():
    batch = pa.record_batch(
        {"text_key": [b"a", b"b"], "text": ["a" * 50_000, "abc" * 20_000]}
    )
    assert len(WindowConfig(400, 64, of_words=False).segments(batch)["key"]) <= 6


def test_shards_split_on_key_boundaries(monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 40)
    keys = [1] * 9 + [2, 3] + [4] * 20 + list(range(5, 30))
    table = pa.table({"key": keys, "text": [b"12345"] * len(keys)})
    shard_keys = [
        shard["key"].to_pylist()
        for shard in shards._rebatch_into_shards(table.to_batches(7))
    ]
    assert sum(shard_keys, []) == keys and len(shard_keys) > 4
    assert all(left[-1] != right[0] for left, right in zip(shard_keys, shard_keys[1:]))


def test_wavelet_tree_rank_and_compression():
    _, sequence = np.unique(
        np.random.default_rng(1).zipf(1.4, 20_000), return_inverse=True
    )
    tree = WaveletTree(sequence)
    symbols = sequence[:401]
    positions = np.arange(0, 20_001, 50)
    expected = [
        (sequence[:end] == symbol).sum() for symbol, end in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions).tolist() == expected

    probabilities = np.bincount(sequence) / len(sequence)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    directory_overhead = 1.5
    assert 8 * tree.bits.nbytes / len(sequence) < directory_overhead * (entropy + 1)


@HYPOTHESIS_SETTINGS
@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY, st.integers(1, 3))
def test_matching_statistics(rows, query_rows, min_count):
    rows, query_rows = [*rows, [0, 1, 2]], [*query_rows, *rows, [0, 7, 1]]
    is_duplicated = np.arange(len(rows)) == 1

    def get_longest_match_length(suffix: list[int]) -> int:
        def count_occurrences(size: int) -> int:
            return sum(
                plain.sliding_windows(row, size).count(suffix[:size])
                for row in [*rows, rows[1]]
            )

        return sum(
            count_occurrences(size) >= min_count for size in range(1, len(suffix) + 1)
        )

    actual = FMIndex(make_ragged(rows), is_duplicated).matching_statistics(
        make_ragged(query_rows), min_count
    )
    expected = [
        get_longest_match_length(row[start:])
        for row in query_rows
        for start in range(len(row))
    ]
    assert actual.values.tolist() == expected


def test_column_wise_suffix_sort_matches_naive_sort(tmp_path, monkeypatch):
    monkeypatch.setattr(column_bwt, "BLOCK_ENTRIES", 5)

    @HYPOTHESIS_SETTINGS
    @given(SEQUENCES_STRATEGY)
    def assert_matches_naive_sort(rows):
        rows = [[symbol + 1 for symbol in row] for row in rows]
        strings = make_ragged(rows)
        suffixes = sorted(
            (row[start:], offset + start, row[start - 1] if start else column_bwt.START)
            for row, offset in zip(rows, strings.offsets)
            for start in range(len(row))
        )
        expected = [
            (bwt_symbol, len(commonprefix([prev_suffix, suffix])), position)
            for (prev_suffix, *_), (suffix, position, bwt_symbol) in zip(
                [([],), *suffixes], suffixes
            )
        ]
        assert (
            column_bwt.sorted_suffixes(strings, tmp_path.as_uri()).tolist() == expected
        )

    assert_matches_naive_sort()
    assert not any(tmp_path.iterdir())
