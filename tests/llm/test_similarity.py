"""Test that the parity-sketch join finds the same connected components as an all-pairs search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import queries
from ridelake.llm.common.ragged import Ragged
from ridelake.llm.common.tasks import map_partitions
from ridelake.llm.similarity import neighbourhoods, stars
from ridelake.llm.similarity.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
)
from ridelake.llm.similarity.parity import (
    JaccardThreshold,
    fold_to_width,
    folded_sketches,
    compute_signatures,
)
from tests.llm import plain
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_matches_expected,
    make_documents,
    make_dataframe,
    prose,
    words,
)
from tests.support.compare import assert_same_rows, read_input_rows
from tests.support.faults import inject_task_failures


def make_near_duplicate_texts() -> list[str]:
    """Generate edited copies of varying similarity, a chain of overlaps and shared boilerplate."""
    rng, texts = random.Random(4), []
    for seed, length in enumerate([7, 20, 66, 70, 130, 270]):
        for _ in range(45):
            variant = words(seed, length)[: length - rng.randint(0, length // 5)]
            for _ in range(rng.randint(0, 1 + length // 25)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["x", "y", str(rng.random())]
                )
            texts.append(" ".join(variant))
    texts += [
        " ".join(words(50, 600)[start : start + 100]) for start in range(0, 500, 13)
    ]
    texts += [f"{prose(60, 80)} {prose(seed, seed % 40)}" for seed in range(200, 290)]
    rng.shuffle(texts)
    return texts


def test_jaccard_join(spark, any_corpus):
    expected = plain.jaccard_join(read_input_rows(any_corpus, "documents"))
    assert_matches_expected(queries.jaccard_join(spark, any_corpus), expected)


@pytest.mark.parametrize(
    ("shingle_words", "percent", "tile_bytes"),
    [(5, 75, 8_000), (2, 90, 10**6), (7, 45, 10**6)],
)
def test_groups_borderline_near_duplicates(
    spark, monkeypatch, shingle_words, percent, tile_bytes
):
    monkeypatch.setattr(neighbourhoods, "TILE_BYTES", tile_bytes)
    monkeypatch.setattr(stars, "LINKS_PER_TASK", tile_bytes // 200)
    rows = make_documents(*make_near_duplicate_texts())
    groups_df = group_near_duplicates(
        make_dataframe(spark, rows), shingle_words, percent
    )
    assert_matches_expected(groups_df, plain.jaccard_join(rows, shingle_words, percent))


def test_small_graph_uses_all_cores_and_merges_components(spark, monkeypatch):
    partition_counts = []

    def map_partitions_spy(edges_df, *args):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return map_partitions(edges_df, *args)

    monkeypatch.setattr(stars, "map_partitions", map_partitions_spy)
    edges = [(node, node + 2) for node in range(60)]
    components_df = stars.components_of(
        spark.createDataFrame(edges, "src long, dst long")
    )
    assert sorted(components_df.collect()) == [(node, node % 2) for node in range(62)]
    assert partition_counts == [spark.sparkContext.defaultParallelism]
    assert components_df.columns == ["node", "component"]


def test_similarity_threshold_is_inclusive(spark):
    rows = make_documents(prose(1, 104), prose(1, 79), prose(2, 104), prose(2, 78))
    groups_df = group_near_duplicates(
        inject_task_failures(make_dataframe(spark, rows).select("doc_id", "text"))
    )
    assert sorted(groups_df.collect()) == [
        (0, 100, 0),
        (1, 75, 0),
        (2, 100, 2),
        (3, 74, 3),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_documents(
        prose(1), prose(1) + " more", prose(1), prose(2), None, None, "", prose(3)
    )
    rows[0]["doc_id"] = rows[7]["doc_id"] = None
    deduped_df = drop_near_duplicates(make_dataframe(spark, rows + [rows[1], rows[3]]))
    assert_same_rows(
        deduped_df, [row | CLASHING_COLUMNS for row in [rows[1], *rows[3:]]]
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 1500), st.floats(0, 1), st.integers(30, 100))
def test_similar_sets_have_close_sketches_and_share_a_probe(
    n_common, split_ratio, percent
):
    threshold = JaccardThreshold(percent)
    n_different = n_common * (100 - percent) // percent
    hashes = np.random.default_rng(n_common).integers(
        0, 2**64, n_common + n_different, np.uint64
    )
    n_left_only = round(split_ratio * n_different)
    rows = [np.sort(hashes[: n_common + n_left_only]), np.sort(hashes[n_left_only:])]
    sets = Ragged.of_lengths(np.concatenate(rows), [len(row) for row in rows])
    assert n_different <= threshold.max_difference(*sets.lengths)

    sketches = folded_sketches(sets)
    left, right = (fold_to_width(row[None], sketches.lengths.min()) for row in sketches)
    assert np.bitwise_count(left ^ right).sum() <= n_different

    probes = [set(), set()]
    for sketch, signatures in zip(*compute_signatures(sets, threshold)):
        probes[sketch["row"]].update(np.sort(signatures)[: sketch["n_probes"]])
    assert probes[0] & probes[1]
