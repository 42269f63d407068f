"""Test benchmark contamination detection against a brute-force n-gram lookup."""

from ridelake.llm import queries
from ridelake.llm.decontamination import find_contamination
from ridelake.llm.tables import read_table
from tests.llm import plain
from tests.llm.corpus import assert_matches_expected, make_documents, make_dataframe
from tests.support.compare import assert_same_rows, read_input_rows


def test_decontamination_matches_reference(spark, any_corpus):
    tables = [read_input_rows(any_corpus, name) for name in ("documents", "benchmark")]
    assert_matches_expected(
        queries.decontamination(spark, any_corpus), plain.decontamination(*tables)
    )


def test_span_offsets_refer_to_original_text(spark):
    texts = [
        "é😀 — WHAT is... two+two?  Four! Oh",
        "somewhat is two",
        "añ what is\ntwo",
        "what is",
    ]
    items = [
        {"item_id": 1, "text": "What is two + two?"},
        {"item_id": 1, "text": "four"},
    ]
    result = find_contamination(
        make_dataframe(spark, make_documents(*texts)),
        make_dataframe(spark, items, "benchmark"),
        3,
    )
    matches = {
        row.doc_id: [texts[row.doc_id][a:b] for a, b in row.spans]
        for row in result.collect()
    }
    assert matches == {
        0: ["WHAT is... two+two?  Four"],
        1: [],
        2: ["what is\ntwo"],
        3: [],
    }


def test_splitting_benchmark_across_automata_preserves_results(spark, odd_corpus):
    tables = [
        read_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    ]
    assert_same_rows(
        find_contamination(*tables, item_bytes=150), find_contamination(*tables)
    )


def test_empty_benchmark_yields_no_contamination(spark):
    result = find_contamination(
        make_dataframe(spark, make_documents("a b")),
        make_dataframe(spark, [], "benchmark"),
    )
    assert result.collect() == [(0, 2, 0, [], [], [])]
