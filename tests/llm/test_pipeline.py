"""Test the corpus pipeline end to end, and the query plans its performance at scale depends on."""

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents,
    make_dataframe,
    prose,
    write_tables,
)
from tests.llm.test_privacy import reference_masked_text, reference_spans
from tests.support.compare import assert_same_rows, read_input_rows, collect_rows
from tests.test_query_plans import get_plan_operators


def read_stage_results(spark, output_dir) -> list[list[dict]]:
    return [
        collect_rows(spark.read.parquet(f"{output_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_expected_content(spark, tmp_path):
    # The email address is synthetic.
    pii_text = f"{prose(70)} ann@example.org"
    low_quality, near_duplicate, contaminated = (
        prose(71).replace(" ", "### "),
        f"{prose(0)} too",
        prose(72),
    )
    rows = make_documents(
        *map(prose, range(60)), pii_text, contaminated, near_duplicate, low_quality
    )
    items = [{"item_id": 1, "text": prose(72, 15)}]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=items)

    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    filtered, deduplicated, decontaminated, masked, _ = read_stage_results(
        spark, tmp_path / "out"
    )
    rows = [row | CLASHING_COLUMNS for row in rows]
    for actual, n_expected in [
        (filtered, 63),
        (deduplicated, 62),
        (decontaminated, 61),
    ]:
        assert_same_rows(actual, rows[:n_expected])
    text = reference_masked_text(pii_text, reference_spans(rows[:61])[60]["spans"])
    assert text.endswith(" [EMAIL]") and "*" in text
    assert_same_rows(
        masked, [*rows[:60], rows[60] | {"text": text, "n_chars": len(text)}]
    )
    assert tokens.filter(
        "doc_id = 60"
    ).first().ids == plain.load_sentencepiece_model().encode(text)


def test_each_stage_matches_reference_on_its_input(spark, any_corpus, tmp_path):
    corpus_pipeline.run(spark, any_corpus, str(tmp_path))
    filtered, deduplicated, decontaminated, masked, tokens = read_stage_results(
        spark, tmp_path
    )
    assert not any(row["base_failed"] for row in plain.quality_counts(filtered))
    components = plain.jaccard_join(filtered)
    assert {row["doc_id"] for row in deduplicated} == {
        row["component_id"] for row in components
    }

    contamination = plain.decontamination(
        deduplicated, read_input_rows(any_corpus, "benchmark")
    )
    assert_same_rows(
        decontaminated,
        [row for row, stats in zip(deduplicated, contamination) if not stats["n_hit"]],
    )
    assert len(masked) == len(decontaminated)
    assert not any(plain.find_identifier_spans(row["text"]) for row in masked)
    assert all(
        row in masked
        for row in decontaminated
        if not plain.find_identifier_spans(row["text"])
    )

    encoded = zip(
        masked,
        map(plain.load_sentencepiece_model().encode, (row["text"] for row in masked)),
    )
    expected = [
        {"doc_id": row["doc_id"], "n_tokens": len(ids), "ids": ids}
        for row, ids in encoded
    ]
    assert_same_rows(tokens, expected)


@pytest.mark.parametrize(
    ("stage", "n_python_steps"),
    [
        ("quality_rules", 0),
        ("decontamination", 1),
        ("personal_data", 0),
        ("sentencepiece", 1),
    ],
)
def test_stage_plan_has_at_most_one_python_operator(
    spark, odd_corpus, stage, n_python_steps
):
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, make_dataframe(spark, make_documents("a")), odd_corpus
    )
    operators = get_plan_operators(result)
    assert (
        sum("Arrow" in name or "Python" in name for name in operators) == n_python_steps
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
