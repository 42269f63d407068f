"""Test that results are unchanged when hot keys are salted and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.common import documents as joined_documents
from ridelake.llm.common.documents import text_key, join_text_results
from ridelake.session import session_settings
from tests.llm import plain
from tests.llm.corpus import (
    assert_matches_expected,
    make_documents,
    make_dataframe,
    prose,
    write_tables,
)
from tests.test_operators import FORCE_SHUFFLE_CONF


@pytest.fixture(autouse=True)
def everything_is_large(spark, large_lookups, monkeypatch):
    monkeypatch.setattr(joined_documents, "DOCUMENTS_PER_TASK", 3)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.mark.parametrize(
    ("query", "brute_force"),
    [
        (queries.substring_dedup, plain.substring_dedup),
        (queries.jaccard_join, plain.jaccard_join),
        (queries.personal_data, plain.identifier_counts),
    ],
)
def test_matches_reference_on_skewed_corpus(spark, tmp_path, query, brute_force):
    # The email address is synthetic.
    near_duplicates = [f"{prose(1)} ann@example.org {index}" for index in range(30)]
    rows = make_documents(*[prose(0)] * 30, *near_duplicates, *map(prose, range(2, 32)))
    assert_matches_expected(
        query(spark, write_tables(tmp_path, documents=rows)), brute_force(rows)
    )


def test_duplicate_texts_are_spread_across_partitions(spark):
    duplicates = make_dataframe(spark, make_documents(*["same"] * 80)).repartition(8)
    joined = join_text_results(
        duplicates, duplicates.select(text_key(), "lang").distinct(), "doc_id"
    )
    assert len(set(joined.select("lang", F.spark_partition_id()).collect())) > 2
