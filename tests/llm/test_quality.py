"""Test text metrics against the reference, and the MCD estimator against known data and labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.common.workspace import workspace
from ridelake.llm.quality import chi_square
from ridelake.llm.quality.mcd import RobustModels
from ridelake.llm.quality.rules import evaluate_quality
from tests.llm import plain
from tests.llm.corpus import (
    assert_matches_expected,
    make_documents,
    make_dataframe,
    prose,
)
from tests.support.compare import read_input_rows


def test_quality_rules_match_reference_and_labels(spark, any_corpus, sample_dir):
    result = queries.quality_rules(spark, any_corpus)
    assert_matches_expected(
        result, plain.quality_counts(read_input_rows(any_corpus, "documents"))
    )
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()

    if any_corpus == sample_dir:
        predictions = dict(
            result.filter("NOT base_failed").select("doc_id", "kept").collect()
        )
        labels = [
            row
            for row in read_input_rows(sample_dir, "labels")
            if row["doc_id"] in predictions
        ]
        for quality in (0, 1):
            correct = [
                predictions[row["doc_id"]] == quality
                for row in labels
                if row["quality"] == quality
            ]
            assert np.mean(correct) > 0.98


def test_quality_is_evaluated_within_peer_group(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    rows = [
        *make_documents(
            *map(prose, range(60)), *map(make_table_text, range(25)), source="prose"
        ),
        *make_documents(*[make_table_text(7)] * 200, source="prose"),
        *make_documents(*map(make_table_text, range(60)), prose(1), source=None),
        *make_documents(prose(2), source="rare"),
        *make_documents(prose(3), lang=None),
    ]
    for doc_id, row in enumerate(rows):
        row["doc_id"] = doc_id
    result = evaluate_quality(make_dataframe(spark, rows)).orderBy("doc_id").collect()
    assert [row.kept for row in result[:-2]] == [True] * 60 + [False] * 225 + [
        True
    ] * 60 + [False]
    expected_groups = ['{"lang":"xx","source":null}', '{"lang":"xx"}', "{}"]
    assert [row.peer_group for row in result[-3:]] == expected_groups


def test_outlier_filter_is_skipped_with_too_few_documents(spark):
    result = evaluate_quality(
        make_dataframe(spark, make_documents(prose(1), prose(2).upper(), "short"))
    )
    actual = result.orderBy("doc_id").select("kept", "distance").collect()
    assert actual == [(True, None), (True, None), (False, None)]


def test_mcd_estimate_is_robust_to_one_third_outliers(spark, either_join):
    rng = np.random.default_rng(3)
    covariance = np.array([[4.0, 1.8, 0.0], [1.8, 1.0, 0.0], [0.0, 0.0, 0.0]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 3000)
    # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
    outliers = rng.normal([-3, 4.5, 3], 0.4, (1500, 3))
    groups = {"clean": inliers, "mixed": np.concatenate([inliers, outliers])}
    rows = [
        (name, n >= 3000, p.tolist())
        for name, g in groups.items()
        for n, p in enumerate(g)
    ]

    with workspace(spark) as scratch:
        points = spark.createDataFrame(rows, ["group", "is_outlier", "features"])
        models = RobustModels(scratch.store(points), [0.01, 0.01, 0.5], 0.6, scratch)
        estimates = {row.group: row for row in models.table.collect()}
        is_flagged = F.col("squared_distance") > chi_square.quantile(0.999, 3)
        flag_rates = (
            models.with_distance(points)
            .groupBy("is_outlier")
            .agg(F.avg(is_flagged.cast("int")))
        )
        assert dict(flag_rates.collect()) == {
            True: 1,
            False: pytest.approx(0, abs=0.01),
        }
    assert all(
        row.centre == pytest.approx([1, 2, 3], abs=0.2) for row in estimates.values()
    )
    estimated_covariance = np.linalg.inv(
        np.reshape(estimates["clean"].precision, (3, 3))
    )
    assert estimated_covariance[:2, :2] == pytest.approx(covariance[:2, :2], rel=0.3)


@pytest.mark.parametrize(
    ("degrees", "tabulated"), [(1, 5.024), (2, 7.378), (5, 12.833), (8, 17.535)]
)
def test_chi_square_quantiles(degrees, tabulated):
    assert chi_square.quantile(0.975, degrees) == pytest.approx(tabulated, abs=1e-3)
