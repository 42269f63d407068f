"""Tests that the skew-safe operators return the same results as their built-in Spark equivalents."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators import quantiles
from ridelake.operators.joins import join_lookup, join_on
from ridelake.operators.ordered import with_previous_row
from ridelake.operators.quantiles import exact_quantiles
from ridelake.session import session_settings
from tests.support.compare import assert_same_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return a DataFrame with skewed group sizes, a null key and many duplicate values."""
    rng = random.Random(1)
    keys = ["hot"] * 400 + [None] * 61 + ["pair"] * 2 + ["single"] + list("abcdefg") * 9
    values = [rng.choice([0.0, 5.0, rng.uniform(-20, 20)]) for _ in keys]
    data = [
        *zip(range(len(keys)), keys, values),
        (-1, "hot", None),
        (-2, "no values", None),
    ]
    return (
        spark.createDataFrame(data, "id long, key string, value double")
        .repartition(8)
        .cache()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, rows, either_join, how):
    data = [("hot", 1), ("hot", 2), (None, 3), ("single", 4), ("unused", 5)]
    lookup = spark.createDataFrame(data, "key string, label int")
    assert_same_rows(
        join_lookup(rows, lookup, ["key"], how), join_on(rows, lookup, ["key"], how)
    )


def test_join_is_null_safe(spark, rows):
    lookup = spark.createDataFrame([(None,)], "key string")
    assert join_on(rows, lookup, ["key"]).count() == 61


def test_skewed_join_key_is_spread_across_partitions(spark, rows, large_lookups):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        joined = join_lookup(rows, rows.select("key").distinct(), ["key"])
        key_partitions = joined.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 2
    )


@pytest.mark.parametrize(
    ("bin_width", "heavy_above"),
    [(0.001, 0.5), (3, 0.5), (1000, 0.5), (3, 50), (3, 1000)],
)
def test_exact_quantiles_match_percentile(
    rows, either_join, monkeypatch, bin_width, heavy_above
):
    monkeypatch.setattr(quantiles, "VALUES_PER_GROUP", heavy_above)
    probabilities = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    percentiles = [
        F.percentile("value", p).alias(name) for name, p in probabilities.items()
    ]
    groups = rows.dropna(subset="value").groupBy("key")
    expected = groups.agg(F.count("*").alias("n_values"), *percentiles)
    assert_same_rows(
        exact_quantiles(rows, ["key"], "value", probabilities, bin_width), expected
    )


@pytest.mark.parametrize("heavy_above", [0.5, 2, 4, 1000])
def test_precomputed_group_sizes_do_not_change_medians(spark, monkeypatch, heavy_above):
    monkeypatch.setattr(quantiles, "VALUES_PER_GROUP", heavy_above)
    groups = {
        "busy": [1.0, 2.0, 2.0, 2.5, 7.0, 9.0],
        None: [4.0, 5.0],
        "lone": [3.0],
        "": [None],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "key string, value double")
    medians = quantiles.exact_median(df, ["key"], "value", 3, df.groupBy("key").count())
    assert set(medians.collect()) == {
        ("busy", 6, 2.25),
        (None, 2, 4.5),
        ("lone", 1, 3.0),
    }


def test_with_previous_row_matches_lag(rows):
    previous_row = F.lag(F.struct("value", "id")).over(
        Window.partitionBy("key").orderBy("value", "id")
    )
    actual = with_previous_row(
        rows, ["key"], ["value", "id"], F.floor(F.col("value") / 3)
    )
    assert_same_rows(actual, rows.withColumn("previous", previous_row))
