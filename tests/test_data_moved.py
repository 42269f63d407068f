"""Tests that jobs shuffle only rides with potential key matches and store trips compactly."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.maintenance import rides
from ridelake.operators import joins, key_filter
from ridelake.operators.joins import Lookup
from ridelake.plans.landing import land_typed_files
from ridelake.plans.trip_table import rebuild_from_landing
from ridelake.schema import (
    COORDINATE_COLUMNS,
    TRIP_COLUMNS_WITH_SOURCE,
    START_DATE,
    TEXT_COLUMNS,
)
from ridelake.sources.tables import read_input
from ridelake.sql_files import load_sql
from ridelake.storage.warehouse import Warehouse
from tests.support.compare import assert_matches_sql

N_RIDES = 20_000


def distinct_trips(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate synthetic trips for a single day, each with a distinct ID and values."""

    def hash_row_id(salt: str):
        return F.xxhash64("id", F.lit(salt))

    columns = {name: F.hex(hash_row_id(name)) for name in TEXT_COLUMNS}
    columns |= {name: hash_row_id(name) / 2.0**58 for name in COORDINATE_COLUMNS}
    noon = F.lit("2025-01-10 12:00:00").cast("timestamp_ntz")
    columns |= {"started_at": noon, "ended_at": noon, "source_file": F.lit("a.csv")}
    return (
        spark.range(n_rows, numPartitions=2)
        .withColumns(columns)
        .select(*TRIP_COLUMNS_WITH_SOURCE)
    )


def measure_shuffle_bytes(spark: SparkSession, job) -> int:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


@pytest.fixture(scope="module")
def one_shuffle(spark) -> int:
    """Return the bytes written by one full shuffle of all rides."""
    shuffled_df = distinct_trips(spark, N_RIDES).repartition("ride_id")
    return measure_shuffle_bytes(
        spark, shuffled_df.write.format("noop").mode("overwrite").save
    )


@pytest.fixture
def full_filters(monkeypatch) -> None:
    """Shrink the key filters to force a high false positive rate."""
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 11)
    monkeypatch.setattr(key_filter, "_bits", lambda _: F.lit(1))


def test_large_merge_does_not_shuffle_unmatched_rides(
    spark, warehouse, one_shuffle, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    table = rides.create_ride_table(distinct_trips(spark, N_RIDES), warehouse)
    reloads = distinct_trips(spark, 200).withColumn("loaded_at", F.col("ended_at"))

    assert (
        measure_shuffle_bytes(spark, lambda: rides.merge_loads(reloads, warehouse))
        < one_shuffle / 4
    )
    origin_counts = dict(table.read().groupBy("origin").count().collect())
    assert origin_counts == {"kept": N_RIDES - 200, "updated": 200}


def test_filter_false_positives_do_not_affect_merge(
    spark, odd_dir, warehouse, large_lookups, full_filters
):
    rides.create_ride_table(read_input(spark, odd_dir, "trips"), warehouse)
    merged_df = rides.merge_loads(
        read_input(spark, odd_dir, "trip_reloads"), warehouse
    ).read()
    assert_matches_sql(
        merged_df.drop(START_DATE), load_sql("maintenance", "merged_rides"), odd_dir
    )


@pytest.mark.parametrize("kind", ["long", "int"])
def test_large_lookup_matches_null_and_mixed_type_join_keys(spark, large_lookups, kind):
    lookup = Lookup(
        spark.sql(f"SELECT explode(array(CAST(1 AS {kind}), NULL)) AS key"), ["key"]
    )
    df = spark.sql("SELECT explode(array(1L, 1L, 2L, NULL)) AS key")
    assert dict(lookup.join(df, "left_semi").groupBy("key").count().collect()) == {
        1: 2,
        None: 1,
    }


def test_deduplication_does_not_shuffle_unique_rides(spark, warehouse, one_shuffle):
    trips = distinct_trips(spark, N_RIDES).union(distinct_trips(spark, 200))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rides.store_unique_rides(trips, warehouse)
    )
    assert shuffle_bytes < one_shuffle / 4
    copy_counts = dict(
        warehouse.view("unique_rides").groupBy("n_copies").count().collect()
    )
    assert copy_counts == {1: N_RIDES - 200, 2: 200}


def test_stored_trips_are_smaller_than_plain_parquet(spark, tmp_path):
    def get_parquet_size(folder: Path) -> int:
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    trips = distinct_trips(spark, N_RIDES)
    warehouse = Warehouse(spark, str(tmp_path))
    trips.write.parquet(str(tmp_path / "plain"))
    land_typed_files(trips, warehouse)
    rebuild_from_landing(warehouse)
    for subdir in ("raw", "trips"):
        assert (
            0
            < get_parquet_size(tmp_path / subdir)
            < 0.8 * get_parquet_size(tmp_path / "plain")
        )
