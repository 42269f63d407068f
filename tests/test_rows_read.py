"""Tests that jobs share scans of the trip data without changing their results."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from ridelake.maintenance.rides import create_ride_table, merge_loads
from ridelake.operators import quantiles
from ridelake.plans import catalog, mart
from ridelake.plans.trip_table import replace_trip_table
from ridelake.schema import START_DATE
from ridelake.sources.tables import read_input
from ridelake.sql_files import load_sql
from tests.support.builders import (
    create_input_df,
    make_reloaded_trip,
    make_trip,
    write_inputs,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.test_catalog import MODEL_SQL

N_TRIPS = 5_000


@pytest.fixture(scope="module")
def trips(spark, tmp_path_factory) -> DataFrame:
    """Return synthetic trips skewed toward two stations, plus a few edge cases."""
    edge_cases = [
        make_trip("0", minutes=20),
        make_trip(None),
        make_trip(
            "rare", rideable_type="cargo_bike", start_station_id="3", start_lat=11.0
        ),
        make_trip("untyped", rideable_type=None, end_station_id="4"),
        make_trip("undocked", start_station_id=None),
    ]
    rows = edge_cases + [make_trip(str(i)) for i in range(N_TRIPS - len(edge_cases))]
    return read_input(
        spark, write_inputs(tmp_path_factory.mktemp("busy"), trips=rows), "trips"
    )


def count_input_scans(spark: SparkSession, job) -> int:
    """Run ``job`` and return its input record count divided by ``N_TRIPS``, rounded."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_next_stage_id() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds) + 1

    first_stage_id = get_next_stage_id()
    job()
    # A long-running session evicts skipped stages from the status store.
    retained_stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, get_next_stage_id())
    )
    stage_attempts = map(context.statusStore().lastStageAttempt, retained_stage_ids)
    return round(sum(stage.inputRecords() for stage in stage_attempts) / N_TRIPS)


@pytest.mark.parametrize(
    ("heavy_above", "expected"), [(2 * N_TRIPS, 11), (1, 15), (100, 13)]
)
def test_models_share_input_scans(
    spark, trips, warehouse, monkeypatch, heavy_above, expected
):
    monkeypatch.setattr(quantiles, "VALUES_PER_GROUP", heavy_above)
    replace_trip_table(trips, warehouse)
    assert (
        count_input_scans(spark, lambda: catalog.build_catalog(warehouse)) == expected
    )


def test_models_with_skewed_groups_match_reference_sql(
    spark, odd_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(quantiles, "VALUES_PER_GROUP", 5)
    replace_trip_table(read_input(spark, odd_dir, "trips"), warehouse)
    catalog.build_catalog(warehouse)
    for name in catalog.MODELS:
        assert_matches_sql(warehouse.view(name), load_sql(*MODEL_SQL[name]), odd_dir)


@pytest.mark.parametrize(("heavy_above", "expected"), [(2 * N_TRIPS, 8), (1, 10)])
def test_mart_shares_input_scans(
    spark, trips, warehouse, monkeypatch, heavy_above, expected
):
    monkeypatch.setattr(quantiles, "VALUES_PER_GROUP", heavy_above)
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert (
        count_input_scans(spark, lambda: mart.build_ride_mart(trips, warehouse))
        == expected
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == n_partitions


@pytest.mark.parametrize("heavy_above", [2, 1000])
def test_mart_merges_station_id_variants_and_locates_docks_from_departures(
    spark, warehouse, tmp_path, monkeypatch, heavy_above
):
    def make_rides(station_id_variant: str) -> list[dict]:
        null_end_station = {"end_station_id": None, "end_station_name": None}
        return [
            make_trip(
                "a",
                start_station_id="7.10",
                start_station_name="Usual",
                end_station_id="7.10",
            ),
            make_trip(
                "b", start_station_id=station_id_variant, start_station_name="Usual"
            ),
            make_trip("c", end_station_id="1", start_lat=30.0, end_lat=40.0),
            make_trip("d", end_station_id="1", start_lat=None, end_lat=40.0),
            make_trip(
                "at departures",
                start_station_id=None,
                start_lat=30.0,
                end_station_id="3",
            ),
            make_trip(
                "at arrivals", start_station_id=None, start_lat=40.0, start_lng=20.01
            ),
            make_trip(
                "at an end",
                start_station_id=None,
                start_lat=10.01,
                start_lng=20.01,
                **null_end_station,
            ),
        ]

    monkeypatch.setattr(quantiles, "VALUES_PER_GROUP", heavy_above)
    facts = mart.build_ride_mart(
        create_input_df(spark, "trips", [*make_rides("7.1"), make_trip(None)] * 2),
        warehouse,
    )
    imputed_df = (
        facts.read().filter("start_filled").select("ride_id", "start_station_id")
    )
    assert imputed_df.collect() == [("at departures", "1")]
    repaired_dir = write_inputs(tmp_path, trips=make_rides("7.10"))
    stations_df = warehouse.view(mart.STATION_TABLE)
    assert_matches_sql(
        stations_df, load_sql("stations", "station_directory"), repaired_dir
    )


@pytest.mark.parametrize(("is_large", "expected"), [(False, 2), (True, 3)])
def test_upsert_of_newer_load_uses_expected_scan_count(
    spark, trips, warehouse, request, is_large, expected
):
    if is_large:
        request.getfixturevalue("large_lookups")
    table = create_ride_table(trips, warehouse)
    reloads_df = create_input_df(
        spark,
        "trip_reloads",
        [make_reloaded_trip("0", 1), make_reloaded_trip("late", 2)],
    )
    assert (
        count_input_scans(spark, lambda: merge_loads(reloads_df, warehouse)) == expected
    )
    changed_df = table.read().filter("origin != 'kept'").select("ride_id", "origin")
    assert dict(changed_df.collect()) == {"0": "updated", "late": "inserted"}


def test_upsert_leaves_stored_ride_unchanged_unless_load_is_newer(
    spark, warehouse, either_join
):
    def merge(*rows: dict) -> DataFrame:
        return merge_loads(
            create_input_df(spark, "trip_reloads", list(rows)), warehouse
        ).read()

    trip_a = make_trip("a", minutes=50, loaded_at=None)
    trip_b = make_reloaded_trip("b", 5, minutes=50)
    expected = [{**trip_a, "origin": "updated"}, {**trip_b, "origin": "inserted"}]
    create_ride_table(
        create_input_df(spark, "trips", [trip_a, trip_a, make_trip(None)]), warehouse
    )
    merge(make_trip("a", loaded_at=None), trip_b, trip_b, make_reloaded_trip(None, 5))
    merge(make_reloaded_trip("b", 5))
    merge(make_reloaded_trip("b", 4, start="2025-02-01 08:00"))
    assert_same_rows(merge().drop(START_DATE), expected)
