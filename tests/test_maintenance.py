"""Tests that incremental updates match a full rebuild, rewrite only changed data and are idempotent."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.maintenance import daily_report, rides
from ridelake.maintenance.partitions import apply_reissued_files, update_from_landing
from ridelake.plans.landing import land_deliveries, land_typed_files
from ridelake.plans.trip_table import rebuild_from_landing, replace_trip_table
from ridelake.quality.reconciliation import reconcile_files
from ridelake.quality.rules import quarantine_invalid_trips
from ridelake.schema import START_DATE
from ridelake.sources.tables import read_input
from ridelake.sql_files import load_sql
from ridelake.stations.identity import repair_station_ids
from tests.support.builders import (
    make_csv_file,
    make_delivery,
    create_input_df,
    make_trip,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import Stopped, stop_before_publishing


@pytest.fixture
def trips(spark, odd_dir) -> DataFrame:
    return read_input(spark, odd_dir, "trips")


@pytest.fixture
def reloads(spark, odd_dir) -> DataFrame:
    return read_input(spark, odd_dir, "trip_reloads")


def build_out_of_order_batches(reloads: DataFrame) -> list[DataFrame]:
    is_latest = F.dayofmonth("loaded_at") == 9
    return [reloads.filter(is_latest), reloads.filter(~is_latest), reloads]


def extract_partition_dates(paths: set[str]) -> set[str]:
    return {path.split(f"{START_DATE}=")[1].split("/")[0] for path in paths}


def test_rows_without_id_are_stored_separately(trips, warehouse):
    deduplicated = rides.store_unique_rides(trips, warehouse).read()
    missing_id_rides = rides.missing_id_table(warehouse).read()
    assert missing_id_rides.count() == 3
    assert (
        deduplicated.agg(F.sum("n_copies")).first()[0] + missing_id_rides.count()
        == trips.count()
    )


def test_merge_loads_is_order_independent_and_idempotent(
    trips, reloads, odd_dir, warehouse
):
    table = rides.create_ride_table(trips, warehouse)
    files_before = set(table.read().inputFiles())
    with stop_before_publishing(table.name), pytest.raises(Stopped):
        rides.merge_loads(reloads, warehouse)
    assert set(table.read().inputFiles()) == files_before

    for batch in build_out_of_order_batches(reloads):
        rides.merge_loads(batch, warehouse)
    merged = table.read().drop(START_DATE)
    assert_matches_sql(merged, load_sql("maintenance", "merged_rides"), odd_dir)
    assert rides.missing_id_table(warehouse).read().count() == 4
    assert "2024-12-25" in extract_partition_dates(
        files_before & set(merged.inputFiles())
    )


def test_only_affected_partitions_are_rewritten(trips, reloads, odd_dir, warehouse):
    table = replace_trip_table(trips, warehouse)
    files_before = set(table.read().inputFiles())
    with stop_before_publishing("trips"), pytest.raises(Stopped):
        apply_reissued_files(reloads, warehouse)
    report = apply_reissued_files(reloads, warehouse)

    assert {row.outcome for row in report.collect()} == {
        "created",
        "dropped",
        "untouched",
        "rewritten",
    }
    untouched_partitions = table.partitions_of(
        report.filter(F.col("outcome") == "untouched")
    )
    assert (
        extract_partition_dates(files_before & set(table.read().inputFiles()))
        == untouched_partitions
    )

    apply_reissued_files(reloads, warehouse)
    for stored in (table.read(), warehouse.view("trips")):
        assert_matches_sql(stored, load_sql("plans", "refreshed_trips"), odd_dir)


def test_older_reissue_does_not_overwrite_newer_version(
    trips, reloads, odd_dir, warehouse
):
    table = replace_trip_table(trips, warehouse)
    for batch in build_out_of_order_batches(reloads)[:2]:
        apply_reissued_files(batch, warehouse)
    assert_matches_sql(table.read(), load_sql("plans", "refreshed_trips"), odd_dir)


@pytest.mark.parametrize("clustered", [False, True])
def test_update_from_landing_matches_full_rebuild(
    trips, reloads, odd_dir, warehouse, clustered
):
    land_typed_files(trips, warehouse)
    files_before = set(rebuild_from_landing(warehouse, clustered).read().inputFiles())
    land_typed_files(reloads, warehouse)
    with stop_before_publishing("trips"), pytest.raises(Stopped):
        update_from_landing(warehouse)
    table = update_from_landing(warehouse)

    files_after = set(table.read().inputFiles())
    assert "2024-12-25" in extract_partition_dates(files_before & files_after)
    assert bool(table.cluster_by) == clustered
    assert set(update_from_landing(warehouse).read().inputFiles()) == files_after
    assert_matches_sql(
        warehouse.view("trips"), load_sql("plans", "refreshed_trips"), odd_dir
    )


def test_update_deletes_rows_when_reissued_file_is_empty(spark, warehouse):
    batches = [
        [
            make_delivery(1, "a.csv", make_csv_file("a")),
            make_delivery(2, "b.csv", make_csv_file("b")),
        ],
        [make_delivery(3, "a.csv", make_csv_file())],
    ]
    for batch in batches:
        land_deliveries(create_input_df(spark, "trip_files", batch), warehouse)
        table = update_from_landing(warehouse)
    assert [row.ride_id for row in table.read().collect()] == ["b"]


def test_daily_report_ignores_stale_and_duplicate_versions(
    trips, reloads, odd_dir, warehouse
):
    report = daily_report.build_daily_report(trips, warehouse)
    with stop_before_publishing("daily_report"), pytest.raises(Stopped):
        daily_report.update_daily_report(
            reloads.filter(F.dayofmonth("loaded_at") == 2), warehouse
        )
    for batch in build_out_of_order_batches(reloads):
        daily_report.update_daily_report(batch, warehouse)
    assert_matches_sql(report.read(), load_sql("maintenance", "daily_report"), odd_dir)


def test_reconciliation_detects_changes_when_row_counts_match(spark):
    def with_source_file(name: str, *rows: dict) -> list[dict]:
        return [{**row, "source_file": name} for row in rows]

    a, b = make_trip("a"), make_trip("b")
    landed = [
        *with_source_file("reordered", a, b),
        *with_source_file("other copies", a, a, b),
        *with_source_file("slipped", make_trip("a", end_lat=None, end_lng=5.0)),
        *with_source_file("new", a),
    ]
    stored = [
        *with_source_file("reordered", b, a),
        *with_source_file("other copies", a, b, b),
        *with_source_file("slipped", make_trip("a", end_lat=5.0, end_lng=None)),
        *with_source_file("gone", a),
    ]
    report = reconcile_files(
        create_input_df(spark, "trips", landed), create_input_df(spark, "trips", stored)
    )
    assert {row.source_file: row.status for row in report.collect()} == {
        "reordered": "current",
        "other copies": "stale",
        "slipped": "stale",
        "new": "missing",
        "gone": "orphaned",
    }


def test_trips_are_stored_with_repaired_ids(spark, warehouse):
    def make_trips(*routes: tuple[str, str | None]) -> list[dict]:
        return [
            make_trip("x", start_station_id=start, end_station_id=end)
            for start, end in routes
        ]

    corrupted = make_trips(
        ("4410.10", "0042"), ("0042", "4410.10"), ("4410.1", "42.0"), ("QV1", None)
    )
    repair_station_ids(create_input_df(spark, "trips", corrupted), warehouse)
    expected = make_trips(
        ("4410.10", "0042"), ("0042", "4410.10"), ("4410.10", "0042"), ("QV1", None)
    )
    assert_same_rows(warehouse.view("repaired_trips"), expected)


def test_clean_and_quarantined_trips_are_stored_separately(spark, warehouse):
    valid_trip = make_trip("good")
    invalid_trip = make_trip("bad", minutes=-1, member_casual="guest")
    quarantine_invalid_trips(
        create_input_df(spark, "trips", [valid_trip, invalid_trip]), warehouse
    )
    failed = {
        "failed_rules": ["bad_duration", "unknown_rider_type"],
        "verdict": "quarantined",
    }
    passed = {"failed_rules": [], "verdict": "clean"}
    assert_same_rows(warehouse.view("clean_trips"), [valid_trip | passed])
    assert_same_rows(warehouse.view("quarantined_trips"), [invalid_trip | failed])
