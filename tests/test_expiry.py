"""Tests that version expiry deletes superseded data and retains anything that may still be in use."""

from datetime import timedelta
from pathlib import Path

import pytest

from ridelake.maintenance.partitions import apply_reissued_files
from ridelake.plans.landing import land_typed_files
from ridelake.plans.trip_table import rebuild_from_landing
from ridelake.storage.expiry import (
    DELETED,
    PARTLY_UNUSED,
    UNUSED,
    expire_versions,
    count_stored_trips_per_date,
)
from ridelake.storage.warehouse import Warehouse
from tests.support.builders import create_input_df, make_reloaded_trip, make_trip
from tests.support.compare import get_file_mtimes
from tests.support.faults import Stopped, stop_before_publishing

ZERO_RETENTION = {"min_age": timedelta(0), "move_grace": timedelta(0)}


@pytest.fixture
def reissued(spark, warehouse) -> Warehouse:
    """Land two files with different trip dates in a single load, then replace one of them."""
    initial_trips = [
        make_trip("old"),
        make_trip("kept", "2025-01-11", source_file="b.csv"),
    ]
    land_typed_files(create_input_df(spark, "trips", initial_trips), warehouse)
    rebuild_from_landing(warehouse)
    apply_reissued_files(
        create_input_df(spark, "trip_reloads", [make_reloaded_trip("new", 1)]),
        warehouse,
    )
    return warehouse


def count_stored_rows(warehouse: Warehouse) -> list[int]:
    """Assert that both views show the current rides; return physical row counts for raw and trips."""
    for name in ("external_trips", "trips"):
        assert sorted(row.ride_id for row in warehouse.view(name).collect()) == [
            "kept",
            "new",
        ]
    counts = (
        count_stored_trips_per_date(warehouse, folder).collect()
        for folder in ("raw", "trips")
    )
    return [sum(row.n_rows for row in daily_counts) for daily_counts in counts]


def test_dry_run_and_retention_period_leave_files_unchanged(reissued):
    mtimes_before = get_file_mtimes(reissued.root)
    assert expire_versions(reissued, timedelta(hours=1)) == []
    entries = expire_versions(reissued, dry_run=True, **ZERO_RETENTION)
    assert sorted(entry.state for entry in entries) == [PARTLY_UNUSED, UNUSED, UNUSED]
    assert any(entry.folder.endswith("started_at_date=2025-01-10") for entry in entries)
    assert get_file_mtimes(reissued.root) == mtimes_before


def test_old_folder_of_moved_load_is_retained_during_grace_period(reissued):
    expire_versions(reissued, timedelta(0))
    assert count_stored_rows(reissued) == [4, 2]
    assert [entry.state for entry in expire_versions(reissued, **ZERO_RETENTION)] == [
        DELETED
    ]
    assert count_stored_rows(reissued) == [2, 2]


@pytest.mark.parametrize("table", ["landed_files", "_names"])
def test_interrupted_expiry_can_be_retried(reissued, table):
    with stop_before_publishing(table), pytest.raises(Stopped):
        expire_versions(reissued, **ZERO_RETENTION)
    assert count_stored_rows(reissued) == [4, 3]
    expire_versions(reissued, **ZERO_RETENTION)
    assert count_stored_rows(reissued) == [2, 2]


def test_folders_from_previous_run_are_reported_but_not_deleted(spark, reissued):
    mtimes_before = get_file_mtimes(reissued.root)
    entries = expire_versions(Warehouse(spark, reissued.root), **ZERO_RETENTION)
    assert [entry.state for entry in entries] == [UNUSED] * 3
    assert mtimes_before.items() <= get_file_mtimes(reissued.root).items()


def test_retains_unmanaged_files_uncommitted_writes_and_published_versions(
    spark, reissued
):
    root = Path(reissued.root.removeprefix("file:"))
    unmanaged_paths = [root / "raw" / "notes.txt", root / "trips" / "write=by hand"]
    for path in unmanaged_paths:
        path.write_text("not ours")
    table = reissued.publish_table("numbers", spark.range(1))
    table.replace(spark.range(2))
    commit = table.prepare_replacement(spark.range(3))

    reported_folders = " ".join(
        entry.folder for entry in expire_versions(reissued, **ZERO_RETENTION)
    )
    commit()
    assert all(
        path.exists() and path.name not in reported_folders for path in unmanaged_paths
    )
    assert (reissued.view("numbers").count(), table.read().count()) == (1, 3)
