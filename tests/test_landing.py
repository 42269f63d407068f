"""Tests for landing zone ingestion, including reruns and recovery from interrupted loads."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelake.plans import landing
from ridelake.plans import queries as plans
from ridelake.plans.catchup import catch_up
from ridelake.quality import deliveries as audits
from ridelake.sources.folders import read_deliveries
from ridelake.sources.tables import read_input
from ridelake.storage.landing import LandingZone
from tests.support import plain_files
from tests.support.builders import (
    make_csv_file,
    make_delivery,
    make_download,
    create_input_df,
    make_zip_file,
)
from tests.support.compare import assert_same_rows, read_input_rows, get_file_mtimes
from tests.support.faults import Stopped, stop_before_publishing


def collect_file_ride_pairs(zone: LandingZone) -> list[tuple[str, str]]:
    return sorted(map(tuple, zone.read().select("source_file", "ride_id").collect()))


def daily_runs(deliveries: list[dict]) -> list[dict]:
    """Return the expected run log for processing the deliveries one day at a time."""
    start_date = date(2025, 1, 1)
    end_date = max([start_date, *(row["delivered_at"].date() for row in deliveries)])
    files, n_processed, runs = plain_files.trip_files(deliveries), 0, []
    for run_date in (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ):
        delivered = [
            (row, file) for row, file in files if row["delivered_at"].date() <= run_date
        ]
        landed = plain_files.landed_files(delivered)
        runs.append(
            {
                "run_date": run_date,
                "accepted": sum(
                    file.reason is None for _, file in delivered[n_processed:]
                ),
                "rejected": sum(
                    file.reason is not None for _, file in delivered[n_processed:]
                ),
                "landed_files": len(landed),
                "landed_rows": sum(len(file.records) for _, file in landed.values()),
            }
        )
        n_processed = len(delivered)
    return runs


def test_csv_files_are_landed(spark, any_data_dir):
    expected = plain_files.landed_rows(read_input_rows(any_data_dir, "trip_files"))
    assert_same_rows(plans.csv_files_to_landing(spark, any_data_dir), expected)


def test_archives_are_landed(spark, any_data_dir):
    deliveries = plain_files.archive_members_to_deliveries(
        read_input_rows(any_data_dir, "trip_archives")
    )
    expected = plain_files.landed_rows(deliveries)
    assert_same_rows(plans.archives_to_landing(spark, any_data_dir), expected)


def test_files_are_replaced_by_name_across_runs(spark, warehouse):
    def land(*rows: dict) -> LandingZone:
        return landing.land_deliveries(
            create_input_df(spark, "trip_files", list(rows)), warehouse
        )

    names = ["kept.csv", "replaced.csv", "emptied.csv", "spoiled.csv"]
    land(
        *[
            make_delivery(i, name, make_csv_file("old"), "2025-01-05")
            for i, name in enumerate(names)
        ]
    )
    zone = land(
        make_delivery(10, "replaced.csv", make_csv_file("new", "new"), "2025-01-06"),
        make_delivery(11, "emptied.csv", make_csv_file(), "2025-01-06"),
        make_delivery(12, "spoiled.csv", b"\xff", "2025-01-06"),
        make_delivery(13, "kept.csv", make_csv_file("older"), "2025-01-04"),
    )
    assert collect_file_ride_pairs(zone) == [
        ("kept.csv", "old"),
        ("replaced.csv", "new"),
        ("replaced.csv", "new"),
        ("spoiled.csv", "old"),
    ]
    rejected = landing.delivery_log(warehouse).read().dropna(subset="reason")
    assert rejected.select("delivery_id", "reason").collect() == [(12, "encoding")]
    for path in get_file_mtimes(warehouse.path("raw")):
        if path.suffix == ".parquet":
            assert pq.read_schema(path).names == sorted(pq.read_schema(path).names)


def test_compaction_preserves_rows_and_allows_further_loads(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(landing, "_WRITES_PER_LOG", 2)

    def land(delivery_id: int, *names: str) -> LandingZone:
        rows = [
            make_delivery(delivery_id, name, make_csv_file(f"load {delivery_id}"))
            for name in names
        ]
        return landing.land_deliveries(
            create_input_df(spark, "trip_files", rows), warehouse
        )

    land(1, "a.csv", "b.csv")
    zone = land(3, "b.csv", "c.csv")
    zone.compact()
    assert collect_file_ride_pairs(zone) == [
        ("a.csv", "load 1"),
        ("b.csv", "load 3"),
        ("c.csv", "load 3"),
    ]
    assert (len(zone.load_ids()), len(zone.unused_folders())) == (1, 2)

    land(2, "a.csv", "c.csv")
    assert collect_file_ride_pairs(zone) == [
        ("a.csv", "load 2"),
        ("b.csv", "load 3"),
        ("c.csv", "load 3"),
    ]
    log = landing.delivery_log(warehouse)
    assert (log.read().count(), log.writes_per_partition().total()) == (6, 1)


def test_rerun_writes_nothing(spark, odd_dir, warehouse):
    downloads = read_input(spark, odd_dir, "trip_archives")
    landing.land_archives(downloads, warehouse)
    mtimes_before = get_file_mtimes(warehouse.root)
    landing.land_archives(downloads, warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_load_without_trip_files_writes_nothing(spark, warehouse):
    deliveries = create_input_df(
        spark, "trip_files", [make_delivery(1, "notes.txt", b"text")]
    )
    assert landing.land_deliveries(deliveries, warehouse).read().isEmpty()
    assert not get_file_mtimes(warehouse.root)


@pytest.mark.parametrize("table", ["landed_files", "delivery_log", "download_log"])
def test_interrupted_load_can_be_retried(spark, warehouse, table):
    first = make_download(
        1, "a.zip", make_zip_file(("f.csv", make_csv_file("old"))), "2025-01-01"
    )
    second = make_download(
        2, "a.zip", make_zip_file(("f.csv", make_csv_file("new"))), "2025-01-02"
    )
    zone = landing.land_archives(
        create_input_df(spark, "trip_archives", [first]), warehouse
    )
    downloads = create_input_df(spark, "trip_archives", [first, second])
    with stop_before_publishing(table), pytest.raises(Stopped):
        landing.land_archives(downloads, warehouse)
    assert collect_file_ride_pairs(zone) == [
        ("f.csv", "old" if table == "landed_files" else "new")
    ]

    landing.land_archives(downloads, warehouse)
    assert collect_file_ride_pairs(zone) == [("f.csv", "new")]
    assert landing.delivery_log(warehouse).read().count() == 2
    assert landing.download_log(warehouse).read().count() == 2
    assert len(zone.unused_folders()) == (2 if table == "landed_files" else 1)


def test_folder_ingestion_picks_up_new_and_modified_files(spark, warehouse, tmp_path):
    folder = tmp_path / "work folder"
    (folder / "sub").mkdir(parents=True)

    def land() -> LandingZone:
        return landing.land_deliveries(read_deliveries(spark, str(folder)), warehouse)

    def write_csv(name: str, ride_id: str, mtime: int) -> None:
        Path(folder, name).write_bytes(make_csv_file(ride_id))
        os.utime(folder / name, (mtime, mtime))

    assert collect_file_ride_pairs(land()) == []
    for name in ("a (1).csv", "b.csv", "c.CSV", "sub/d.csv"):
        write_csv(name, "first", mtime=1_000)
    assert collect_file_ride_pairs(land()) == [
        ("a (1).csv", "first"),
        ("b.csv", "first"),
    ]
    write_csv("b.csv", "again", mtime=2_000)
    assert collect_file_ride_pairs(land()) == [
        ("a (1).csv", "first"),
        ("b.csv", "again"),
    ]
    for ride_id, mtime in [
        ("with an older time", 500),
        ("again", 2_000),
        ("first", 1_000),
    ]:
        write_csv("b.csv", ride_id, mtime)
        assert collect_file_ride_pairs(land()) == [
            ("a (1).csv", "first"),
            ("b.csv", ride_id),
        ]
    assert landing.delivery_log(warehouse).read().count() == 4


def test_folder_listing_includes_hidden_and_empty_files(
    spark, warehouse, tmp_path, monkeypatch
):
    folder, names = tmp_path / "_work", ["a.csv", "_b.csv", ".c.csv", "50% {d}#?.csv"]
    folder.mkdir()
    # These two files are deliberately invalid and should be rejected.
    contents = {"empty.csv": b"", "bad.csv": b"\xff" * 25}
    contents |= {name: make_csv_file(name) for name in names}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    deliveries = read_deliveries(spark, str(folder))

    zone = landing.land_deliveries(deliveries, warehouse, part_bytes=40)
    assert collect_file_ride_pairs(zone) == sorted(zip(names, names))
    audit = (
        audits.audit_deliveries(deliveries, warehouse)
        .read()
        .select("file_path", "reason")
    )
    rejected = {"empty.csv": "empty_file", "bad.csv": "encoding"}
    assert dict(audit.collect()) == dict.fromkeys(names) | rejected

    monkeypatch.setattr(audits, "PART_BYTES", 10)
    quarantined = (
        audits.quarantine_files(deliveries, warehouse)
        .read()
        .orderBy("file_path", "part_no")
    )
    assert [len(row.content) for row in quarantined.collect()] == [10, 10, 5, 0]


def test_active_load_count_stays_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr(landing, "_MOST_LOADS", 2)
    for i in range(5):
        deliveries = create_input_df(
            spark, "trip_files", [make_delivery(i, f"{i}.csv", make_csv_file("x"))]
        )
        zone = landing.land_deliveries(deliveries, warehouse)
        assert len(zone.load_ids()) <= 2
    assert collect_file_ride_pairs(zone) == [(f"{i}.csv", "x") for i in range(5)]


def test_previously_landed_files_are_not_reopened(
    spark, warehouse, tmp_path, either_join
):
    old_path = tmp_path / "folder" / "old.csv"
    new_path = tmp_path / "folder" / "new.csv"
    old_path.parent.mkdir()
    old_path.write_bytes(make_csv_file(*["old"] * 50))
    os.utime(old_path, (1_000, 1_000))
    landing.land_deliveries(read_deliveries(spark, str(old_path.parent)), warehouse)

    new_path.write_bytes(make_csv_file("new"))
    deliveries = read_deliveries(spark, str(old_path.parent))
    old_path.unlink()
    zone = landing.land_deliveries(deliveries, warehouse)
    assert zone.read().count() == 51


def test_catch_up_totals_include_files_from_other_loads(spark, warehouse):
    manual_delivery = make_delivery(1, "a.csv", make_csv_file("a"), "2025-01-01")
    landing.land_deliveries(
        create_input_df(spark, "trip_files", [manual_delivery]), warehouse
    )
    daily_delivery = make_delivery(2, "b.csv", make_csv_file("b", "c"), "2025-01-02")
    runs = catch_up(
        create_input_df(spark, "trip_files", [manual_delivery, daily_delivery]),
        warehouse,
    ).read()
    assert [row[1:] for row in runs.orderBy("run_date").collect()] == [
        (0, 0, 1, 1),
        (1, 0, 2, 3),
    ]


def test_catch_up_logs_every_day(spark, any_data_dir):
    expected = daily_runs(read_input_rows(any_data_dir, "trip_files"))
    assert_same_rows(plans.daily_catchup_load(spark, any_data_dir), expected)


def test_catch_up_resumes_from_first_incomplete_day(spark, odd_dir, warehouse):
    deliveries = read_input(spark, odd_dir, "trip_files")
    rows = read_input_rows(odd_dir, "trip_files")
    assert catch_up(deliveries, warehouse, through=date(2025, 1, 2)).read().count() == 2
    mtimes_before = get_file_mtimes(warehouse.path("raw"))
    catch_up(deliveries, warehouse, through=date(2025, 1, 3))
    assert get_file_mtimes(warehouse.path("raw")) == mtimes_before

    with stop_before_publishing("daily_runs"), pytest.raises(Stopped):
        catch_up(deliveries, warehouse)
    for _ in range(2):
        assert_same_rows(catch_up(deliveries, warehouse).read(), daily_runs(rows))
    assert_same_rows(LandingZone(warehouse).read(), plain_files.landed_rows(rows))


def test_catch_up_ingests_late_arriving_delivery(spark, warehouse):
    on_time_delivery = make_delivery(1, "a.csv", make_csv_file("a"), "2025-01-02")
    late_delivery = make_delivery(2, "b.csv", make_csv_file("b", "c"), "2025-01-01")
    catch_up(create_input_df(spark, "trip_files", [on_time_delivery]), warehouse)
    deliveries = create_input_df(spark, "trip_files", [on_time_delivery, late_delivery])
    runs = (
        catch_up(deliveries, warehouse, through=date(2025, 1, 3))
        .read()
        .orderBy("run_date")
    )
    assert [row[1:] for row in runs.collect()] == [
        (0, 0, 0, 0),
        (1, 0, 1, 1),
        (1, 0, 2, 3),
    ]
