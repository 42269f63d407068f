"""Tests that streams match batch results regardless of arrival order, batch boundaries or restarts."""

import random
from collections.abc import Callable
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ridelake.plans.landing import land_typed_files
from ridelake.plans.trip_table import (
    MixedLoadModesError,
    rebuild_from_landing,
    trip_table,
)
from ridelake.sources.tables import stream_input
from ridelake.sql_files import load_sql
from ridelake.streaming import job as stream_job
from ridelake.streaming import loads
from ridelake.streaming import queries as streaming
from ridelake.streaming.close_out import HourlyCloseOut
from ridelake.streaming.job import StreamJob
from tests.support import plain_files
from tests.support.builders import (
    add_input_file,
    parse_timestamp,
    create_input_df,
    make_reloaded_trip,
    make_trip,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    collect_rows,
    get_file_mtimes,
)
from tests.support.faults import fail_before_commit, stop_before_publishing


@pytest.fixture
def feed(spark, odd_dir, tmp_path) -> Callable[..., DataFrame]:
    """Return a runner that streams shuffled rows in three batches, failing the second before commit."""

    def run(make_job: Callable[..., StreamJob], *tables: str) -> DataFrame:
        rows_by_table = {table: read_input_rows(odd_dir, table) for table in tables}
        for table in tables:
            random.Random(3).shuffle(rows_by_table[table])
        for batch_index in range(3):
            for table in tables:
                add_input_file(
                    tmp_path / "input", table, rows_by_table[table][batch_index::3]
                )
            streams = [
                stream_input(spark, str(tmp_path / "input"), table) for table in tables
            ]
            job = make_job(*streams)
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    fail_before_commit(job).run()
            else:
                job.run()
        return job.read_result()

    return run


def test_streaming_into_batch_rebuilt_table_is_rejected(spark, odd_dir, warehouse):
    land_typed_files(create_input_df(spark, "trips", [make_trip("landed")]), warehouse)
    rebuild_from_landing(warehouse)
    with pytest.raises(MixedLoadModesError):
        loads.records_to_table(stream_input(spark, odd_dir, "trip_records"), warehouse)


def test_running_stream_publishes_and_compacts(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_job, "WRITES_PER_PARTITION", 3)
    for i in range(12):
        add_input_file(tmp_path / "input", "trip_records", [{"ride_id": str(i)}])
    records_df = stream_input(
        spark, str(tmp_path / "input"), "trip_records", files_per_batch=1
    )
    query = loads.records_to_table(records_df, warehouse).start(every="0 seconds")
    try:
        query.processAllAvailable()
        assert warehouse.view("trips").count() == 12
    finally:
        query.stop()
    assert trip_table(warehouse).writes_per_partition().total() <= 3


def test_ride_update_reads_only_affected_date_partitions(spark, warehouse, tmp_path):
    def ingest_reloads(*rows: dict) -> None:
        add_input_file(tmp_path / "input", "trip_reloads", list(rows))
        reloads_df = stream_input(spark, str(tmp_path / "input"), "trip_reloads")
        loads.newest_rides(reloads_df, warehouse, state_partitions=2).run()

    ingest_reloads(
        make_reloaded_trip("moved", 1, start="2025-01-01"),
        make_reloaded_trip("other", 1, start="2025-01-20"),
    )
    [unaffected_file] = (
        path for path in get_file_mtimes(warehouse.root) if path.match("*-01-20/part*")
    )
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"made unreadable for the test")
    ingest_reloads(make_reloaded_trip("moved", 2, start="2025-01-02"))
    unaffected_file.write_bytes(original_bytes)
    start_times = (
        warehouse.view("newest_rides").select("ride_id", "started_at").collect()
    )
    assert sorted(start_times) == [
        ("moved", parse_timestamp("2025-01-02")),
        ("other", parse_timestamp("2025-01-20")),
    ]


def test_deduplicates_across_restarts(feed, odd_dir, warehouse):
    def make_job(trips_df: DataFrame, reloads_df: DataFrame) -> StreamJob:
        return loads.distinct_trips(
            trips_df.unionByName(reloads_df.drop("loaded_at")), warehouse
        )

    result_df = feed(make_job, "trips", "trip_reloads")
    assert_matches_sql(result_df, load_sql("streaming", "distinct_trips"), odd_dir)


def test_files_are_landed_regardless_of_arrival_order(feed, odd_dir, warehouse):
    result_df = feed(
        lambda deliveries_df: loads.files_to_landing(deliveries_df, warehouse),
        "trip_files",
    )
    expected = plain_files.landed_rows(
        read_input_rows(odd_dir, "trip_files"), "delivery_id"
    )
    assert_same_rows(result_df, expected)


def test_files_are_landed_from_full_input_table(spark, any_data_dir):
    expected = plain_files.landed_rows(
        read_input_rows(any_data_dir, "trip_files"), "delivery_id"
    )
    assert_same_rows(streaming.stream_files_to_landing(spark, any_data_dir), expected)


def test_rerun_without_new_input_is_noop(spark, odd_dir, warehouse):
    job = loads.files_to_landing(stream_input(spark, odd_dir, "trip_files"), warehouse)
    job.run()
    initial_mtimes = get_file_mtimes(warehouse.root)
    job.run()
    assert get_file_mtimes(warehouse.root) == initial_mtimes


def test_hourly_counts_include_every_trip_with_start_time(spark, any_data_dir):
    sql = load_sql("streaming", "hourly_trips")
    assert_matches_sql(
        streaming.stream_hourly_close_out(spark, any_data_dir), sql, any_data_dir
    )


def test_hourly_windows_close_after_one_day_watermark_and_stay_immutable(
    spark, warehouse, tmp_path
):
    close_out = HourlyCloseOut(warehouse, last_plausible_year=2025)

    def prepare_job(*start_times: str) -> StreamJob:
        add_input_file(
            tmp_path / "input",
            "trips",
            [make_trip(start, start) for start in start_times],
        )
        return close_out.job(stream_input(spark, str(tmp_path / "input"), "trips"))

    window_start = parse_timestamp("2025-01-10 08:00")
    assert (
        prepare_job("2025-01-10 08:10", "2025-01-11 08:59:59.999999", "2036-01-01")
        .run()
        .isEmpty()
    )

    prepare_job("2025-01-10 08:20", "2025-01-11 09:00").run()
    assert collect_rows(close_out.closed_hours.read()) == [
        {"hour_start": window_start, "trips": 2}
    ]

    job = prepare_job(
        "2025-01-10 08:30", "2025-01-10 07:30", "2025-01-10 09:30", "2025-01-11 10:00"
    )
    for table in ("hour_state", "closed_hours"):
        with stop_before_publishing(table), pytest.raises(StreamingQueryException):
            job.run()
    job.run()
    close_out.end_of_input()
    prepare_job("2036-01-01 00:30").run()

    counts = {row.hour_start: row[1:] for row in close_out.read().collect()}
    hour = timedelta(hours=1)
    assert counts == {
        window_start - hour: (1, 0, 1),
        window_start: (3, 2, 1),
        window_start + hour: (1, 1, 0),
        window_start + 24 * hour: (1, 1, 0),
        window_start + 25 * hour: (1, 1, 0),
        window_start + 26 * hour: (1, 1, 0),
        parse_timestamp("2036-01-01"): (2, 1, 1),
    }
    assert close_out.closed_hours.read().count() == 6
    assert close_out.late_trips.read().count() == 3
