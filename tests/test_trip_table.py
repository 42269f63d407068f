"""Tests for the trip table job, the reporting models job and the end-to-end pipeline."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ridelake.functions.times import DurationLimits, Period
from ridelake.plans import models, trip_table
from ridelake.plans import queries as plans
from ridelake.plans.end_to_end import run_all_jobs
from ridelake.schema import TRIP_COLUMNS_WITH_SOURCE
from ridelake.session import session_settings
from ridelake.sources.tables import input_path, read_input
from ridelake.sql_files import load_sql
from tests.support import plain_files
from tests.support.builders import (
    make_csv_file,
    create_input_df,
    make_trip,
    write_inputs,
    make_zip_file,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    run_sql,
    get_file_mtimes,
)
from tests.support.faults import Stopped, stop_before_publishing

SUMMARY_COLUMNS = {
    "total_trips": "NULL, NULL, trips, distinct_rides",
    "top_start_stations": "start_station_id, start_station_name, trips, station_rank",
    "ride_efficiency": "rideable_type, NULL, trips, kmh",
    "duration_classes": "duration_class, NULL, trips, pct",
    "daily_trips": "strftime(started_at_date, '%Y-%m-%d'), NULL, trips, moving_avg_7",
    "member_vs_casual": "member_casual, NULL, trips, pct",
}


def compute_expected_summary(data_dir: str) -> list[dict]:
    selects = [
        f"SELECT '{name}', {columns}::DOUBLE FROM ({load_sql('reports', name)})"
        for name, columns in SUMMARY_COLUMNS.items()
    ]
    sql = f"FROM ({' UNION ALL '.join(selects)}) AS summary(report, label, detail, trips, measure)"
    return run_sql(sql, data_dir).to_pylist()


def test_rebuild_replaces_table_only_on_success(spark, warehouse, tmp_path):
    def land_trips(*trips: dict) -> None:
        data_dir = write_inputs(tmp_path, trips=list(trips))
        trip_table.register_external_table(input_path(data_dir, "trips"), warehouse)

    land_trips(make_trip("old", "2025-01-01"))
    table = trip_table.rebuild_trip_table(warehouse)
    land_trips(make_trip("new", "2025-01-02"), make_trip("undated", started_at=None))
    with stop_before_publishing("trips"), pytest.raises(Stopped):
        trip_table.rebuild_trip_table(warehouse)
    for trips_df in (table.read(), warehouse.view("trips")):
        assert [row.ride_id for row in trips_df.collect()] == ["old"]

    for _ in range(2):
        trip_table.rebuild_trip_table(warehouse)
    assert sorted(row.ride_id for row in table.read().collect()) == ["new", "undated"]
    assert_same_rows(warehouse.view("trips"), table.read())


def test_period_filter_prunes_partitions(spark, warehouse):
    trips = [make_trip(str(day), f"2025-01-0{day} 23:59") for day in range(1, 6)]
    table = trip_table.replace_trip_table(
        create_input_df(spark, "trips", trips), warehouse
    )
    period_df = trip_table.read_trips_in_period(
        table, Period(date(2025, 1, 2), date(2025, 1, 3))
    )
    assert sorted(row.ride_id for row in period_df.collect()) == ["2", "3"]
    assert len(period_df.inputFiles()) == 2


def test_clustered_write_sorts_rows_and_splits_skewed_station_across_files(
    spark, warehouse
):
    stations = [None, *map(str, range(300)), *["busy"] * 300]
    trips_df = create_input_df(
        spark,
        "trips",
        [make_trip("x", start_station_id=station) for station in stations],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table = trip_table.replace_trip_table(
            trips_df.repartition(8), warehouse, clustered=True
        )
    stations_per_file = [
        [
            station or ""
            for station in pq.ParquetFile(path).read()["start_station_id"].to_pylist()
        ]
        for path in get_file_mtimes(table.location)
        if path.suffix == ".parquet"
    ]
    stored_stations = [
        station
        for file_stations in sorted(stations_per_file)
        for station in file_stations
    ]
    assert stored_stations == sorted(station or "" for station in stations)
    assert sum("busy" in file_stations for file_stations in stations_per_file) > 2


def test_report_summary(spark, any_data_dir):
    summary_df = plans.build_reporting_models(spark, any_data_dir)
    assert_same_rows(summary_df, compute_expected_summary(any_data_dir))


def test_build_models_overwrites_previous_run(spark, odd_dir, warehouse):
    models.build_models(
        create_input_df(spark, "trips", [make_trip("earlier")]), warehouse
    )
    models.build_models(read_input(spark, odd_dir, "trips"), warehouse)
    for name in models.REPORTS:
        assert_matches_sql(warehouse.view(name), load_sql("reports", name), odd_dir)


def test_build_models_applies_period_and_duration_limits_and_publishes_staging(
    spark, warehouse
):
    trips_df = create_input_df(
        spark,
        "trips",
        [make_trip("winter"), make_trip("summer", "2025-07-01", minutes=50)] * 2,
    )
    july = Period(date(2025, 7, 1), date(2025, 7, 31))
    models.build_models(trips_df, warehouse, july, DurationLimits(15, 60))
    assert warehouse.view("total_trips").collect() == [(2, 1)]
    duration_classes_df = warehouse.view(models.STAGING_MODEL).select(
        "ride_id", "duration_class"
    )
    assert dict(duration_classes_df.collect()) == {
        "winter": "short",
        "summer": "medium",
    }


def test_no_reports_are_built_when_staging_model_fails(spark, warehouse):
    with pytest.raises(AnalysisException):
        models.build_models(
            create_input_df(spark, "trips", [make_trip("a")]).drop("ended_at"),
            warehouse,
        )
    assert not get_file_mtimes(warehouse.root)


def test_failed_rebuild_preserves_all_previous_reports(spark, warehouse):
    def get_report_trip_counts() -> set[int]:
        return {warehouse.view(name).first().trips for name in models.REPORTS}

    models.build_models(
        create_input_df(spark, "trips", [make_trip("earlier")]), warehouse
    )
    new_trips_df = create_input_df(
        spark, "trips", [make_trip("a"), make_trip("b")]
    ).repartition(1)
    failing_df = new_trips_df.withColumn(
        "end_lat", F.raise_error("made-up fault").cast("double")
    )
    with pytest.raises(Exception, match="made-up fault"):
        models.build_models(failing_df, warehouse)
    assert (
        get_report_trip_counts()
        == {1}
        == {warehouse.view(models.STAGING_MODEL).count()}
    )

    with stop_before_publishing("daily_trips"), pytest.raises(Stopped):
        models.build_models(new_trips_df, warehouse)
    assert get_report_trip_counts() == {1}


def test_archives_to_reports(spark, any_data_dir, tmp_path):
    deliveries = plain_files.archive_members_to_deliveries(
        read_input_rows(any_data_dir, "trip_archives")
    )
    landed_rows = plain_files.landed_rows(deliveries)
    trips = [
        {name: row[name] for name in TRIP_COLUMNS_WITH_SOURCE} for row in landed_rows
    ]
    table_row_counts = [
        {
            "report": name,
            "label": None,
            "detail": None,
            "trips": len(trips),
            "measure": None,
        }
        for name in ("landing_zone", "trip_table")
    ]
    expected = (
        compute_expected_summary(write_inputs(tmp_path, trips=trips)) + table_row_counts
    )
    assert_same_rows(plans.archives_to_reports(spark, any_data_dir), expected)


def test_pipeline_retries_stage_once_and_can_restart_after_failure(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "downloads"
    source_dir.mkdir()
    (source_dir / "month.zip").write_bytes(
        make_zip_file(("f.csv", make_csv_file("a", "a", "b")))
    )

    with stop_before_publishing("trips", times=2), pytest.raises(Stopped):
        run_all_jobs(spark, str(source_dir), warehouse.root)
    assert not any(warehouse.table(name).exists() for name in models.REPORTS)

    with stop_before_publishing("daily_trips"):
        summary_df = run_all_jobs(spark, str(source_dir), warehouse.root)
    assert {row.report: row.trips for row in summary_df.collect()} == dict.fromkeys(
        [*models.REPORTS, "landing_zone", "trip_table"], 3
    )
