"""Tests for catalog registration, external table refresh, extra columns and the ride mart."""

import pytest
from pyspark.sql import functions as F

from ridelake.maintenance.partitions import update_from_landing
from ridelake.plans import catalog, landing, mart, models
from ridelake.plans import queries as plans
from ridelake.schema import TRIP_COLUMNS_WITH_SOURCE, START_DATE
from ridelake.sources.tables import read_input
from ridelake.sql_files import load_sql
from ridelake.storage.warehouse import Warehouse
from tests.support import plain_files
from tests.support.builders import (
    make_csv_file,
    make_delivery,
    create_input_df,
    make_trip,
    write_inputs,
)
from tests.support.compare import (
    assert_same_rows,
    read_input_rows,
    run_sql,
    get_file_mtimes,
)
from tests.support.faults import Stopped, stop_before_publishing

MODEL_SQL = {
    "trips": ("plans", "dated_trips"),
    "stations": ("stations", "station_directory"),
    "rides": ("maintenance", "unique_rides"),
    **{
        name: ("reports", name)
        for name in ["staging_trips", "dashboard_cube", *models.REPORTS]
    },
}


def run_reference_sql(package: str, name: str, data_dir: str) -> list[dict]:
    return run_sql(load_sql(package, name), data_dir).to_pylist()


def test_all_models_resolve_by_name_after_each_build(spark, any_data_dir, tmp_path):
    refreshed_dir = write_inputs(
        tmp_path, trips=run_reference_sql("plans", "refreshed_trips", any_data_dir)
    )
    expected = []
    for name in catalog.MODELS:
        before, after = (
            run_sql(load_sql(*MODEL_SQL[name]), d)
            for d in (any_data_dir, refreshed_dir)
        )
        row_counts = {"rows_before": len(before), "n_rows": len(after)}
        expected += [
            {
                "model_name": name,
                "column_name": column,
                **row_counts,
                "n_null": after[column].null_count,
            }
            for column in after.column_names
        ]
    assert_same_rows(plans.publish_model_catalog(spark, any_data_dir), expected)


def test_published_tables_can_be_attached_to_another_catalog(spark, warehouse):
    warehouse.publish_table("answers", spark.range(3))
    other_warehouse = Warehouse(
        spark.newSession(), warehouse.root, database="later_session"
    )
    assert other_warehouse.view("answers").count() == 3
    other_warehouse.attach()
    assert (
        other_warehouse.spark.sql("SELECT sum(id) FROM later_session.answers").first()[
            0
        ]
        == 3
    )


def test_catalog_view_refreshes_after_each_landing_job(spark, warehouse):
    def land_files(delivery_id: int, *paths: str) -> list[str]:
        rows = [
            make_delivery(delivery_id, path, make_csv_file(f"{path} {delivery_id}"))
            for path in paths
        ]
        landing.land_deliveries(create_input_df(spark, "trip_files", rows), warehouse)
        return sorted(
            row.ride_id for row in spark.table("ridelake.external_trips").collect()
        )

    assert land_files(1, "a.csv", "b.csv") == ["a.csv 1", "b.csv 1"]
    with stop_before_publishing("_names"), pytest.raises(Stopped):
        land_files(2, "b.csv")
    assert land_files(2, "b.csv") == ["a.csv 1", "b.csv 2"]


def test_extra_columns_propagate_to_trip_table(spark, any_data_dir):
    expected = []
    files = plain_files.trip_files(read_input_rows(any_data_dir, "trip_files"))
    for path, (_, file) in plain_files.landed_files(files).items():
        for row, record in zip(file.typed_rows(), file.records):
            extra_columns = [
                (name, value)
                for name, value in zip(map(plain_files.normalize, file.header), record)
                if name not in (*TRIP_COLUMNS_WITH_SOURCE, START_DATE)
                and plain_files.cast_value("", value)
            ]
            expected += [
                {**row, "source_file": path, "extra_name": name, "extra_value": value}
                for name, value in extra_columns or [(None, None)]
            ]
    assert_same_rows(plans.extra_columns_to_table(spark, any_data_dir), expected)


def test_new_column_is_readable_by_name_without_rewriting_landed_files(
    spark, warehouse
):
    def load_file(delivery_id: int, path: str, content: bytes) -> None:
        deliveries = create_input_df(
            spark, "trip_files", [make_delivery(delivery_id, path, content)]
        )
        landing.land_deliveries(deliveries, warehouse)
        update_from_landing(warehouse)

    def get_extra_columns(view: str) -> dict:
        return dict(warehouse.view(view).select("ride_id", "extra_columns").collect())

    load_file(1, "a.csv", make_csv_file("a"))
    mtimes_before = get_file_mtimes(warehouse.path("raw"))
    load_file(2, "b.csv", b"Battery-Level,ride_id,,source_file\n007,b,x,mine\nNA,c\n")
    assert mtimes_before.items() <= get_file_mtimes(warehouse.path("raw")).items()
    for view in ("external_trips", "trips"):
        assert get_extra_columns(view) == {
            "a": None,
            "b": {"battery_level": "007", "": "x"},
            "c": {},
        }
    load_file(3, "b.csv", make_csv_file("b"))
    assert get_extra_columns("trips") == {"a": None, "b": None}


def test_mart_matches_reference_sql(spark, any_data_dir, tmp_path):
    prefixes = ["start_station", "end_station"]
    rides = run_reference_sql("maintenance", "unique_rides", any_data_dir)
    mapping_rows = run_reference_sql(
        "stations", "station_id_repairs", write_inputs(tmp_path, trips=rides)
    )
    id_mapping = {row["station_id"]: row["repaired_id"] for row in mapping_rows}
    for ride in rides:
        ride.update(
            {
                f"{prefix}_id": id_mapping.get(ride[f"{prefix}_id"])
                for prefix in prefixes
            }
        )

    input_dir = write_inputs(tmp_path, trips=rides)
    stations = run_reference_sql("stations", "station_directory", input_dir)
    station_names = {row["station_id"]: row["station_name"] for row in stations}
    nearest_stations = run_reference_sql("stations", "nearest_stations", input_dir)
    nearest_by_ride = {
        row["ride_id"]: row["nearest_station_id"] for row in nearest_stations
    }
    staged_by_ride = {
        row["ride_id"]: row
        for row in run_reference_sql("reports", "staging_trips", input_dir)
    }
    for ride in rides:
        nearest_station_id = nearest_by_ride.get(ride["ride_id"])
        ride.update(
            staged_by_ride[ride["ride_id"]], start_filled=nearest_station_id is not None
        )
        if nearest_station_id is not None:
            ride["start_station_id"] = nearest_station_id
        ride.update(
            {
                f"{prefix}_name": station_names.get(ride[f"{prefix}_id"])
                for prefix in prefixes
            }
        )
    expected = [{name: ride[name] for name in mart.FACT_COLUMNS} for ride in rides]
    assert_same_rows(plans.build_ride_mart(spark, any_data_dir), expected)


def test_interrupted_mart_build_preserves_both_previous_tables(
    spark, odd_dir, warehouse
):
    mart.build_ride_mart(
        create_input_df(spark, "trips", [make_trip("a"), make_trip(None)]), warehouse
    )
    with stop_before_publishing(mart.FACT_TABLE), pytest.raises(Stopped):
        mart.build_ride_mart(read_input(spark, odd_dir, "trips"), warehouse)
    station_ids_df = warehouse.view(mart.STATION_TABLE).agg(
        F.sort_array(F.collect_list("station_id"))
    )
    assert station_ids_df.first()[0] == ["1", "2"]
    assert [row.ride_id for row in warehouse.view(mart.FACT_TABLE).collect()] == ["a"]
    assert warehouse.view("rows_without_ride_id").count() == 1
