"""Entry points that run the load jobs given a Spark session and a directory of input tables.

Each runs in a new scratch warehouse and returns rows read back from its stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.coercion import cast_records
from ridelake.plans import (
    catalog,
    catchup,
    end_to_end,
    landing,
    mart,
    models,
    reloads,
    trip_table,
    work_folder,
)
from ridelake.session import rebind_to_session, clone_session
from ridelake.sources.csv_files import read_records, read_unknown_fields
from ridelake.sources.tables import input_path, read_input
from ridelake.storage.warehouse import Warehouse


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accepted CSV files into one untyped table, matching columns by name."""
    return read_records(read_input(spark, data_dir, "trip_files")).drop("file_path")


def read_unknown_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the values of CSV columns that are not in the trip schema."""
    return read_unknown_fields(read_input(spark, data_dir, "trip_files"))


def type_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast text records to typed trips, converting null markers and invalid values to null."""
    return cast_records(read_input(spark, data_dir, "trip_records"))


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all downloads into one work folder and list its files."""
    warehouse = Warehouse.scratch(spark, "work_folder")
    listing = work_folder.expand_archives(
        read_input(spark, data_dir, "trip_archives"), warehouse
    )
    return listing.read().select(
        "member_path", "fetch_id", "archive_name", "size_bytes", "sha256", "versions"
    )


def csv_files_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert delivered CSV files to typed Parquet and publish them by name."""
    warehouse = Warehouse.scratch(spark, "csv_landing")
    return landing.land_deliveries(
        read_input(spark, data_dir, "trip_files"), warehouse
    ).read()


def archives_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract downloaded archives and publish their CSV files as typed Parquet."""
    warehouse = Warehouse.scratch(spark, "archive_landing")
    return landing.land_archives(
        read_input(spark, data_dir, "trip_archives"), warehouse
    ).read()


def daily_catchup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all delivery dates and return the daily run log."""
    warehouse = Warehouse.scratch(spark, "daily_load")
    return catchup.catch_up(read_input(spark, data_dir, "trip_files"), warehouse).read()


def landing_to_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose landed trips as an external table and build the date-partitioned table from it."""
    warehouse = Warehouse.scratch(spark, "trip_table")
    trip_table.register_external_table(input_path(data_dir, "trips"), warehouse)
    return trip_table.rebuild_trip_table(warehouse).read()


def drifted_landing_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip table from landed Parquet files with schema drift in columns and types."""
    objects = read_input(spark, data_dir, "landing_objects")
    table = trip_table.rebuild_from_objects(
        objects, Warehouse.scratch(spark, "drifted")
    )
    return table.read().withColumnRenamed("source_file", "object_name")


def refresh_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial files, then their reloads, rebuilding the trip table after each load."""
    warehouse = Warehouse.scratch(spark, "refresh")
    for input_name in ("trips", "trip_reloads"):
        landing.land_typed_files(read_input(spark, data_dir, input_name), warehouse)
        trip_table.rebuild_from_landing(warehouse)
    return trip_table.trip_table(warehouse).read()


def analysis_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips partitioned by date and read back only the partitions in the analysis period."""
    trips = read_input(spark, data_dir, "trips")
    table = trip_table.replace_trip_table(
        trips, Warehouse.scratch(spark, "analysis_period")
    )
    return trip_table.read_trips_in_period(table)


def clustered_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write date-partitioned trips clustered by start station, then count per date and station."""
    trips = read_input(spark, data_dir, "trips")
    warehouse = Warehouse.scratch(spark, "clustered")
    table = trip_table.replace_trip_table(trips, warehouse, clustered=True)
    return trip_table.station_days(table.read())


def build_reporting_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model and publish its six downstream reports."""
    warehouse = Warehouse.scratch(spark, "models")
    models.build_models(read_input(spark, data_dir, "trips"), warehouse)
    return models.summarize_reports(warehouse)


def archives_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs, from downloaded archives to the six reports."""
    warehouse = Warehouse.scratch(spark, "all_jobs")
    source = input_path(data_dir, "trip_archives")
    return end_to_end.run_all_jobs(spark, source, warehouse.root, warehouse.database)


def extra_columns_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate extra columns from a publisher's files to the trip table, and list them."""
    warehouse = Warehouse.scratch(spark, "extra_columns")
    landing.land_deliveries(read_input(spark, data_dir, "trip_files"), warehouse)
    return trip_table.explode_extra_columns(
        trip_table.rebuild_from_landing(warehouse).read()
    )


def live_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land three loads, counting the external table's rows per source file after each."""
    tables = (read_input(spark, data_dir, name) for name in ("trips", "trip_reloads"))
    warehouse = Warehouse.scratch(spark, "external_table")
    return reloads.load_and_count_external_rows(
        reloads.split_into_loads(*tables), warehouse
    )


def expire_replaced_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three loads, expire superseded versions in two passes, and count the retained rows."""
    tables = (read_input(spark, data_dir, name) for name in ("trips", "trip_reloads"))
    return reloads.load_and_expire(
        reloads.split_into_loads(*tables), Warehouse.scratch(spark, "expiry")
    )


def publish_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models before and after the reloads, and profile their views in a new session."""
    warehouse = Warehouse.scratch(spark, "catalog")
    profiles = []
    for input_name in ("trips", "trip_reloads"):
        landing.land_typed_files(read_input(spark, data_dir, input_name), warehouse)
        trip_table.rebuild_from_landing(warehouse)
        catalog.build_catalog(warehouse)
        reader = Warehouse(clone_session(spark), warehouse.root)
        profiles.append(rebind_to_session(spark, catalog.describe_models(reader)))
    before, after = profiles
    join_keys = ["model_name", "column_name"]
    return before.select(*join_keys, before["n_rows"].alias("rows_before")).join(
        after, join_keys
    )


def build_ride_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of cleaned rides and its station dimension."""
    warehouse = Warehouse.scratch(spark, "mart")
    return mart.build_ride_mart(read_input(spark, data_dir, "trips"), warehouse).read()
