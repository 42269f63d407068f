"""Data quality query entry points. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.landing import land_typed_files
from ridelake.quality import (
    changes,
    columns,
    deliveries,
    reconciliation,
    repeats,
    rules,
)
from ridelake.sources.tables import read_input
from ridelake.storage.warehouse import Warehouse


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV files that cannot be converted and list them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark, "file_quarantine")
    table = deliveries.quarantine_files(
        read_input(spark, data_dir, "trip_files"), warehouse
    )
    return table.read().select("delivery_id", "file_path", "reason")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the load status and row count of every delivered file."""
    warehouse = Warehouse.scratch(spark, "load_audit")
    table = deliveries.audit_deliveries(
        read_input(spark, data_dir, "trip_files"), warehouse
    )
    return table.read().drop("delivered_at")


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header name variants and unknown columns, and when each was seen."""
    return deliveries.detect_header_drift(read_input(spark, data_dir, "trip_files"))


def ragged_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV records that have too many or too few fields."""
    return deliveries.find_ragged_records(read_input(spark, data_dir, "trip_files"))


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are null after casting, by file, column and cause."""
    return columns.coercion_losses(read_input(spark, data_dir, "trip_records"))


def landing_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema differences across landed Parquet files."""
    return columns.profile_landing_schemas(
        read_input(spark, data_dir, "landing_objects")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, distinct counts and ranges for each trip column."""
    return columns.column_profile(read_input(spark, data_dir, "trips"))


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips that fail a validation rule and count failures per file."""
    warehouse = Warehouse.scratch(spark, "validation")
    table = rules.quarantine_invalid_trips(
        read_input(spark, data_dir, "trips"), warehouse
    )
    return rules.count_failures_per_file(table.read())


def repeated_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ride ids and the columns in which their rows conflict."""
    return repeats.repeated_rides(read_input(spark, data_dir, "trips"))


def archive_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member changes between consecutive downloads of an archive."""
    return changes.diff_archive_downloads(read_input(spark, data_dir, "trip_archives"))


def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides added, withdrawn or changed by each file reload."""
    reloads = read_input(spark, data_dir, "trip_reloads")
    return changes.reload_changes(read_input(spark, data_dir, "trips"), reloads)


def late_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving ride counts and their delay in days."""
    reloads = read_input(spark, data_dir, "trip_reloads")
    return changes.late_rides(read_input(spark, data_dir, "trips"), reloads)


def stale_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all loads, then reconcile the initial load with the landing zone to find stale files."""
    warehouse = Warehouse.scratch(spark, "reconciliation")
    initial_load = read_input(spark, data_dir, "trips")
    land_typed_files(initial_load, warehouse)
    landing_zone = land_typed_files(
        read_input(spark, data_dir, "trip_reloads"), warehouse
    )
    return reconciliation.reconcile_files(landing_zone.read(), initial_load)
