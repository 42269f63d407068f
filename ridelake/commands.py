"""CLI command implementations. Each returns a small DataFrame to display to the user."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import trip_count
from ridelake.functions.times import Period
from ridelake.maintenance.partitions import apply_reissued_files, update_from_landing
from ridelake.plans import (
    catalog,
    catchup,
    end_to_end,
    landing,
    mart,
    models,
    trip_table,
    work_folder,
)
from ridelake.plans.migration import migrate_nanosecond_files
from ridelake.quality import deliveries, rules
from ridelake.quality.reconciliation import reconcile_files
from ridelake.schema import START_DATE
from ridelake.sources import folders
from ridelake.sources.tables import read_input, stream_input
from ridelake.storage import compaction, expiry
from ridelake.storage.landing import LandingZone
from ridelake.storage.warehouse import Warehouse
from ridelake.streaming import live_figures, loads
from ridelake.streaming.close_out import HourlyCloseOut

# Maps each stream name to its job factory and input table.
STREAMS = {
    "landing": (loads.files_to_landing, "trip_files"),
    "trips": (loads.records_to_table, "trip_records"),
    "distinct-trips": (loads.distinct_trips, "trips"),
    "newest-rides": (loads.newest_rides, "trip_reloads"),
    "daily-figures": (live_figures.daily_figures, "trips"),
    "top-stations": (live_figures.top_stations, "trips"),
    "station-demand": (live_figures.station_demand, "trips"),
}


def run(
    source: str,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    incremental: bool,
) -> DataFrame:
    """Run all three jobs, from downloaded archives to the six reports."""
    period = Period(first_day, last_day)
    return end_to_end.run_all_jobs(
        warehouse.spark, source, warehouse.root, warehouse.database, period, incremental
    )


def land_archives(source: str, warehouse: Warehouse) -> DataFrame:
    """Ingest the CSV files from new ZIP archives into the landing zone."""
    zone = landing.land_archives(
        folders.read_downloads(warehouse.spark, source), warehouse
    )
    return _summarize_trips(zone.read())


def land_files(source: str, warehouse: Warehouse) -> DataFrame:
    """Ingest new and changed CSV files into the landing zone."""
    zone = landing.land_deliveries(
        folders.read_deliveries(warehouse.spark, source), warehouse
    )
    return _summarize_trips(zone.read())


def watch(folder: str, warehouse: Warehouse, every: str | None) -> DataFrame:
    """Watch a folder and ingest new and changed CSV files into the landing zone."""
    return _summarize_trips(loads.watch_folder(folder, warehouse).run(every))


def catch_up(
    source: str, warehouse: Warehouse, since: date, through: date | None
) -> DataFrame:
    """Backfill the daily CSV load for every date that has not been run yet."""
    files = folders.read_deliveries(warehouse.spark, source)
    return (
        catchup.catch_up(files, warehouse, since, through)
        .read()
        .orderBy(F.desc("run_date"))
    )


def build_table(warehouse: Warehouse, clustered: bool | None) -> DataFrame:
    """Rebuild the date-partitioned trip table from the landing zone."""
    return _summarize_trips(
        trip_table.rebuild_from_landing(warehouse, clustered).read()
    )


def update_table(warehouse: Warehouse) -> DataFrame:
    """Rewrite only the trip table partitions affected by newly landed files."""
    return _summarize_trips(update_from_landing(warehouse).read())


def build_reports(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Rebuild the six reports from the trip table."""
    trips = trip_table.trip_table(warehouse).read()
    models.build_models(trips, warehouse, Period(first_day, last_day))
    return models.summarize_reports(warehouse)


def build_catalog(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Rebuild the six reports, the dashboard cube, the station directory and the ride table."""
    catalog.build_catalog(warehouse, Period(first_day, last_day))
    return catalog.describe_models(warehouse).select("model_name", "n_rows").distinct()


def build_mart(warehouse: Warehouse) -> DataFrame:
    """Rebuild the cleaned ride fact table and its station dimension."""
    return _summarize_trips(
        mart.build_ride_mart(trip_table.trip_table(warehouse).read(), warehouse).read()
    )


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL query against the published tables and views."""
    warehouse.attach()
    return warehouse.spark.sql(statement)


def unpack(source: str, warehouse: Warehouse) -> DataFrame:
    """Extract ZIP archives into a new work folder."""
    downloads = folders.read_downloads(warehouse.spark, source)
    listing = work_folder.expand_archives(downloads, warehouse)
    return listing.read().agg(
        F.lit(listing.notes["folder"]).alias("folder"), F.count("*").alias("files")
    )


def audit(source: str, warehouse: Warehouse) -> DataFrame:
    """Record the status of each delivered file and quarantine a copy of rejected files."""
    files = folders.read_deliveries(warehouse.spark, source)
    deliveries.quarantine_files(files, warehouse)
    audit_log = deliveries.audit_deliveries(files, warehouse).read()
    return audit_log.groupBy("status", "reason").agg(F.count("*").alias("files"))


def validate(warehouse: Warehouse) -> DataFrame:
    """Split the trip table into valid trips and those that fail a data quality rule."""
    checked = rules.quarantine_invalid_trips(
        trip_table.trip_table(warehouse).read(), warehouse
    )
    failures = rules.count_failures_per_file(checked.read())
    return failures.groupBy("rule_name").agg(F.sum("n_failed").alias("n_failed"))


def reconcile(warehouse: Warehouse) -> DataFrame:
    """List the files that are out of sync between the trip table and the landing zone."""
    files = reconcile_files(
        LandingZone(warehouse).read(), trip_table.trip_table(warehouse).read()
    )
    return files.filter(F.col("status") != "current")


def apply_reloads(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Ingest the files in trip_reloads and rewrite the affected trip table partitions."""
    return apply_reissued_files(
        read_input(warehouse.spark, data_dir, "trip_reloads"), warehouse
    )


def compact(warehouse: Warehouse) -> DataFrame:
    """Compact the small files left in the trip table by incremental loads."""
    rewritten = compaction.compact(trip_table.trip_table(warehouse))
    return _summarize_trips(trip_table.publish_trip_table(warehouse).read(rewritten))


def compact_landing(warehouse: Warehouse) -> DataFrame:
    """Compact the landing zone's current rows into one folder so the others can be expired."""
    zone = LandingZone(warehouse)
    zone.compact()
    return _summarize_trips(zone.read())


def expire(warehouse: Warehouse, min_age_days: float, dry_run: bool) -> DataFrame:
    """List superseded data folders that are safe to delete, and split partly referenced loads."""
    folder_states = expiry.expire_versions(
        warehouse, timedelta(days=min_age_days), dry_run
    )
    return warehouse.spark.createDataFrame(folder_states, "folder string, state string")


def import_objects(source: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild the trip table from a bucket whose raw/ files have inconsistent schemas."""
    objects = folders.read_stored_objects(warehouse.spark, source)
    return _summarize_trips(trip_table.rebuild_from_objects(objects, warehouse).read())


def migrate(source: str, warehouse: Warehouse) -> DataFrame:
    """Copy Parquet files to table 'migrated', converting nanosecond timestamps to microseconds."""
    return _summarize_trips(
        migrate_nanosecond_files(warehouse.spark, source, warehouse.path("migrated"))
    )


def follow(
    stream: str, data_dir: str, warehouse: Warehouse, every: str | None
) -> DataFrame:
    """Run a streaming job on the input that has arrived since its last run."""
    make_job, input_table = STREAMS[stream]
    job = make_job(stream_input(warehouse.spark, data_dir, input_table), warehouse)
    return job.run(every)


def close_hours(
    data_dir: str,
    warehouse: Warehouse,
    every: str | None,
    last_year: int | None,
    final: bool,
) -> DataFrame:
    """Publish each hourly window's trip count once it closes, counting late trips separately."""
    close_out = HourlyCloseOut(warehouse, last_plausible_year=last_year)
    close_out.job(stream_input(warehouse.spark, data_dir, "trips")).run(every)
    if final:
        close_out.end_of_input()
    return close_out.read()


def _summarize_trips(trips: DataFrame) -> DataFrame:
    first_day = F.min(START_DATE).alias("first_day")
    last_day = F.max(START_DATE).alias("last_day")
    return trips.agg(trip_count(), first_day, last_day)
