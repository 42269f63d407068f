"""Entry points for the maintenance jobs, each taking a Spark session and an input directory.

Each job builds its table from the initial load in a new scratch warehouse, then applies any
incremental loads.
"""

from pyspark.sql import DataFrame, SparkSession

from ridelake.maintenance import daily_report, partitions, rides
from ridelake.plans.trip_table import replace_trip_table
from ridelake.schema import START_DATE
from ridelake.sources.tables import read_input
from ridelake.storage.warehouse import Warehouse


def dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping and repeated files, storing one row per ride id."""
    warehouse = Warehouse.scratch(spark, "unique_rides")
    return rides.store_unique_rides(
        read_input(spark, data_dir, "trips"), warehouse
    ).read()


def upsert_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving rides into the ride table."""
    warehouse = Warehouse.scratch(spark, "merged_rides")
    rides.create_ride_table(read_input(spark, data_dir, "trips"), warehouse)
    table = rides.merge_loads(read_input(spark, data_dir, "trip_reloads"), warehouse)
    return table.read().drop(START_DATE)


def rewrite_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trip table partitions affected by reissued files and report changes per date."""
    warehouse = Warehouse.scratch(spark, "touched_partitions")
    replace_trip_table(read_input(spark, data_dir, "trips"), warehouse)
    return partitions.apply_reissued_files(
        read_input(spark, data_dir, "trip_reloads"), warehouse
    )


def maintain_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored daily report from reissued files."""
    warehouse = Warehouse.scratch(spark, "daily_report")
    daily_report.build_daily_report(read_input(spark, data_dir, "trips"), warehouse)
    reloads = read_input(spark, data_dir, "trip_reloads")
    return daily_report.update_daily_report(reloads, warehouse).read()
