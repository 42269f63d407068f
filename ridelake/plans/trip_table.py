"""Second job: expose the landing zone as an external table and build the trip table from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import trip_count
from ridelake.functions.times import ANALYSIS_PERIOD, Period, with_start_date
from ridelake.operators.joins import join_lookup
from ridelake.schema import (
    EXTRA_COLUMNS,
    EXTRA_COLUMNS_TYPE,
    INPUT_SCHEMAS,
    TRIP_COLUMNS_WITH_SOURCE,
    START_DATE,
)
from ridelake.sources import parquet_objects
from ridelake.storage.landing import EXTERNAL_TABLE, LandingZone
from ridelake.storage.scratch import spooling
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

TRIP_TABLE = "trips"


class MixedLoadModesError(RuntimeError):
    """Raised when a batch rebuild would drop rows that a stream wrote to the trip table."""


def trip_table(warehouse: Warehouse, clustered: bool | None = None) -> StoredTable:
    """Return the trip table, partitioned by start date and optionally clustered by start station.

    Clustering lets a single-station query skip most files in a partition, but each write needs an
    extra pass over its input to compute the ranges. Defaults to the setting of the last build.
    """
    if clustered is None:
        clustered = warehouse.table(TRIP_TABLE).notes.get("clustered", False)
    cluster_by = "start_station_id" if clustered else None
    return warehouse.table(TRIP_TABLE, partition_by=START_DATE, cluster_by=cluster_by)


def register_external_table(location: str, warehouse: Warehouse) -> None:
    """Register the external table over typed trips that another process landed at ``location``."""
    warehouse.publish_external_table(EXTERNAL_TABLE, INPUT_SCHEMAS["trips"], location)


def rebuild_trip_table(
    warehouse: Warehouse, clustered: bool | None = None, load_ids: Sequence[str] = ()
) -> StoredTable:
    """Replace the trip table with all external table rows, without filtering or deduplication.

    Like the external table, it includes ``extra_columns`` once any landed file has extra columns.
    """
    landed = warehouse.view(EXTERNAL_TABLE)
    extras = [EXTRA_COLUMNS] if EXTRA_COLUMNS in landed.columns else []
    return replace_trip_table(
        landed.select(*TRIP_COLUMNS_WITH_SOURCE, *extras),
        warehouse,
        clustered,
        load_ids,
    )


def rebuild_from_landing(
    warehouse: Warehouse, clustered: bool | None = None
) -> StoredTable:
    """Run the full second job: expose the landing zone and rebuild the trip table from it."""
    zone = LandingZone(warehouse)
    zone.expose()
    return rebuild_trip_table(warehouse, clustered, zone.load_ids())


def rebuild_from_objects(objects: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Rebuild the trip table from landed Parquet files with schema drift in columns and types.

    Each row's ``source_file`` is its object name. Unreadable objects are skipped and recorded in
    the ``unreadable_objects`` table.
    """
    with spooling(warehouse.spark) as spool:
        records = spool(parquet_objects.read_objects(objects))
        error_table = warehouse.table("unreadable_objects")
        error_table.replace(
            records.filter(F.isnotnull("error")).select("object_name", "error")
        )
        valid_records = join_lookup(
            records.drop("error"), error_table.read(), ["object_name"], "left_anti"
        )
        return replace_trip_table(
            valid_records.withColumnRenamed("object_name", "source_file"), warehouse
        )


def replace_trip_table(
    trips: DataFrame,
    warehouse: Warehouse,
    clustered: bool | None = None,
    load_ids: Sequence[str] = (),
) -> StoredTable:
    """Overwrite the trip table with ``trips``. The previous version stays readable until commit.

    ``load_ids`` lists the landing zone loads included in ``trips``, so later updates skip them.
    """
    table = trip_table(warehouse, clustered)
    if "batch_id" in table.notes:
        raise MixedLoadModesError(
            f"{table.location} holds streamed rows, which a rebuild would lose"
        )
    table.replace(
        with_start_date(trips), clustered=bool(table.cluster_by), loads=list(load_ids)
    )
    return publish_trip_table(warehouse)


def publish_trip_table(warehouse: Warehouse) -> StoredTable:
    """Point the catalog view ``trips`` at the current version of the trip table."""
    table = trip_table(warehouse)
    warehouse.publish(table)
    return table


def read_trips_in_period(
    table: StoredTable, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Read the trips that start in ``period``, pruning other partitions before file listing."""
    return table.read({day.isoformat() for day in period}).filter(
        period.contains(F.col(START_DATE))
    )


def explode_extra_columns(trips: DataFrame) -> DataFrame:
    """Return a row per trip and ``extra_name``/``extra_value`` pair, with nulls if it has none."""
    null_map = F.lit(None).cast(EXTRA_COLUMNS_TYPE)
    extras = F.col(EXTRA_COLUMNS) if EXTRA_COLUMNS in trips.columns else null_map
    exploded_extras = F.explode_outer(extras).alias("extra_name", "extra_value")
    return trips.select(*TRIP_COLUMNS_WITH_SOURCE, START_DATE, exploded_extras)


def station_days(trips: DataFrame) -> DataFrame:
    """Return the trip count and the first and last start time per date and start station.

    The grouping columns are the partition and clustering keys of a clustered trip table.
    """
    return trips.groupBy(START_DATE, "start_station_id").agg(
        trip_count(),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )
