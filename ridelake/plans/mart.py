"""A cleaned data mart for analysts: a deduplicated ride fact table and its station dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.maintenance.rides import (
    initial_rows_without_id,
    deduplicate_rides,
    missing_id_table,
)
from ridelake.operators.joins import Lookup
from ridelake.reports.staging import with_derived_columns
from ridelake.schema import START_DATE
from ridelake.session import session_settings
from ridelake.stations.directory import (
    DOCK_POSITION_COLUMNS,
    find_nearest_start_stations,
    station_directory,
)
from ridelake.stations.identity import station_id_repairs, with_repaired_ids
from ridelake.stations.sightings import summarize_events_by_name
from ridelake.storage.scratch import checkpoint, spooling
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

FACT_TABLE = "mart_rides"
STATION_TABLE = "mart_stations"
FACT_COLUMNS = [
    "ride_id",
    "rideable_type",
    "member_casual",
    "started_at",
    "ended_at",
    START_DATE,
    "start_station_id",
    "start_station_name",
    "start_filled",
    "end_station_id",
    "end_station_name",
    "duration_min",
    "duration_class",
    "distance_km",
]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_ride_mart(trips: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Rebuild ``mart_stations`` and ``mart_rides``, and return the fact table.

    Rides are deduplicated and rows without an id are quarantined. Station ids are repaired, missing
    start stations are filled from a nearby dock, and every station gets its canonical name. Both
    tables are swapped in atomically, so they are always consistent with each other.
    """
    fact_table = warehouse.table(FACT_TABLE, partition_by=START_DATE)
    with spooling(warehouse.spark) as spool:
        rides = spool(deduplicate_rides(trips))
        name_stats = checkpoint(summarize_events_by_name(rides))
        id_mapping = station_id_repairs(rides, name_stats)
        repaired_rides = with_repaired_ids(rides, id_mapping)
        stations = _build_station_dimension(
            repaired_rides, with_repaired_ids(name_stats, id_mapping, ["station_id"])
        )
        filled_rides = _fill_missing_start_stations(repaired_rides, stations)
        warehouse.replace_together(
            {
                missing_id_table(warehouse): initial_rows_without_id(trips),
                warehouse.table(STATION_TABLE): stations.drop(*DOCK_POSITION_COLUMNS),
                fact_table: with_derived_columns(
                    _with_canonical_station_names(filled_rides, stations)
                ).select(*FACT_COLUMNS),
            }
        )
    return fact_table


def _build_station_dimension(rides: DataFrame, name_stats: DataFrame) -> DataFrame:
    # Departures feed two medians, so up to twice as many values are sorted. Double the partitions.
    n_partitions = 2 * int(rides.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
    with session_settings(
        rides.sparkSession, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)}
    ):
        return checkpoint(station_directory(rides, name_stats, with_docks=True))


def _fill_missing_start_stations(rides: DataFrame, docks: DataFrame) -> DataFrame:
    nearest_stations = Lookup(
        find_nearest_start_stations(rides, docks=docks), ["start_lat", "start_lng"]
    )
    return nearest_stations.join(rides, "left").withColumns(
        {
            "start_filled": F.isnull("start_station_id")
            & F.isnotnull("nearest_station_id"),
            "start_station_id": F.coalesce("start_station_id", "nearest_station_id"),
        }
    )


def _with_canonical_station_names(rides: DataFrame, stations: DataFrame) -> DataFrame:
    name_lookup = Lookup(stations.select("station_id", "station_name"), ["station_id"])
    for endpoint in ("start", "end"):
        joined = name_lookup.join(
            rides.withColumn("station_id", F.col(f"{endpoint}_station_id")), "left"
        )
        rides = joined.withColumn(
            f"{endpoint}_station_name", joined.station_name
        ).select(*rides.columns)
    return rides
