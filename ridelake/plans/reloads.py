"""Replay a warehouse's history as three loads: initial files, early reloads and late reloads."""

from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import date_of
from ridelake.maintenance.partitions import update_from_landing
from ridelake.plans.landing import land_typed_files
from ridelake.plans.trip_table import TRIP_TABLE, rebuild_from_landing
from ridelake.schema import CASUAL, START_DATE
from ridelake.storage.expiry import expire_versions, count_stored_trips_per_date
from ridelake.storage.landing import EXTERNAL_TABLE
from ridelake.storage.scratch import checkpoint
from ridelake.storage.warehouse import Warehouse

# Default cutoff: reloads on or after this date form the last load.
LAST_LOAD_START_DATE = date(2025, 3, 10)

_STORE_FOLDERS = {"landing_zone": "raw", "trip_table": TRIP_TABLE}


def split_into_loads(
    trips: DataFrame, reloads: DataFrame, cutoff_date: date = LAST_LOAD_START_DATE
) -> list[DataFrame]:
    is_late = date_of("loaded_at") >= cutoff_date
    return [trips, reloads.filter(~is_late), reloads.filter(is_late)]


def load_and_count_external_rows(
    loads: list[DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Land the loads in order, counting rows per source file in ``external_trips`` after each."""
    counts = []
    for load_no, load in enumerate(loads, 1):
        land_typed_files(load, warehouse)
        by_file = warehouse.view(EXTERNAL_TABLE).groupBy("source_file")
        file_counts = by_file.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ride_id").alias("distinct_rides"),
            F.count_if(F.col("member_casual") == CASUAL).alias("casual_trips"),
        )
        counts.append(file_counts.select(F.lit(load_no).alias("load_no"), "*"))
    return reduce(DataFrame.union, counts)


def load_and_expire(loads: list[DataFrame], warehouse: Warehouse) -> DataFrame:
    """Apply the loads, expire superseded versions, and report stored row counts per store and date.

    The trip table is rebuilt after each load except the last, which rewrites only the affected date
    partitions. The first expiry pass removes versions superseded before the last load, and the
    second removes the rest.
    """
    *earlier_loads, last_load = loads
    for load in earlier_loads:
        land_typed_files(load, warehouse)
        rebuild_from_landing(warehouse)
    last_load_start = datetime.now(UTC)
    land_typed_files(last_load, warehouse)
    update_from_landing(warehouse)

    counts = {"rows_stored": _count_stored_rows(warehouse)}
    for column, as_of in {
        "rows_after_first": last_load_start,
        "rows_after_second": None,
    }.items():
        expire_versions(
            warehouse, min_age=timedelta(0), move_grace=timedelta(0), as_of=as_of
        )
        counts[column] = _count_stored_rows(warehouse)
    labeled_counts = (
        df.withColumn("moment", F.lit(column)) for column, df in counts.items()
    )
    by_date = reduce(DataFrame.union, labeled_counts).groupBy("store", START_DATE)
    return by_date.pivot("moment", list(counts)).sum("n_rows").fillna(0)


def _count_stored_rows(warehouse: Warehouse) -> DataFrame:
    counts = (
        count_stored_trips_per_date(warehouse, folder).withColumn("store", F.lit(store))
        for store, folder in _STORE_FOLDERS.items()
    )
    return checkpoint(reduce(DataFrame.union, counts))
