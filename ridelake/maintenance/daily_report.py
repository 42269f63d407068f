"""Incrementally maintain the daily report for reissued files without rescanning other files.

Partial aggregates are stored per source file: counts and sums by date and rider type. A reissued
file replaces its partial aggregates, and the report is recomputed from this small table. Unlike
applying deltas, this is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import ride_minutes, trip_count
from ridelake.functions.times import duration_minutes, with_start_date
from ridelake.maintenance.versions import (
    VERSION_KEY,
    get_latest_versions,
    filter_by_versions,
)
from ridelake.operators.joins import join_lookup
from ridelake.schema import START_DATE
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

_GROUP_KEYS = [START_DATE, "member_casual"]
_SUM_COLUMNS = ["trips", "timed_trips", "total_min"]


def build_daily_report(trips: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Build ``daily_report`` from the initial load, recording its counts in ``trips_before``."""
    initial_load = trips.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    partials = _compute_partial_aggregates(initial_load).withColumn(
        "trips_before", F.col("trips")
    )
    _partial_aggregates_table(warehouse).replace(partials)
    return _publish_report(warehouse)


def update_daily_report(reloads: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Apply the file versions in ``reloads`` that are newer than those already in the report."""
    table = _partial_aggregates_table(warehouse)
    partials = table.read()
    latest_versions = get_latest_versions(
        partials.select(*VERSION_KEY).union(reloads.select(*VERSION_KEY))
    )
    pending_versions = checkpoint(table.unseen(latest_versions, VERSION_KEY))

    reissued_files = pending_versions.select(
        "source_file", F.lit(True).alias("is_reissued")
    )
    is_unchanged = F.col("is_reissued").isNull()
    retained_partials = (
        join_lookup(partials, reissued_files, ["source_file"], "left")
        .filter(is_unchanged | (F.col("trips_before") > 0))
        .withColumns({name: F.when(is_unchanged, F.col(name)) for name in _SUM_COLUMNS})
        .drop("is_reissued")
    )
    new_partials = _compute_partial_aggregates(
        filter_by_versions(reloads, pending_versions)
    ).withColumn("trips_before", F.lit(0))
    table.replace(retained_partials.unionByName(new_partials))
    return _publish_report(warehouse)


def _partial_aggregates_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("daily_report_parts")


def _compute_partial_aggregates(trips: DataFrame) -> DataFrame:
    return (
        with_start_date(trips)
        .withColumn("duration_min", duration_minutes())
        .groupBy(*VERSION_KEY, *_GROUP_KEYS)
        .agg(
            trip_count(),
            F.count(ride_minutes()).alias("timed_trips"),
            F.sum(ride_minutes()).alias("total_min"),
        )
    )


def _publish_report(warehouse: Warehouse) -> StoredTable:
    partials = _partial_aggregates_table(warehouse).read()
    report = partials.groupBy(*_GROUP_KEYS).agg(
        F.sum("trips").alias("trips"),
        F.try_divide(F.sum("total_min"), F.sum("timed_trips")).alias("avg_min"),
        F.sum("trips_before").alias("trips_before"),
    )
    return warehouse.publish_table("daily_report", report.filter(F.col("trips") > 0))
