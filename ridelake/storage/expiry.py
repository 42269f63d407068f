"""Reclaim storage from superseded files, partitions and table versions.

A job deletes only the folders it wrote itself, through the same :class:`Warehouse` instance.
Folders left by earlier runs are only reported, for an operator or a lifecycle rule to remove.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import date_of
from ridelake.schema import START_DATE
from ridelake.storage import files
from ridelake.storage.landing import EXTERNAL_TABLE, LandingZone
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

DELETED = "deleted"
UNUSED = "unused"
PARTLY_UNUSED = "partly unused"


class ExpiryResult(NamedTuple):
    """A folder and its state: ``deleted``, ``unused`` (safe to delete) or ``partly unused``."""

    folder: str
    state: str


def expire_versions(
    warehouse: Warehouse,
    min_age: timedelta,
    dry_run: bool = False,
    move_grace: timedelta = timedelta(hours=1),
    as_of: datetime | None = None,
) -> list[ExpiryResult]:
    """Expire data that was superseded at least ``min_age`` before ``as_of`` (default: now).

    Skips data that a table or published view still references, in-progress writes, and unmanaged
    files. A landing zone load with some superseded files is first rewritten without them. Queries
    may still be reading its old folder, so that is retained until a later call, once ``move_grace``
    has elapsed. A ``dry_run`` changes nothing. Safe to rerun after an interruption.
    """
    cutoff = ((as_of or datetime.now(UTC)) - min_age).timestamp()
    zone, results = LandingZone(warehouse), []
    min_version = _get_oldest_retained_version(warehouse, zone.landed_files, cutoff)
    if dry_run:
        results += [
            ExpiryResult(folder, PARTLY_UNUSED)
            for folder in zone.partly_replaced(min_version).values()
        ]
    else:
        zone.shed_replaced_files(min_version)
        if EXTERNAL_TABLE in _get_published_versions(warehouse, zone.landed_files):
            zone.expose()

    move_cutoff = (datetime.now(UTC) - move_grace).timestamp()
    unused = zone.unused_folders(
        min_version,
        _get_oldest_retained_version(warehouse, zone.landed_files, move_cutoff),
    )
    for table in warehouse.tables():
        unused += table.unused_folders(
            _get_oldest_retained_version(warehouse, table, cutoff)
        )

    deleted = set() if dry_run else set(_delete_owned_folders(warehouse, set(unused)))
    return results + [
        ExpiryResult(folder, DELETED if folder in deleted else UNUSED)
        for folder in unused
    ]


def count_stored_trips_per_date(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return ``n_rows`` per start date for all files under a warehouse folder, even unused ones."""
    spark = warehouse.spark
    schema = "started_at timestamp_ntz"
    trips = spark.createDataFrame([], schema)
    if files.exists(spark, warehouse.path(folder)):
        trips = spark.read.schema(schema).parquet(
            warehouse.path(folder), recursiveFileLookup=True
        )
    return trips.groupBy(date_of("started_at").alias(START_DATE)).agg(
        F.count("*").alias("n_rows")
    )


def _get_published_versions(warehouse: Warehouse, table: StoredTable) -> dict[str, int]:
    """Map each view of ``table`` to its version, which may be stale after an interrupted run."""
    return {
        name: v.version
        for name, v in warehouse.views().items()
        if v.table == table.name
    }


def _get_oldest_retained_version(
    warehouse: Warehouse, table: StoredTable, cutoff: float
) -> int:
    return min(
        [
            table.versions.in_force_at(cutoff),
            *_get_published_versions(warehouse, table).values(),
        ]
    )


def _delete_owned_folders(warehouse: Warehouse, unused: set[str]) -> Iterator[str]:
    for folder in sorted(
        owned for owned in warehouse.own_folders.copy() if owned in unused
    ):
        file_system, path = files.resolve_hadoop_path(warehouse.spark, folder)
        if file_system.delete(path, True):
            warehouse.own_folders.discard(folder)
            yield folder
