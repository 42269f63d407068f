"""Apply reissued files to the trip table, rewriting only the affected date partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import Lookup, join_on
from ridelake.plans.landing import land_typed_files
from ridelake.plans.trip_table import (
    publish_trip_table,
    rebuild_from_landing,
    trip_table,
)
from ridelake.schema import EXTRA_COLUMNS, EXTRA_COLUMNS_TYPE, START_DATE
from ridelake.storage.landing import LandingZone
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

_COUNT_COLUMNS = ["rows_before", "rows_removed", "rows_added"]


def apply_reissued_files(reloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Land the latest version of each file in ``reloads`` and update the trip table.

    The landing zone tracks file versions, so arrival order does not matter and a later rebuild
    preserves them. Unaffected partitions are not rewritten. Returns each date's row counts (before,
    removed, added and after) and its ``outcome``: ``created``, ``dropped``, ``untouched`` or
    ``rewritten``.
    """
    change_counts = _apply_new_loads(land_typed_files(reloads, warehouse))
    counts_after = (
        trip_table(warehouse)
        .read()
        .groupBy(START_DATE)
        .agg(F.count("*").alias("rows_after"))
    )
    outcome = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "dropped")
        .when(_has_changes(), "rewritten")
        .otherwise("untouched")
    )
    report = join_on(change_counts, counts_after, [START_DATE], "left").fillna(
        0, "rows_after"
    )
    return report.withColumn("outcome", outcome)


def update_from_landing(warehouse: Warehouse) -> StoredTable:
    """Incrementally apply the loads landed since the trip table was last built or updated.

    The result matches a full rebuild from the landing zone, but earlier loads are not read.
    """
    zone = LandingZone(warehouse)
    table = trip_table(warehouse)
    if not table.exists():
        return rebuild_from_landing(warehouse)
    if not set(zone.load_ids()) <= set(table.notes.get("loads", [])):
        _apply_new_loads(zone)
    return publish_trip_table(warehouse)


def _apply_new_loads(zone: LandingZone) -> DataFrame:
    """Apply pending loads, replacing rows by ``source_file``, and return change counts per date."""
    table = trip_table(zone.warehouse)
    existing = table.read()
    applied_loads = table.notes.get("loads", [])
    if zone.has_extras() and EXTRA_COLUMNS not in existing.columns:
        # All data files share one schema, so the first extra value forces a full table rewrite.
        table.replace(
            existing.withColumn(EXTRA_COLUMNS, F.lit(None).cast(EXTRA_COLUMNS_TYPE))
        )
        existing = table.read()

    reissued_files = Lookup(
        zone.file_names(applied_loads).withColumn("is_old", F.lit(True)),
        ["source_file"],
    )
    incoming = zone.read(
        applied_loads, with_extras=EXTRA_COLUMNS in existing.columns
    ).select(*existing.columns)
    change_counts = checkpoint(_count_changes(existing, reissued_files, incoming))
    affected_partitions = table.partitions_of(change_counts.filter(_has_changes()))
    table.replace_matches(
        reissued_files, incoming, affected_partitions, loads=zone.load_ids()
    )
    publish_trip_table(zone.warehouse)
    return change_counts


def _has_changes() -> Column:
    return F.col("rows_removed") + F.col("rows_added") > 0


def _count_changes(
    existing: DataFrame, reissued_files: Lookup, incoming: DataFrame
) -> DataFrame:
    old_counts = reissued_files.join(existing.select(START_DATE, "source_file"), "left")
    old_counts = old_counts.groupBy(START_DATE).agg(
        F.count("*").alias("rows_before"), F.count_if("is_old").alias("rows_removed")
    )
    new_counts = incoming.groupBy(START_DATE).agg(F.count("*").alias("rows_added"))
    counts = old_counts.unionByName(new_counts, allowMissingColumns=True).fillna(
        0, _COUNT_COLUMNS
    )
    return counts.groupBy(START_DATE).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
