"""Deduplication and upserts for the ride table, which holds one row per ride id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import with_start_date
from ridelake.maintenance.versions import VERSION_KEY
from ridelake.operators.joins import Lookup
from ridelake.operators.key_filter import KeyBloomFilter
from ridelake.operators.ranking import get_max_row_per_key
from ridelake.schema import TRIP_COLUMNS_WITH_SOURCE, START_DATE
from ridelake.session import run_concurrently
from ridelake.storage.scratch import checkpoint
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

# Keep the row with the latest end time for each ride. The other columns break ties, so the result
# is deterministic regardless of arrival order.
ROW_PRECEDENCE = [
    "ended_at",
    *(c for c in TRIP_COLUMNS_WITH_SOURCE if c not in ("ride_id", "ended_at")),
]
LOAD_PRECEDENCE = ["loaded_at", *ROW_PRECEDENCE]
LOADED_COLUMNS = [*TRIP_COLUMNS_WITH_SOURCE, "loaded_at"]


def ride_table(warehouse: Warehouse) -> StoredTable:
    """Return the ride table, partitioned by start date since corrections cluster on a few days."""
    return warehouse.table("merged_rides", partition_by=START_DATE)


def missing_id_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table for rows that have no ride id and so cannot be deduplicated."""
    return warehouse.table("rows_without_ride_id")


def deduplicate_rides(trips: DataFrame) -> DataFrame:
    """Return each ride's full highest-precedence row, with its input row count as ``n_copies``.

    Ride id hashes are counted eagerly. A row with a unique hash has no duplicates, so it can skip
    the sort and shuffle.
    """
    trips_with_id = trips.dropna(subset="ride_id")
    n_copies = F.count("*").alias("n_copies")
    id_hash = F.xxhash64("ride_id")
    hash_counts = trips_with_id.groupBy(id_hash.alias("id_hash")).count()
    duplicate_filter = KeyBloomFilter(
        hash_counts.filter(F.col("count") > 1), F.col("id_hash")
    )
    possible_duplicates, unique_rows = duplicate_filter.split(
        trips_with_id.select(*TRIP_COLUMNS_WITH_SOURCE), id_hash
    )
    deduplicated = get_max_row_per_key(
        possible_duplicates, ["ride_id"], ROW_PRECEDENCE, n_copies
    )
    return unique_rows.withColumn("n_copies", F.lit(1).cast("long")).unionByName(
        deduplicated
    )


def initial_rows_without_id(trips: DataFrame) -> DataFrame:
    """Return the initial load's rows with a null ride id, in the :func:`missing_id_table` schema.

    :func:`deduplicate_rides` excludes these rows.
    """
    return _get_rows_without_ride_id(_as_initial_load(trips))


def store_unique_rides(trips: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Write the deduplicated rides to ``unique_rides`` and quarantine rows without a ride id."""
    table = warehouse.table("unique_rides")
    _overwrite_ride_tables(table, deduplicate_rides(trips), trips, warehouse)
    return table


def create_ride_table(trips: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Create or replace the ride table from the initial load, with ``origin`` set to ``kept``."""
    rides = _as_initial_load(deduplicate_rides(trips)).withColumn(
        "origin", F.lit("kept")
    )
    table = ride_table(warehouse)
    _overwrite_ride_tables(table, with_start_date(rides), trips, warehouse)
    return table


def merge_loads(reloads: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Merge incremental loads into the ride table. The merge is idempotent and order-independent.

    Incoming rides are marked ``updated`` if they were in the initial load, otherwise ``inserted``.
    """
    has_single_origin = F.min("origin") == F.max("origin")
    origin = (
        F.when(has_single_origin, F.min("origin")).otherwise("updated").alias("origin")
    )
    table = ride_table(warehouse)
    quarantine = missing_id_table(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: upsert_rides(
            table, reloads.withColumn("origin", F.lit("inserted")), [origin]
        ),
        lambda: quarantine.append(
            quarantine.unseen(_get_rows_without_ride_id(reloads), VERSION_KEY)
        ),
    )
    warehouse.publish(table, quarantine)
    return table


def upsert_rides(
    table: StoredTable, updates: DataFrame, aggregates: Sequence[Column] = ()
) -> None:
    """Upsert rides, keeping the row with the highest ``LOAD_PRECEDENCE`` for each ride id.

    A scan of the stored ids finds the partitions that currently hold the incoming rides. Only those
    and the destination partitions are rewritten, in one step, with other rides copied unchanged.
    ``aggregates`` merge any additional columns and must not reference ``ROW_PRECEDENCE`` columns.
    """

    def deduplicate(candidates: DataFrame) -> DataFrame:
        latest = get_max_row_per_key(
            candidates, ["ride_id"], LOAD_PRECEDENCE, *aggregates
        )
        return with_start_date(latest.select(*updates.columns))

    incoming = with_start_date(updates.dropna(subset="ride_id"))
    if not table.exists():
        table.replace(deduplicate(incoming))
        return

    incoming_keys = incoming.groupBy("ride_id", START_DATE).agg(
        F.max("loaded_at").alias("loaded_at")
    )
    id_lookup = Lookup(incoming_keys, ["ride_id"]).unsalted()
    matched = checkpoint(
        id_lookup.join(table.read().drop(*ROW_PRECEDENCE), "left_semi")
    )
    affected_partitions = table.partitions_of(
        matched.select(START_DATE).union(id_lookup.table.select(START_DATE))
    )
    # Rows from earlier loads are always superseded, so read full rows only if load times overlap.
    if _has_load_time_overlap(matched, id_lookup.table):
        matched = id_lookup.join(table.read(affected_partitions), "left_semi")
    merged = deduplicate(incoming.unionByName(matched, allowMissingColumns=True))
    table.replace_matches(id_lookup, merged, affected_partitions)


def _has_load_time_overlap(existing: DataFrame, incoming: DataFrame) -> bool:
    """Return whether any ``existing`` row was loaded at or after the earliest ``incoming`` row."""
    # Wrap the timestamp in a struct so that min and max order nulls first instead of ignoring them.
    load_time = F.struct("loaded_at")
    existing_times = existing.select(load_time.alias("old"))
    incoming_times = incoming.select(load_time.alias("new"))
    load_times = existing_times.unionByName(incoming_times, allowMissingColumns=True)
    return bool(load_times.agg(F.max("old") >= F.min("new")).first()[0])


def _overwrite_ride_tables(
    table: StoredTable, rides: DataFrame, trips: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite ``table`` with ``rides`` while quarantining the ``trips`` that have no ride id."""
    quarantine = missing_id_table(warehouse)
    warehouse.replace_together(
        {table: rides, quarantine: initial_rows_without_id(trips)}
    )


def _as_initial_load(trips: DataFrame) -> DataFrame:
    return trips.select(
        *TRIP_COLUMNS_WITH_SOURCE, F.lit(None).cast("timestamp_ntz").alias("loaded_at")
    )


def _get_rows_without_ride_id(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ride_id").isNull()).select(*LOADED_COLUMNS)
