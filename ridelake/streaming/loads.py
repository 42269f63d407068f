"""Streaming ingestion of files, records and corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.coercion import cast_records
from ridelake.functions.times import with_start_date
from ridelake.maintenance.rides import LOAD_PRECEDENCE, LOADED_COLUMNS
from ridelake.operators.joins import Lookup, join_on
from ridelake.operators.ranking import get_max_row_per_key
from ridelake.plans.landing import land_deliveries
from ridelake.plans.trip_table import MixedLoadModesError, trip_table
from ridelake.schema import TRIP_COLUMNS_WITH_SOURCE, START_DATE, TRIP_COLUMNS
from ridelake.sources.folders import read_deliveries
from ridelake.storage.landing import LandingZone
from ridelake.storage.scratch import spooling
from ridelake.storage.warehouse import Warehouse
from ridelake.streaming.job import StreamJob, append_once, get_disk_state_store_settings

_START_COLUMNS = [START_DATE, "started_at"]


def files_to_landing(
    deliveries: DataFrame, warehouse: Warehouse, name: str = "files_to_landing"
) -> StreamJob:
    """Run the landing job on each micro-batch of deliveries.

    Versions are checked against the landing zone, so a stale, late delivery overwrites nothing.
    The checkpoint is stored under ``name``, which must be unique per source in the warehouse.
    """
    return StreamJob(
        deliveries,
        warehouse.path(f"progress/{name}"),
        store_batch=lambda batch_df, _: land_deliveries(batch_df, warehouse),
        read_result=LandingZone(warehouse).read_with_delivery_ids,
    )


def watch_folder(folder: str, warehouse: Warehouse) -> StreamJob:
    """Poll a folder on every trigger and run the landing job on new and modified files.

    The rate source only triggers the polling. Processed files are tracked in the delivery log.
    """
    spark = warehouse.spark
    return StreamJob(
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load(),
        warehouse.path("progress/watch_folder"),
        store_batch=lambda *_: land_deliveries(
            read_deliveries(spark, folder), warehouse
        ),
        read_result=LandingZone(warehouse).read,
    )


def records_to_table(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Cast string records to the trip schema and append them to the trip table exactly once.

    This job bypasses the landing zone, so it cannot write to a trip table built from that zone.
    """
    table = trip_table(warehouse)
    if table.notes.get("loads") and "batch_id" not in table.notes:
        raise MixedLoadModesError(
            f"{table.location} is built from the landing zone; stream files into that"
        )
    trips = cast_records(records).select(*TRIP_COLUMNS_WITH_SOURCE, START_DATE)
    return StreamJob(
        trips,
        warehouse.path("progress/records_to_table"),
        store_batch=partial(append_once, table),
        read_result=lambda: table.read_or_empty(trips.schema),
        publish=partial(warehouse.publish, table),
    )


def distinct_trips(trips: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Deduplicate the stream and append new trips to the ``distinct_trips`` table.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Each
    micro-batch is anti-joined against the target table instead. A duplicate has the same start
    time as the original, so only the date partitions present in the batch are read.
    """
    table = warehouse.table("distinct_trips", partition_by=START_DATE)
    dated_trips = with_start_date(trips.select(*TRIP_COLUMNS))

    def append_new_trips(batch_df: DataFrame, batch_id: int) -> None:
        new_trips = batch_df.distinct()
        if table.exists():
            start_keys = Lookup(
                batch_df.select(*_START_COLUMNS).distinct(), _START_COLUMNS
            )
            existing = start_keys.join(
                table.read(table.partitions_of(start_keys.table)), "left_semi"
            )
            new_trips = join_on(new_trips, existing, batch_df.columns, "left_anti")
        append_once(table, new_trips, batch_id)

    return StreamJob(
        dated_trips,
        warehouse.path("progress/distinct_trips"),
        append_new_trips,
        read_result=lambda: table.read_or_empty(dated_trips.schema).drop(START_DATE),
        publish=partial(warehouse.publish, table),
    )


def newest_rides(
    reloads: DataFrame, warehouse: Warehouse, state_partitions: int | None = None
) -> StreamJob:
    """Upsert each micro-batch of corrections into the ``newest_rides`` table.

    Keyed state holds each ride's latest row and every start date seen for it, so a micro-batch
    reads only the date partitions that can contain its rides.
    """
    table = warehouse.table("newest_rides", partition_by=START_DATE)
    corrections = with_start_date(
        reloads.select(*LOADED_COLUMNS).dropna(subset="ride_id")
    )
    # Wrap the date in a struct so that collect_set keeps nulls.
    start_dates = F.collect_set(F.struct(START_DATE)).alias("dates")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if not table.exists():
            table.replace(with_start_date(batch_df.select(*LOADED_COLUMNS)))
            return
        with spooling(warehouse.spark) as spool:
            updates = spool(batch_df)
            table.replace_matches(
                Lookup(updates.select("ride_id"), ["ride_id"]),
                with_start_date(updates.select(*LOADED_COLUMNS)),
                table.partitions_of(updates.select(F.inline("dates"))),
            )

    return StreamJob(
        get_max_row_per_key(corrections, ["ride_id"], LOAD_PRECEDENCE, start_dates),
        warehouse.path("progress/newest_rides"),
        upsert_batch,
        read_result=lambda: table.read_or_empty(corrections.schema).select(
            *LOADED_COLUMNS
        ),
        output_mode="update",
        settings=get_disk_state_store_settings(warehouse.spark, state_partitions),
        publish=partial(warehouse.publish, table),
    )
