"""Streaming aggregations for dashboard metrics.

No watermark is set: files arrive days late and some clocks are years ahead, so it would drop valid
trips. State is one aggregate row per group, so it grows with stations and time, not trip volume.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import mean_ride_minutes, trip_count
from ridelake.functions.times import date_of
from ridelake.operators.joins import Lookup
from ridelake.reports.questions import START_STATION_COLUMNS, rank_stations
from ridelake.reports.staging import stage_trips
from ridelake.schema import START_DATE
from ridelake.stations.sightings import extract_station_events, traffic_aggregates
from ridelake.storage.scratch import spooling
from ridelake.storage.warehouse import Warehouse
from ridelake.streaming.job import StreamJob, get_disk_state_store_settings

_WINDOW_KEY = ["station_id", "window_start"]

# Each micro-batch writes a file per state partition, so use few partitions for a few thousand rows.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def daily_figures(trips: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain daily trip count and mean duration by rider and bike type in ``live_daily_trips``."""
    table = warehouse.table("live_daily_trips")
    daily_metrics = (
        stage_trips(trips)
        .dropna(subset=START_DATE)
        .groupBy(START_DATE, "member_casual", "rideable_type")
        .agg(trip_count(), mean_ride_minutes())
    )
    return StreamJob(
        daily_metrics,
        warehouse.path("progress/daily_figures"),
        store_batch=lambda batch_df, _: table.replace(batch_df),
        read_result=lambda: table.read_or_empty(daily_metrics.schema),
        output_mode="complete",
        settings=_SMALL_STATE_SETTINGS,
        publish=partial(warehouse.publish, table),
    )


def top_stations(trips: DataFrame, warehouse: Warehouse, k: int = 10) -> StreamJob:
    """Maintain the ``k`` busiest start stations and their last start time in ``live_top_stations``."""
    table = warehouse.table("live_top_stations")
    station_metrics = (
        trips.dropna(subset="start_station_name")
        .groupBy(*START_STATION_COLUMNS)
        .agg(trip_count(), F.max("started_at").alias("last_start"))
    )
    return StreamJob(
        station_metrics,
        warehouse.path("progress/top_stations"),
        store_batch=lambda batch_df, _: table.replace(rank_stations(batch_df, k)),
        read_result=lambda: table.read_or_empty(
            rank_stations(station_metrics, k).schema
        ),
        output_mode="complete",
        settings=_SMALL_STATE_SETTINGS,
        publish=partial(warehouse.publish, table),
    )


def station_demand(
    trips: DataFrame,
    warehouse: Warehouse,
    length: str = "60 minutes",
    slide: str = "30 minutes",
    state_partitions: int | None = None,
) -> StreamJob:
    """Maintain departures and arrivals per station and sliding window in ``live_station_demand``.

    Each micro-batch upserts the totals of the changed windows, rewriting only their date partitions.
    ``state_partitions`` defaults to one per core and cannot be changed after the first run.
    """
    table = warehouse.table("live_station_demand", partition_by="window_date")
    windowed_counts = (
        extract_station_events(trips, "seen_at")
        .groupBy("station_id", F.window("seen_at", length, slide))
        .agg(*traffic_aggregates())
        .select(
            "station_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "departures",
            "arrivals",
            date_of("window.start").alias("window_date"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if not table.exists():
            table.replace(batch_df)
            return
        with spooling(warehouse.spark) as spool:
            updates = spool(batch_df)
            updated_keys = Lookup(updates.select(*_WINDOW_KEY), _WINDOW_KEY)
            table.replace_matches(updated_keys, updates, table.partitions_of(updates))

    return StreamJob(
        windowed_counts,
        warehouse.path("progress/station_demand"),
        upsert_batch,
        read_result=lambda: table.read_or_empty(windowed_counts.schema).drop(
            "window_date"
        ),
        output_mode="update",
        settings=get_disk_state_store_settings(warehouse.spark, state_partitions),
        publish=partial(warehouse.publish, table),
    )
