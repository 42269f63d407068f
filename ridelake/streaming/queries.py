"""Entry points that run the streaming jobs given a SparkSession and a directory of input tables.

Each processes all available input into a new scratch warehouse and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.tables import stream_input
from ridelake.storage.warehouse import Warehouse
from ridelake.streaming import live_figures, loads
from ridelake.streaming.close_out import HourlyCloseOut


def stream_files_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming CSV files and publish them to the landing zone."""
    deliveries = stream_input(spark, data_dir, "trip_files")
    return loads.files_to_landing(
        deliveries, Warehouse.scratch(spark, "file_stream")
    ).run()


def stream_records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming string records to the trip schema and append them to the trip table."""
    records = stream_input(spark, data_dir, "trip_records")
    return loads.records_to_table(
        records, Warehouse.scratch(spark, "record_stream")
    ).run()


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across the initial load and all reloads."""
    trips = stream_input(spark, data_dir, "trips")
    all_trips = trips.unionByName(
        stream_input(spark, data_dir, "trip_reloads").drop("loaded_at")
    )
    return loads.distinct_trips(
        all_trips, Warehouse.scratch(spark, "distinct_stream")
    ).run()


def stream_upsert_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming corrections, keeping the latest record for each ride."""
    reloads = stream_input(spark, data_dir, "trip_reloads")
    return loads.newest_rides(reloads, Warehouse.scratch(spark, "ride_stream")).run()


def stream_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily trip metrics by rider type and bike type."""
    trips = stream_input(spark, data_dir, "trips")
    return live_figures.daily_figures(
        trips, Warehouse.scratch(spark, "daily_stream")
    ).run()


def stream_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten start stations by trip count."""
    trips = stream_input(spark, data_dir, "trips")
    return live_figures.top_stations(
        trips, Warehouse.scratch(spark, "ranking_stream")
    ).run()


def stream_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain departure and arrival counts per station over sliding one-hour windows."""
    trips = stream_input(spark, data_dir, "trips")
    return live_figures.station_demand(
        trips, Warehouse.scratch(spark, "demand_stream")
    ).run()


def stream_hourly_close_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each hour's trip count when its window closes, counting late trips separately."""
    close_out = HourlyCloseOut(
        Warehouse.scratch(spark, "hourly_stream"), last_plausible_year=2025
    )
    close_out.job(stream_input(spark, data_dir, "trips")).start().awaitTermination()
    close_out.end_of_input()
    return close_out.read()
