"""Entry points for the station jobs, each taking a Spark session and an input directory."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.tables import read_input
from ridelake.stations import directory, identity, network, traffic
from ridelake.storage.warehouse import Warehouse


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each station's most frequent name, position, active period and traffic."""
    warehouse = Warehouse.scratch(spark, "stations")
    return directory.publish_directory(
        read_input(spark, data_dir, "trips"), warehouse
    ).read()


def fill_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the nearest station to each ride that started away from a dock."""
    return directory.assign_undocked_rides(read_input(spark, data_dir, "trips"))


def repair_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips with canonical station ids and return the id mapping."""
    warehouse = Warehouse.scratch(spark, "repaired_ids")
    return identity.repair_station_ids(
        read_input(spark, data_dir, "trips"), warehouse
    ).read()


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name history with validity dates."""
    return identity.station_name_history(read_input(spark, data_dir, "trips"))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same station across renames and renumbering."""
    return identity.station_identity_groups(read_input(spark, data_dir, "trips"))


def daily_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest start stations per day and rider type."""
    return traffic.daily_top_stations(read_input(spark, data_dir, "trips"))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrivals minus departures per station, with a running total."""
    return traffic.station_net_flow(read_input(spark, data_dir, "trips"))


def station_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures for every station and every day of the analysis period."""
    return traffic.station_daily_calendar(read_input(spark, data_dir, "trips"))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in the trip graph."""
    return network.station_flow_rank(read_input(spark, data_dir, "trips"))


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest station, using median trip durations."""
    return network.travel_times_from_hub(read_input(spark, data_dir, "trips"))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: service areas that most rides stay within."""
    return network.station_communities(read_input(spark, data_dir, "trips"))
