"""Query entry points for the models. Each takes a SparkSession and the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.learning import (
    ride_duration,
    rider_type,
    station_demand,
    station_profiles,
)
from ridelake.reports.queries import staging_trips


def predict_ride_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for rides after the training period."""
    return ride_duration.predict_durations(staging_trips(spark, data_dir))


def predict_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the casual-rider probability for post-cutoff and unlabelled rides."""
    return rider_type.score_casual_rides(staging_trips(spark, data_dir))


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's daily departures four weeks ahead."""
    return station_demand.forecast_departures(staging_trips(spark, data_dir))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by their hourly departure profiles."""
    profiles = station_profiles.hourly_profiles(staging_trips(spark, data_dir))
    return station_profiles.cluster_profiles(profiles)
