"""Report entry points. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.reports import (
    dashboard,
    demand,
    distinct_counts,
    durations,
    questions,
    routes,
)
from ridelake.reports.staging import stage_trips
from ridelake.sources.tables import read_input
from ridelake.storage.warehouse import Warehouse


def staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with their date, duration, duration class, distance and speed."""
    return stage_trips(read_input(spark, data_dir, "trips"))


def total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in the analysis period."""
    return questions.total_trips(staging_trips(spark, data_dir))


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 start stations by trip count."""
    return questions.top_start_stations(staging_trips(spark, data_dir))


def ride_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duration, distance and speed for electric and classic bikes."""
    return questions.ride_efficiency(staging_trips(spark, data_dir))


def duration_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of short, medium and long trips."""
    return questions.duration_classes(staging_trips(spark, data_dir))


def daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts with their delta and moving average."""
    return questions.daily_trips(staging_trips(spark, data_dir))


def member_vs_casual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count, share and duration for members and casual riders."""
    return questions.member_vs_casual(staging_trips(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip counts and durations for every dashboard filter combination."""
    warehouse = Warehouse.scratch(spark, "dashboard_cube")
    return dashboard.publish_cube(staging_trips(spark, data_dir), warehouse).read()


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of trips, stratified by day and rider type."""
    return dashboard.stratified_sample(read_input(spark, data_dir, "trips"))


def start_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts per map grid cell at three zoom levels."""
    return dashboard.start_density_grid(read_input(spark, data_dir, "trips"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and duration by rider type, weekday and hour."""
    return demand.weekday_hour_profile(staging_trips(spark, data_dir))


def weekly_rider_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly trip growth per rider type."""
    return demand.weekly_rider_trend(staging_trips(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per day and bike type."""
    return demand.peak_concurrent_rides(read_input(spark, data_dir, "trips"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily trip counts for anomalies against a trailing two-week baseline."""
    return demand.daily_volume_anomalies(staging_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by trip count for each rider type."""
    return routes.top_routes(staging_trips(spark, data_dir))


def same_route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median durations of electric and classic bikes on the same route."""
    return routes.same_route_efficiency(staging_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides whose duration is far above or below their route's median."""
    return routes.route_duration_outliers(read_input(spark, data_dir, "trips"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of trips with a known route."""
    return routes.heavy_routes(staging_trips(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ride duration percentiles by bike type and rider type."""
    return durations.duration_percentiles(staging_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ride duration percentiles per start station."""
    return durations.approx_station_duration_percentiles(staging_trips(spark, data_dir))


def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides and routes per day, month and overall from stored sketches."""
    warehouse = Warehouse.scratch(spark, "distinct_counts")
    sketches = distinct_counts.store_daily_sketches(
        staging_trips(spark, data_dir), warehouse
    )
    return distinct_counts.estimate_distinct_counts(sketches.read())
