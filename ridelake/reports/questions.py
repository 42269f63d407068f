"""Queries on the staging model that answer the dashboard's six business questions.

Functions that take ``summed`` return the same result from the pre-aggregated output of
:func:`ridelake.reports.dashboard.aggregate_by_dimensions`, so they can share one scan of the trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import (
    mean_ride_minutes,
    percent,
    trip_count,
    trip_total,
)
from ridelake.functions.times import ANALYSIS_PERIOD, MINUTES_PER_SECOND, Period
from ridelake.operators.joins import join_lookup
from ridelake.operators.quantiles import exact_median
from ridelake.operators.ranking import get_top_k
from ridelake.schema import START_DATE
from ridelake.storage.scratch import checkpoint

START_STATION_COLUMNS = ["start_station_id", "start_station_name"]


def total_trips(staged: DataFrame, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Count the trips that started in the period and their distinct ride IDs."""
    return staged.filter(period.contains(F.col(START_DATE))).agg(
        trip_count(), F.count_distinct("ride_id").alias("distinct_rides")
    )


def top_start_stations(staged: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` start stations by trip count, grouped by station ID and name."""
    named_station_trips = staged.dropna(subset="start_station_name")
    return rank_stations(
        named_station_trips.groupBy(*START_STATION_COLUMNS).agg(trip_count()), k
    )


def rank_stations(station_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` stations by ``trips``, breaking ties by ascending ID, then name."""
    order_by = [
        F.desc("trips"),
        F.asc_nulls_last("start_station_id"),
        F.asc("start_station_name"),
    ]
    return get_top_k(station_counts, order_by, k, "station_rank")


def ride_efficiency(staged: DataFrame) -> DataFrame:
    """Aggregate duration, distance and speed by bike type for trips with a positive duration.

    Speed is total distance divided by total time, so a few very short rides cannot skew it.
    """
    rides = staged.filter(F.col("duration_min") > 0)
    minutes_with_distance = F.when(
        F.col("distance_km").isNotNull(), F.col("duration_min")
    )
    stats = rides.groupBy("rideable_type").agg(
        trip_count(),
        F.avg("duration_min").alias("avg_min"),
        F.count("distance_km").alias("measured_trips"),
        F.avg("distance_km").alias("avg_km"),
        (F.sum("distance_km") / (F.sum(minutes_with_distance) / 60)).alias("kmh"),
    )
    stats = checkpoint(stats)
    counts = stats.select("rideable_type", F.col("trips").alias("count"))
    medians = exact_median(
        rides, ["rideable_type"], "duration_min", MINUTES_PER_SECOND, counts
    )
    return join_lookup(stats, medians, ["rideable_type"]).select(
        "rideable_type",
        "trips",
        "avg_min",
        F.col("median").alias("median_min"),
        "measured_trips",
        "avg_km",
        "kmh",
    )


def duration_classes(staged: DataFrame, summed: bool = False) -> DataFrame:
    """Return the count and percentage of short, medium and long trips."""
    classified_trips = staged.dropna(subset="duration_class")
    class_counts = classified_trips.groupBy("duration_class").agg(trip_total(summed))
    grand_total = F.sum("trips").over(Window.partitionBy())
    return class_counts.withColumn("pct", percent(F.col("trips"), grand_total))


def daily_trips(staged: DataFrame, summed: bool = False) -> DataFrame:
    """Return daily trip counts, deltas and a 7-row moving average, skipping dates with no trips."""
    daily_counts = (
        staged.dropna(subset=START_DATE).groupBy(START_DATE).agg(trip_total(summed))
    )
    # An unpartitioned window is safe here: there is one row per date, regardless of trip volume.
    date_window = Window.orderBy(START_DATE)
    return daily_counts.withColumns(
        {
            "delta": F.col("trips") - F.lag("trips").over(date_window),
            "moving_avg_7": F.avg("trips").over(date_window.rowsBetween(-6, 0)),
        }
    )


def member_vs_casual(staged: DataFrame, summed: bool = False) -> DataFrame:
    """Return the trip count, share of all trips and average duration per rider type."""
    rider_stats = staged.groupBy("member_casual").agg(
        trip_total(summed), mean_ride_minutes(summed)
    )
    share = percent(F.col("trips"), staged.agg(trip_total(summed)).scalar())
    return rider_stats.select("member_casual", "trips", share.alias("pct"), "avg_min")
