"""Staging model: the single source of truth for derived trip date, duration and distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import trip_distance_km
from ridelake.functions.times import (
    DURATION_LIMITS,
    DurationLimits,
    duration_minutes,
    with_start_date,
)
from ridelake.schema import START_DATE

STAGING_COLUMNS = [
    "ride_id",
    "rideable_type",
    "member_casual",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "started_at",
    START_DATE,
    "duration_min",
    "duration_class",
    "distance_km",
    "speed_kmh",
]


def stage_trips(
    trips: DataFrame, limits: DurationLimits = DURATION_LIMITS
) -> DataFrame:
    """Return all trips with their date, duration, duration class, distance and speed.

    No rows are dropped and no strings are modified. Duration may be negative, in which case class
    and speed are null. Distance is null unless both start and end coordinates are valid.
    """
    return with_derived_columns(trips, limits).select(*STAGING_COLUMNS)


def with_derived_columns(
    trips: DataFrame, limits: DurationLimits = DURATION_LIMITS
) -> DataFrame:
    """Add the derived columns of :func:`stage_trips`, keeping all input columns."""
    minutes = F.col("duration_min")
    return (
        with_start_date(trips)
        .withColumns(
            {"duration_min": duration_minutes(), "distance_km": trip_distance_km()}
        )
        .withColumns(
            {
                "duration_class": limits.classify(minutes),
                "speed_kmh": F.when(minutes > 0, F.col("distance_km") / (minutes / 60)),
            }
        )
    )
