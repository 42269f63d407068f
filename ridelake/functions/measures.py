"""Shared measure definitions that keep metrics consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_count() -> Column:
    """Count all rows, including duplicate rows and duplicate ride ids."""
    return F.count("*").alias("trips")


def trip_total(summed: bool) -> Column:
    """Aggregate: sum ``trips`` for pre-aggregated (``summed``) rows, else :func:`trip_count`."""
    return F.sum("trips").alias("trips") if summed else trip_count()


def ride_minutes() -> Column:
    """Return the staged ``duration_min``, or null if a clock error made it negative."""
    return F.when(F.col("duration_min") >= 0, F.col("duration_min"))


def mean_ride_minutes(summed: bool = False) -> Column:
    """Aggregate: return the mean of the non-negative durations as ``avg_min``.

    Pre-aggregated (``summed``) rows provide those durations as ``total_min`` and ``timed_trips``.
    """
    if summed:
        return F.try_divide(F.sum("total_min"), F.sum("timed_trips")).alias("avg_min")
    return F.avg(ride_minutes()).alias("avg_min")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate: return the non-null value with the highest count, taking the smallest on ties."""
    candidate = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]
