"""Date and duration helpers for trips.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert ``timestamp_ntz`` values through the
session time zone, which shifts them at DST transitions. This module avoids that conversion.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.schema import START_DATE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_SECOND = 1 / 60


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"period ends on {self.last_day}, before {self.first_day}")

    def __iter__(self) -> Iterator[date]:
        n_days = (self.last_day - self.first_day).days + 1
        return (self.first_day + timedelta(days=offset) for offset in range(n_days))

    def contains(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)

    def days(self) -> Column:
        """Return every date in the period as an array column."""
        return F.sequence(F.lit(self.first_day), F.lit(self.last_day))


@dataclass(frozen=True)
class DurationLimits:
    """Inclusive lower bounds, in minutes, for classifying a ride as medium or long."""

    medium_from: float = 10
    long_from: float = 30

    def __post_init__(self) -> None:
        if not 0 <= self.medium_from <= self.long_from:
            raise ValueError("limits must satisfy 0 <= medium_from <= long_from")

    def classify(self, minutes: Column) -> Column:
        """Return ``short``, ``medium`` or ``long``, or null for a null or negative duration."""
        return (
            F.when(minutes >= self.long_from, "long")
            .when(minutes >= self.medium_from, "medium")
            .when(minutes >= 0, "short")
        )


# Default reporting period for the dashboard. Jobs can override it.
ANALYSIS_PERIOD = Period(date(2024, 12, 30), date(2025, 1, 31))
DURATION_LIMITS = DurationLimits()


def date_of(column: str) -> Column:
    return F.col(column).cast("date")


def with_start_date(trips: DataFrame) -> DataFrame:
    """Add ``started_at_date`` only if missing, as recomputing it would break partition pruning."""
    if START_DATE in trips.columns:
        return trips
    return trips.withColumn(START_DATE, date_of("started_at"))


def duration_micros() -> Column:
    """Return ``ended_at`` minus ``started_at`` in whole microseconds. May be negative."""
    seconds = (F.col("ended_at") - F.col("started_at")).cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def duration_minutes() -> Column:
    """Return ``ended_at`` minus ``started_at`` in unrounded minutes. May be negative."""
    return duration_micros() / MICROS_PER_MINUTE


def time_from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    return iso_weekday(day) > 5


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
