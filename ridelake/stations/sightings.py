"""Station events derived from trips: one departure and one arrival per trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extract_station_events(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a ``station_id`` and ``is_departure`` row for each trip endpoint that has a station.

    ``extra_columns`` adds any of ``station_name``, ``lat``, ``lng`` and ``seen_at``. They are
    opt-in because Spark cannot prune columns from the scan once they are packed into an array.
    """

    def build_event(endpoint: str, time_col: str) -> Column:
        columns = [
            F.col(time_col if name == "seen_at" else f"{endpoint}_{name}").alias(name)
            for name in ("station_id", *extra_columns)
        ]
        return F.struct(*columns, F.lit(endpoint == "start").alias("is_departure"))

    events = F.array(build_event("start", "started_at"), build_event("end", "ended_at"))
    return trips.select(F.inline(events)).dropna(subset="station_id")


def summarize_events_by_name(trips: DataFrame) -> DataFrame:
    """Aggregate event count, first and last event time, and traffic per station id and name."""
    return (
        extract_station_events(trips, "station_name", "seen_at")
        .groupBy("station_id", "station_name")
        .agg(
            F.count("*").alias("sightings"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            *traffic_aggregates(),
        )
    )


def traffic_aggregates() -> list[Column]:
    """Return the ``departures`` and ``arrivals`` aggregate expressions for station events."""
    is_departure = F.col("is_departure")
    return [
        F.count_if(is_departure).alias("departures"),
        F.count_if(~is_departure).alias("arrivals"),
    ]
