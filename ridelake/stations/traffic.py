"""Daily station traffic. Trips are aggregated first, so windows run only over daily counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import percent, trip_count
from ridelake.functions.times import ANALYSIS_PERIOD, Period, date_of, with_start_date
from ridelake.operators.joins import join_on
from ridelake.operators.ranking import get_top_k_per_group
from ridelake.schema import START_DATE
from ridelake.stations.sightings import extract_station_events, traffic_aggregates
from ridelake.storage.scratch import checkpoint


def daily_top_stations(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` busiest start stations per day and rider type, with their share of trips."""
    group_keys = [START_DATE, "member_casual"]
    departures = with_start_date(trips).dropna(subset=[START_DATE, "start_station_id"])
    station_counts = departures.groupBy(*group_keys, "start_station_id").agg(
        trip_count()
    )
    order_by = [F.desc("trips"), F.asc("start_station_id")]
    top_stations = get_top_k_per_group(
        station_counts, group_keys, order_by, k, "station_rank"
    )
    totals = station_counts.groupBy(*group_keys).agg(F.sum("trips").alias("all_trips"))
    share = percent(F.col("trips"), F.col("all_trips")).alias("pct")
    ranked = join_on(top_stations, totals, group_keys)
    return ranked.select(
        *group_keys, "station_rank", "start_station_id", "trips", share
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per station and day, with a running total."""
    day_window = Window.partitionBy("station_id").orderBy("flow_date")
    return (
        extract_station_events(trips, "seen_at")
        .dropna(subset="seen_at")
        .groupBy("station_id", date_of("seen_at").alias("flow_date"))
        .agg(*traffic_aggregates())
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net", F.sum("net_flow").over(day_window))
    )


def station_daily_calendar(
    trips: DataFrame, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Count departures per start station for every day of ``period``, filling gaps with zero.

    ``trips_7d`` is the trailing 7-day total, and ``idle_days`` is the number of days since the
    station's last departure. Both include history from before the start of the period.
    """
    group_keys = ["start_station_id", "calendar_date"]
    departures = trips.dropna(subset="start_station_id")
    daily_counts = checkpoint(
        departures.groupBy(
            "start_station_id", date_of("started_at").alias("calendar_date")
        ).count()
    )
    stations = daily_counts.select("start_station_id").distinct()
    date_spine = stations.select("start_station_id", F.explode(period.days()), F.lit(0))

    day_window = Window.partitionBy("start_station_id").orderBy(
        F.unix_date("calendar_date")
    )
    last_active_date = F.max(F.when(F.col("trips") > 0, F.col("calendar_date"))).over(
        day_window
    )
    return (
        daily_counts.filter(F.col("calendar_date") <= period.last_day)
        .union(date_spine)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("trips"))
        .withColumns(
            {
                "trips_7d": F.sum("trips").over(day_window.rangeBetween(-6, 0)),
                "idle_days": F.datediff("calendar_date", last_active_date),
            }
        )
        .filter(period.contains(F.col("calendar_date")))
    )
