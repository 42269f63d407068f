"""Demand reports: hourly profiles, weekly trends, peak concurrency and daily volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import mean_ride_minutes, percent, trip_count
from ridelake.functions.times import date_of, iso_weekday, week_start
from ridelake.operators.joins import join_lookup
from ridelake.schema import ELECTRIC_BIKE, START_DATE

_MINUTE_KEY = ["rideable_type", "minute"]


def weekday_hour_profile(staged: DataFrame) -> DataFrame:
    """Compute trip count, share of trips and mean ride time per rider type and hour of the week."""
    hourly_stats = (
        staged.dropna(subset="started_at")
        .groupBy(
            "member_casual",
            iso_weekday(F.col(START_DATE)).alias("iso_weekday"),
            F.hour("started_at").alias("start_hour"),
        )
        .agg(trip_count(), mean_ride_minutes())
    )
    rider_type_total = F.sum("trips").over(Window.partitionBy("member_casual"))
    share = percent(F.col("trips"), rider_type_total).alias("pct")
    return hourly_stats.select(
        "member_casual", "iso_weekday", "start_hour", "trips", share, "avg_min"
    )


def weekly_rider_trend(staged: DataFrame) -> DataFrame:
    """Compute trip count, active stations, electric share and growth per week and rider type.

    Growth is relative to the previous calendar week, which counts as 0 if it had no trips.
    """
    electric_trips = F.count_if(F.col("rideable_type") == ELECTRIC_BIKE)
    weekly_stats = (
        staged.dropna(subset=START_DATE)
        .groupBy(week_start(F.col(START_DATE)).alias("week_start"), "member_casual")
        .agg(
            trip_count(),
            F.count_distinct("start_station_id").alias("active_stations"),
            percent(electric_trips, F.count("*")).alias("electric_pct"),
        )
    )
    week_window = Window.partitionBy("member_casual").orderBy(F.unix_date("week_start"))
    previous_week_total = F.sum("trips").over(week_window.rangeBetween(-7, -7))
    previous_trips = F.col("previous_trips")
    return weekly_stats.withColumn(
        "previous_trips", F.coalesce(previous_week_total, F.lit(0))
    ).withColumn("growth_pct", percent(F.col("trips") - previous_trips, previous_trips))


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """Return peak concurrent rides per day and bike type, and when the peak was first reached.

    Each ride becomes a start event and an end event, so cost is independent of ride duration.
    Per-minute counts identify the few minutes that may hold the peak, and only their events are
    sorted.
    """
    start_event = F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"))
    end_event = F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))
    events = (
        trips.filter(F.col("ended_at") > F.col("started_at"))
        .select("rideable_type", F.inline(F.array(start_event, end_event)))
        .withColumn("minute", F.window("at", "1 minute")["start"])
    )
    minute_window = Window.partitionBy(*_MINUTE_KEY).orderBy("at")
    first_peak = F.min(F.struct(-F.col("under_way"), "at"))
    return (
        join_lookup(events, _find_candidate_peak_minutes(events), _MINUTE_KEY)
        .groupBy(*_MINUTE_KEY, "trips", "before", "at")
        .agg(*_event_aggregates())
        .withColumn("under_way", F.col("before") + F.sum("change").over(minute_window))
        .filter(F.col("starts") > 0)
        .groupBy(date_of("at").alias(START_DATE), "rideable_type", "trips")
        .agg(F.max("under_way").alias("peak_rides"), first_peak["at"].alias("peak_at"))
    )


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that may contain a daily peak.

    ``trips`` is the day's trip count, and ``before`` is the number of rides active just before the
    minute. Concurrency within a minute is at most ``before`` plus its starts, and at its last start
    is at least the end-of-minute count. Both windows hold at most one row per minute, so their size
    is bounded by the date range.
    """
    cumulative_window = Window.partitionBy("rideable_type").orderBy("minute")
    day_window = Window.partitionBy("rideable_type", date_of("minute"))
    return (
        events.groupBy(*_MINUTE_KEY)
        .agg(*_event_aggregates())
        .withColumn("after", F.sum("change").over(cumulative_window))
        .filter(F.col("starts") > 0)
        .withColumns(
            {
                "before": F.col("after") - F.col("change"),
                "trips": F.sum("starts").over(day_window),
                "least_peak": F.max("after").over(day_window),
            }
        )
        .filter(F.col("before") + F.col("starts") >= F.col("least_peak"))
        .select(*_MINUTE_KEY, "trips", "before")
    )


def _event_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("change") > 0).alias("starts"),
        F.sum("change").alias("change"),
    ]


def daily_volume_anomalies(
    staged: DataFrame,
    lookback_days: int = 14,
    min_active_days: int = 7,
    low_ratio: float = 0.5,
    high_ratio: float = 1.5,
) -> DataFrame:
    """Classify each day's trip count against the trailing median of days with trips.

    ``verdict`` is ``missing``, ``low``, ``high`` or ``normal``. Each daily count is exploded onto
    the following ``lookback_days`` dates. This covers days without trips and avoids a date spine,
    which could span years if some timestamps are wrong.
    """
    daily_counts = staged.dropna(subset=START_DATE).groupBy(START_DATE).count()
    is_prior_day = F.col("days_ago") > 0
    daily_stats = (
        daily_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.date_add(START_DATE, "days_ago").alias("calendar_date"))
        .agg(
            F.sum(F.when(is_prior_day, 0).otherwise(F.col("count"))).alias("trips"),
            F.median(F.when(is_prior_day, F.col("count"))).alias("usual_trips"),
            F.count_if(is_prior_day).alias("active_days"),
        )
        .filter(F.col("active_days") >= min_active_days)
    )
    trips = F.col("trips")
    baseline = F.col("usual_trips")
    status = (
        F.when(trips == 0, "missing")
        .when(trips < baseline * low_ratio, "low")
        .when(trips > baseline * high_ratio, "high")
        .otherwise("normal")
    )
    return daily_stats.select(
        "calendar_date", "trips", "usual_trips", status.alias("verdict")
    )
