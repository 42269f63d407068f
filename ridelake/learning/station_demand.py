"""Daily departure forecasts per station.

Weather affects all stations alike, so a station's share of daily trips is far more stable than its
count. The forecast is the typical network volume for the day of week, times the station's share.
Both are estimated from the full history, using exponential decay with a three-week half-life.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import trip_count
from ridelake.functions.times import Period, is_weekend
from ridelake.learning.features import TRAINING_CUTOFF
from ridelake.operators.joins import join_lookup
from ridelake.schema import START_DATE
from ridelake.storage.scratch import checkpoint

_HALF_LIFE_DAYS = 21
# Minimum observation window for a new station, since an id may appear in only one file.
_MIN_STATION_AGE_DAYS = 14
# Smoothing prior: at this many trips, a station's own weekend pattern gets 50% weight.
_PRIOR_TRIPS = 10
# Prior odds that a station is open rather than closed, before accounting for inactivity.
_OPEN_PRIOR_ODDS = 20


def forecast_departures(
    staged: DataFrame, cutoff: date = TRAINING_CUTOFF, horizon_days: int = 28
) -> DataFrame:
    """Return predicted and actual daily departures per known station, starting at ``cutoff``.

    Predictions use only data from before ``cutoff``.
    """
    departures = staged.dropna(subset=["start_station_id", START_DATE])
    counts = checkpoint(
        departures.groupBy("start_station_id", START_DATE).agg(trip_count())
    )
    history = counts.withColumn("age", F.datediff(F.lit(cutoff), START_DATE)).filter(
        "age > 0"
    )
    day_totals = checkpoint(
        history.groupBy(START_DATE, "age").agg(F.sum("trips").alias("volume"))
    )

    day = F.col("forecast_date")
    horizon = Period(cutoff, cutoff + timedelta(days=horizon_days - 1))
    share = F.when(is_weekend(day), F.col("weekend_share")).otherwise(
        F.col("workday_share")
    )
    actuals = counts.withColumnRenamed(START_DATE, "forecast_date")
    return (
        _station_shares(history, day_totals)
        .withColumn("forecast_date", F.explode(horizon.days()))
        .join(
            F.broadcast(_weekday_volumes(day_totals)),
            F.weekday(day) == F.col("weekday"),
            "left",
        )
        .join(actuals, ["start_station_id", "forecast_date"], "left")
        .select(
            "start_station_id",
            "forecast_date",
            F.zeroifnull("trips").alias("actual_trips"),
            F.zeroifnull(share * F.col("volume")).alias("predicted_trips"),
        )
    )


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / _HALF_LIFE_DAYS)


def _weekday_volumes(day_totals: DataFrame) -> DataFrame:
    """Compute the weighted mean volume for each day of week, excluding outliers.

    Outliers such as storms and duplicate loads are detected against the trip-weighted median, which
    is robust to spurious dates from clock errors. The windows stay small, at one row per date.
    """
    volume = F.col("volume")
    weight = F.col("weight")
    by_weekday = Window.partitionBy("weekday")
    trips = F.sum(volume * weight)
    in_upper_half = 2 * trips.over(by_weekday.orderBy(volume)) >= trips.over(by_weekday)
    return (
        day_totals.withColumn("weekday", F.weekday(START_DATE))
        .withColumn(
            "weight", _decay_weight(F.col("age") - F.min("age").over(by_weekday))
        )
        .withColumn("upper_volume", F.when(in_upper_half, volume))
        .withColumn("median", F.min("upper_volume").over(by_weekday))
        .filter(volume.between(0.5 * F.col("median"), 1.5 * F.col("median")))
        .groupBy("weekday")
        .agg((trips / F.sum(weight)).alias("volume"))
    )


def _station_shares(history: DataFrame, day_totals: DataFrame) -> DataFrame:
    """Estimate each station's share of workday and weekend volume since it opened.

    Cumulative volumes are computed once for all stations, from the latest date backwards. Each
    station looks them up at its first and last active dates, so days without trips need no rows.
    """
    age = F.col("age")
    on_weekend = is_weekend(F.col(START_DATE))
    day_types = {"workday": ~on_weekend, "weekend": on_weekend}

    def decayed_sum(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column) * _decay_weight(age)).otherwise(0))

    by_age = Window.orderBy("age")
    all_days = Window.partitionBy()
    later_volume = decayed_sum("volume", F.lit(True)).over(
        by_age.rowsBetween(Window.unboundedPreceding, -1)
    )
    volumes = [
        F.greatest(
            decayed_sum("volume", is_day_type).over(by_age),
            decayed_sum("volume", is_day_type & (age <= _MIN_STATION_AGE_DAYS)).over(
                all_days
            ),
        ).alias(day_type)
        for day_type, is_day_type in day_types.items()
    ]
    cumulative = day_totals.select(
        "age", *volumes, F.zeroifnull(later_volume).alias("later")
    )

    base_share = F.try_divide(
        decayed_sum("trips", F.lit(True)), F.max("workday") + F.max("weekend")
    )
    # Closure probability grows with the trips expected since the station's last departure. It is
    # scaled down until the station has been inactive for a full week.
    missed_trips = base_share * F.min("later")
    inactivity_factor = F.least((F.min(age) - 1) / 7, F.lit(1))
    closure_prob = inactivity_factor / (1 + _OPEN_PRIOR_ODDS * F.exp(-missed_trips))

    def estimate_share(day_type: str) -> Column:
        expected = base_share * F.max(day_type)
        factor = (decayed_sum("trips", day_types[day_type]) + _PRIOR_TRIPS) / (
            expected + _PRIOR_TRIPS
        )
        return (base_share * factor * (1 - closure_prob)).alias(f"{day_type}_share")

    return (
        join_lookup(history, cumulative, ["age"])
        .groupBy("start_station_id")
        .agg(*map(estimate_share, day_types))
    )
