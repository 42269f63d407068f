"""Exact and approximate percentiles of ride duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import trip_count
from ridelake.functions.times import MINUTES_PER_SECOND
from ridelake.operators.quantiles import exact_quantiles

EXACT_QUANTILES = {
    "p25_min": 0.25,
    "p50_min": 0.5,
    "p75_min": 0.75,
    "p90_min": 0.9,
    "p99_min": 0.99,
    "max_min": 1.0,
}
APPROX_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}


def duration_percentiles(staged: DataFrame) -> DataFrame:
    """Compute exact percentiles of non-negative durations per bike type and rider type."""
    rides = staged.filter(F.col("duration_min") >= 0)
    keys = ["rideable_type", "member_casual"]
    percentiles = exact_quantiles(
        rides, keys, "duration_min", EXACT_QUANTILES, MINUTES_PER_SECOND
    )
    return percentiles.withColumnRenamed("n_values", "trips")


def approx_station_duration_percentiles(
    staged: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of non-negative durations per start station in a single pass.

    Each estimate is an observed duration with a relative rank error of at most ``rank_error``.
    Each task shuffles one small sketch per station instead of the raw durations.
    """
    probabilities = list(APPROX_QUANTILES.values())
    percentiles = F.percentile_approx(
        "duration_min", probabilities, int(1 / rank_error)
    )
    estimates = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(APPROX_QUANTILES)
    ]
    return (
        staged.filter(
            F.col("start_station_id").isNotNull() & (F.col("duration_min") >= 0)
        )
        .groupBy("start_station_id")
        .agg(trip_count(), percentiles.alias("estimates"))
        .select("start_station_id", "trips", *estimates)
    )
