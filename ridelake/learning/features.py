"""Feature engineering: low-cardinality trip attributes and numeric features derived from them."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.times import is_weekend
from ridelake.schema import ELECTRIC_BIKE, START_DATE

TRAINING_CUTOFF = date(2025, 2, 1)
SHORTEST_MIN, LONGEST_MIN = 1, 180

# Start and end positions closer than this count as the same location, to allow for GPS noise.
_ROUND_TRIP_THRESHOLD_KM = 0.05


def common_attributes() -> dict[str, Column]:
    """Return the staged trip attributes shared by all models."""
    return {
        "hour": F.hour("started_at"),
        "is_weekend": is_weekend(F.col(START_DATE)),
        "is_electric": F.col("rideable_type").eqNullSafe(ELECTRIC_BIKE),
        "is_round_trip": _is_round_trip(),
    }


def has_plausible_duration() -> Column:
    """Check that a trip's duration is in range, to exclude false starts and unreturned bikes."""
    return F.col("duration_min").between(SHORTEST_MIN, LONGEST_MIN)


def one_way_km() -> Column:
    """Return a staged trip's distance, or null for a round trip, whose route length is unknown."""
    return F.when(~_is_round_trip(), F.col("distance_km"))


def quantized_log(value: Column, step: float) -> Column:
    """Return the natural log of a positive value, rounded to a multiple of ``step``."""
    return F.rint(F.log(value) / step) * step


def time_features(harmonics: int) -> list[Column]:
    """Build Fourier features for hour of day, plus a weekend indicator and interaction terms."""
    is_weekend = F.col("is_weekend")
    angle = F.col("hour") * (math.tau / 24)
    fourier_terms = [
        fn(angle * n) for n in range(1, harmonics + 1) for fn in (F.sin, F.cos)
    ]
    return [
        is_weekend,
        *fourier_terms,
        *[F.when(is_weekend, term) for term in fourier_terms],
    ]


def _is_round_trip() -> Column:
    same_station = F.col("start_station_id") == F.col("end_station_id")
    return F.coalesce(
        same_station | (F.col("distance_km") < _ROUND_TRIP_THRESHOLD_KM), F.lit(False)
    )
