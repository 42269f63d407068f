"""Ride duration prediction from start and end locations, bike type, rider type and start time."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.learning import features
from ridelake.learning.features import LONGEST_MIN, SHORTEST_MIN
from ridelake.learning.linear_model import LinearModel
from ridelake.schema import CASUAL, START_DATE


def predict_durations(
    staged: DataFrame, cutoff: date = features.TRAINING_CUTOFF
) -> DataFrame:
    """Train on valid rides before ``cutoff`` and predict durations for all other valid rides.

    A ride is valid if it has a plausible duration and valid positions. The model is log-linear,
    so effects are multiplicative and a few very slow rides have little influence.
    ``predicted_min`` is null only if the training set is empty.
    """
    attributes = {
        **features.common_attributes(),
        "is_casual": F.col("member_casual").eqNullSafe(CASUAL),
        "log_km": features.quantized_log(features.one_way_km(), step=0.05),
    }
    rides = staged.filter(features.has_plausible_duration()).dropna(
        subset="distance_km"
    )
    rides = rides.withColumns(attributes)
    is_train = F.coalesce(F.col(START_DATE) < cutoff, F.lit(False))

    model = LinearModel(
        rides.filter(is_train), list(attributes), _features(), F.log("duration_min")
    )
    if model.mean_label() is None:
        predicted = F.lit(None).cast("double")
    else:
        log_lower = F.lit(math.log(SHORTEST_MIN))
        log_upper = F.lit(math.log(LONGEST_MIN))
        predicted = F.exp(
            F.greatest(F.least(model.fit("gaussian"), log_upper), log_lower)
        )
    return rides.filter(~is_train).select(
        "ride_id",
        "started_at",
        "rideable_type",
        F.col("duration_min").alias("actual_min"),
        predicted.alias("predicted_min"),
    )


def _features() -> list[Column]:
    # Using both log(km) and log(1 + km) captures the fixed overhead of undocking and docking.
    distance_terms = [F.col("log_km"), F.log1p(F.exp("log_km"))]
    return [
        *map(F.col, ["is_round_trip", "is_electric", "is_casual"]),
        *distance_terms,
        *[F.when(F.col("is_electric"), term) for term in distance_terms],
        *features.time_features(harmonics=1),
    ]
