"""Rider type classification: casual rider or member."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.learning import features
from ridelake.learning.linear_model import LinearModel
from ridelake.schema import CASUAL, MEMBER, START_DATE


def score_casual_rides(
    staged: DataFrame, cutoff: date = features.TRAINING_CUTOFF
) -> DataFrame:
    """Train on labelled rides before ``cutoff``, then score later and unlabelled rides.

    A logistic regression captures that casual riders ride at different times, ride more slowly and
    take more round trips. ``casual_probability`` is null only if the training set lacks a class.
    """
    minutes = F.when(features.has_plausible_duration(), F.col("duration_min"))
    attributes = {
        **features.common_attributes(),
        "log_minutes": features.quantized_log(minutes, step=0.5),
        "log_pace": features.quantized_log(minutes / features.one_way_km(), step=0.1),
    }
    rides = staged.dropna(subset="started_at").withColumns(attributes)
    is_labelled = F.coalesce(F.col("member_casual").isin(MEMBER, CASUAL), F.lit(False))
    is_train = is_labelled & (F.col(START_DATE) < cutoff)

    is_casual = F.col("member_casual") == CASUAL
    model = LinearModel(
        rides.filter(is_train), list(attributes), _features(), is_casual
    )
    if model.mean_label() in (None, 0, 1):
        probability = F.lit(None).cast("double")
    else:
        probability = 1 / (1 + F.exp(-model.fit("binomial")))
    return rides.filter(~is_train).select(
        "ride_id",
        "started_at",
        "member_casual",
        probability.alias("casual_probability"),
    )


def _features() -> list[Column]:
    minutes, pace, is_electric = map(F.col, ["log_minutes", "log_pace", "is_electric"])
    return [
        F.col("is_round_trip"),
        is_electric,
        minutes.isNull(),
        minutes,
        pace.isNull(),
        pace,
        *[
            F.when(pace.isNotNull(), term)
            for term in (is_electric, minutes, minutes * minutes)
        ],
        *features.time_features(harmonics=3),
    ]
