"""K-means clustering of stations by hourly departure profile."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import trip_count
from ridelake.session import run_concurrently
from ridelake.storage.scratch import checkpoint

_HOURS = range(24)
_MAX_ITERATIONS = 200

logger = logging.getLogger(__name__)


def hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute the share of departures per hour of day for stations with at least ``min_trips``."""
    shares = F.array(
        *[F.count_if(F.col("hour") == hour) / F.count("*") for hour in _HOURS]
    )
    return (
        trips.dropna(subset=["start_station_id", "started_at"])
        .withColumn("hour", F.hour("started_at"))
        .groupBy("start_station_id")
        .agg(trip_count(), shares.alias("hour_shares"))
        .filter(F.col("trips") >= min_trips)
    )


def cluster_profiles(profiles: DataFrame, k: int = 3, n_init: int = 3) -> DataFrame:
    """Group profiles into at most ``k`` clusters, each identified by its smallest station id.

    ``squared_distance`` is measured to the centroid of the station's cluster. K-means can converge
    to a poor local optimum, so the best of ``n_init`` runs is kept.
    """
    clustered = _assign_clusters(checkpoint(profiles), k, n_init)
    centroids = clustered.groupBy("cluster").agg(
        F.min("start_station_id").alias("cluster_id"),
        F.array(*[F.avg(F.col("hour_shares")[hour]) for hour in _HOURS]).alias(
            "centre"
        ),
    )
    squared_diffs = F.zip_with(
        "hour_shares", "centre", lambda share, mean: (share - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # There are at most k centroids, so they are always small enough to broadcast.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        *profiles.columns, "cluster_id", squared_distance.alias("squared_distance")
    )


def _assign_clusters(profiles: DataFrame, k: int, n_init: int) -> DataFrame:
    # K-means fails if k exceeds the number of distinct points.
    k = min(k, profiles.select("hour_shares").distinct().count())
    if k <= 1:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("hour_shares")))
    params = {
        "k": k,
        "tol": 0.0,
        "maxIter": _MAX_ITERATIONS,
        "predictionCol": "cluster",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **params).fit, points) for seed in range(n_init)
    ]
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "the clusters have not settled after %d iterations", _MAX_ITERATIONS
        )
    return best_model.transform(points).drop("features")
