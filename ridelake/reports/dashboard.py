"""Aggregates and samples that serve dashboard queries without scanning the trip table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import is_valid_position
from ridelake.functions.measures import mean_ride_minutes, ride_minutes, trip_count
from ridelake.functions.times import with_start_date
from ridelake.operators.joins import join_lookup
from ridelake.operators.ranking import get_top_k_per_group
from ridelake.schema import CASUAL, ELECTRIC_BIKE, START_DATE
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

CUBE_DIMENSIONS = [START_DATE, "rideable_type", "member_casual", "duration_class"]


def aggregate_by_dimensions(staged: DataFrame) -> DataFrame:
    """Aggregate trip counts and ride time by the four dashboard dimensions."""
    return staged.groupBy(*CUBE_DIMENSIONS).agg(
        trip_count(),
        F.sum(ride_minutes()).alias("total_min"),
        F.count(ride_minutes()).alias("timed_trips"),
    )


def build_trip_cube(staged: DataFrame, summed: bool = False) -> DataFrame:
    """Aggregate trip counts and ride time for every subset of the four dashboard dimensions.

    ``grouped_by`` has a ``1`` for each dimension in the grouping set, which distinguishes null
    values from subtotal nulls. If ``summed`` is true, the input is already the output of
    :func:`aggregate_by_dimensions`.
    """
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    aggregated = staged if summed else aggregate_by_dimensions(staged)
    grouped_by = F.concat(
        *[(1 - F.grouping(name)).cast("string") for name in CUBE_DIMENSIONS]
    )
    cube = aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("grouped_by"),
        F.sum("trips").alias("trips"),
        F.sum("total_min").alias("total_min"),
        mean_ride_minutes(summed=True),
    )
    return cube.select("grouped_by", *CUBE_DIMENSIONS, "trips", "total_min", "avg_min")


def publish_cube(
    staged: DataFrame, warehouse: Warehouse, summed: bool = False
) -> StoredTable:
    """Publish the output of :func:`build_trip_cube` as the ``dashboard_cube`` table."""
    return warehouse.publish_table("dashboard_cube", build_trip_cube(staged, summed))


def start_density_grid(
    trips: DataFrame, levels: Sequence[int] = (16, 64, 256)
) -> DataFrame:
    """Count trip starts per grid cell at each resolution in ``levels`` (cells per degree).

    Trips are counted once on the finest grid, then rolled up to the coarser grids.
    """
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError(f"every level must divide the finest one, {finest_level}")
    counts = {
        "trips": F.count("*"),
        "electric_trips": F.count_if(F.col("rideable_type") == ELECTRIC_BIKE),
        "casual_trips": F.count_if(F.col("member_casual") == CASUAL),
        "undocked_trips": F.count_if(F.col("start_station_id").isNull()),
    }
    fine_cells = (
        trips.filter(is_valid_position("start_lat", "start_lng"))
        .groupBy(
            F.floor(F.col("start_lat") * finest_level).alias("fine_lat"),
            F.floor(F.col("start_lng") * finest_level).alias("fine_lng"),
        )
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    scale_factor = finest_level / F.col("cells_per_degree")
    return (
        fine_cells.withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .groupBy(
            "cells_per_degree",
            F.floor(F.col("fine_lat") / scale_factor).alias("lat_cell"),
            F.floor(F.col("fine_lng") / scale_factor).alias("lng_cell"),
        )
        .agg(*[F.sum(name).alias(name) for name in counts])
    )


def stratified_sample(
    trips: DataFrame, per_stratum: int = 50, seed: int = 2025
) -> DataFrame:
    """Sample up to ``per_stratum`` random trips per date and rider type, with sampling weights.

    ``weight`` is the number of trips each sampled row represents. Every row gets a random key, and
    the rows with the lowest keys in each stratum are selected. Keys above a threshold based on the
    stratum size are filtered out before sorting (Meng, 2013); the probability of dropping a row
    that belongs in the sample is below 1e-30.
    """
    stratum_key = [START_DATE, "member_casual"]
    dated_trips = with_start_date(trips)
    stratum_sizes = dated_trips.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_rows")
    )
    randomized = join_lookup(
        dated_trips.withColumn("lot", F.rand(seed)), stratum_sizes, stratum_key
    )
    candidates = randomized.filter(
        F.col("lot") * F.col("stratum_rows") < 2 * per_stratum + 150
    )
    sampled = get_top_k_per_group(
        candidates, stratum_key, [F.asc("lot")], per_stratum, "draw"
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))
    return sampled.drop("lot", "draw").withColumn("weight", weight)
