"""Approximate distinct ride and route counts per day, month and overall, from daily sketches.

Distinct counts are not additive across days, but HyperLogLog sketches can be merged. Storing one
per day allows any longer period to be estimated without rescanning trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import trip_count
from ridelake.schema import ROUTE_KEY, START_DATE
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

# 2**15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_LOG2_REGISTERS = 15


def store_daily_sketches(staged: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Write each date's trip count, ride sketch and route sketch to the ``daily_sketches`` table."""
    has_route = (
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    # Hash the keys first because HLL sketches do not accept composite keys and skip empty strings.
    ride_hash = F.when(F.col("ride_id").isNotNull(), F.xxhash64("ride_id"))
    route_hash = F.when(has_route, F.xxhash64(*ROUTE_KEY))
    table = warehouse.table("daily_sketches")
    table.replace(
        staged.dropna(subset=START_DATE)
        .groupBy(START_DATE)
        .agg(
            trip_count(),
            F.hll_sketch_agg(ride_hash, _LOG2_REGISTERS).alias("ride_sketch"),
            F.hll_sketch_agg(route_hash, _LOG2_REGISTERS).alias("route_sketch"),
        )
    )
    return table


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Return exact trip counts and estimated distinct rides and routes per day, month and overall."""
    periods = F.create_map(
        *(F.lit("day"), F.col(START_DATE)),
        *(F.lit("month"), F.trunc(START_DATE, "month")),
        *(F.lit("all"), F.lit(None).cast("date")),
    )
    return (
        daily_sketches.select(
            "*", F.explode(periods).alias("period_kind", "period_start")
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            _estimate_union_cardinality("ride_sketch").alias("rides"),
            _estimate_union_cardinality("route_sketch").alias("routes"),
        )
    )


def _estimate_union_cardinality(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
