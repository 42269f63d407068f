"""Route reports. A route is an ordered pair of start and end stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    MINUTES_PER_SECOND,
    duration_micros,
)
from ridelake.operators.joins import join_lookup
from ridelake.operators.quantiles import exact_median
from ridelake.operators.ranking import get_top_k_per_group
from ridelake.schema import CLASSIC_BIKE, ELECTRIC_BIKE, ROUTE_KEY


def top_routes(staged: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` routes by trip count per rider type, with reverse-direction counts.

    Both directions of a station pair are aggregated in one row to avoid a self-join.
    """
    start, end = map(F.col, ROUTE_KEY)
    minutes = F.when(F.col("duration_min") > 0, F.col("duration_min"))

    def agg_direction(
        start_col: str, end_col: str, is_forward: Column, is_reverse: Column
    ) -> Column:
        return F.struct(
            F.col(start_col).alias("start_station_id"),
            F.col(end_col).alias("end_station_id"),
            F.count_if(is_forward).alias("trips"),
            F.avg(F.when(is_forward, minutes)).alias("avg_min"),
            F.count_if(is_reverse).alias("reverse_trips"),
        )

    low_to_high = agg_direction("low_id", "high_id", start <= end, start >= end)
    high_to_low = agg_direction("high_id", "low_id", start > end, start < end)
    routes = (
        staged.dropna(subset=ROUTE_KEY)
        .withColumns({"low_id": F.least(start, end), "high_id": F.greatest(start, end)})
        .groupBy("member_casual", "low_id", "high_id")
        .agg(F.array(low_to_high, high_to_low).alias("directions"))
        .select("member_casual", F.inline("directions"))
        .filter(F.col("trips") > 0)
    )
    order_by = [F.desc("trips"), start, end]
    return get_top_k_per_group(
        routes, ["member_casual"], order_by, k, "route_rank"
    ).select(
        "member_casual", "route_rank", *ROUTE_KEY, "trips", "avg_min", "reverse_trips"
    )


def heavy_routes(staged: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return routes with at least ``1 / share_denominator`` of all trips that have a route.

    Map-side aggregation already reduces the trips to a comparatively small number of routes.
    A sketch would save little more, so ``estimated_trips`` is an exact count.
    """
    routed_trips = staged.dropna(subset=ROUTE_KEY)
    route_counts = routed_trips.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("estimated_trips")
    )
    total = route_counts.agg(F.sum("estimated_trips")).scalar()
    is_heavy_hitter = F.col("estimated_trips") * share_denominator >= F.col(
        "routed_trips"
    )
    return route_counts.withColumn("routed_trips", total).filter(is_heavy_hitter)


def same_route_efficiency(staged: DataFrame) -> DataFrame:
    """Compare median durations of electric and classic bikes on each route that has both.

    Comparing within a route controls for electric bikes being used over longer distances.
    Round trips are excluded because the distance ridden is unknown.
    """
    rides = staged.filter(
        (F.col("duration_min") > 0)
        & (F.col("start_station_id") != F.col("end_station_id"))
        & F.col("rideable_type").isin(ELECTRIC_BIKE, CLASSIC_BIKE)
    ).withColumn("is_electric", F.col("rideable_type") == ELECTRIC_BIKE)
    medians = exact_median(
        rides, [*ROUTE_KEY, "is_electric"], "duration_min", MINUTES_PER_SECOND
    )
    is_electric = F.col("is_electric")
    is_classic = ~F.col("is_electric")
    return (
        medians.groupBy(*ROUTE_KEY)
        .agg(
            F.max(F.when(is_electric, F.col("n_values"))).alias("electric_trips"),
            F.max(F.when(is_classic, F.col("n_values"))).alias("classic_trips"),
            F.max(F.when(is_electric, F.col("median"))).alias("electric_median_min"),
            F.max(F.when(is_classic, F.col("median"))).alias("classic_median_min"),
        )
        .dropna(subset=["electric_trips", "classic_trips"])
        .withColumn(
            "time_ratio", F.col("electric_median_min") / F.col("classic_median_min")
        )
    )


def route_duration_outliers(
    trips: DataFrame, factor: float = 2, min_trips: int = 3
) -> DataFrame:
    """Return rides longer than ``median * factor`` or shorter than ``median / factor`` per route.

    Durations are compared in integer microseconds, so rides exactly at a threshold are not flagged.
    """
    micros, median = F.col("micros"), F.col("median")
    rides = (
        trips.dropna(subset=ROUTE_KEY)
        .select("ride_id", "started_at", *ROUTE_KEY, duration_micros().alias("micros"))
        .filter(micros > 0)
    )
    medians = exact_median(rides, ROUTE_KEY, "micros", MICROS_PER_SECOND)
    outlier_kind = F.when(micros > median * factor, "slow").when(
        micros * factor < median, "fast"
    )
    return (
        join_lookup(rides, medians.filter(F.col("n_values") >= min_trips), ROUTE_KEY)
        .select(
            "ride_id",
            "started_at",
            *ROUTE_KEY,
            (micros / MICROS_PER_MINUTE).alias("duration_min"),
            F.col("n_values").alias("route_trips"),
            (median / MICROS_PER_MINUTE).alias("route_median_min"),
            outlier_kind.alias("outlier_kind"),
        )
        .dropna(subset="outlier_kind")
    )
