"""Station graph analysis. Trips are aggregated into routes once; iterations read only routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    duration_micros,
)
from ridelake.operators.graph.communities import find_communities
from ridelake.operators.graph.pagerank import page_rank
from ridelake.operators.graph.shortest_paths import shortest_paths
from ridelake.operators.joins import Lookup
from ridelake.operators.quantiles import exact_median
from ridelake.schema import ROUTE_KEY
from ridelake.storage.scratch import checkpoint


def station_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each station's PageRank: its share of visits in a random walk over trips."""
    routes = checkpoint(_count_routes(_trips_to_edges(trips)))
    ranked = page_rank(routes, damping)
    for endpoint, count_col in {"src": "departures", "dst": "arrivals"}.items():
        totals = routes.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = ranked.join(totals, "node", "left").fillna(0, count_col)
    return ranked.select(
        F.col("node").alias("station_id"), "departures", "arrivals", "score"
    )


def travel_times_from_hub(trips: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the busiest start station to each reachable station.

    Edges are weighted by median trip duration. ``direct_min`` is the time of the direct edge from
    the hub, if there is one. Durations are summed in microseconds to keep the sums exact.
    """
    rides = _drop_self_loops(_trips_to_edges(trips)).withColumn(
        "micros", duration_micros()
    )
    valid_rides = rides.filter(F.col("micros") > 0)
    edges = checkpoint(
        exact_median(valid_rides, ["src", "dst"], "micros", MICROS_PER_SECOND)
    )
    departures = edges.groupBy("src").agg(F.sum("n_values").alias("departures"))
    busiest = departures.orderBy(F.desc("departures"), "src").first()
    hub_id = busiest.src if busiest else None

    path_costs = shortest_paths(edges.withColumnRenamed("median", "weight"), hub_id)
    direct_edges = edges.filter(F.col("src") == hub_id).select(
        F.col("dst").alias("node"), "median"
    )
    return path_costs.join(direct_edges, "node", "left").select(
        F.col("node").alias("station_id"),
        F.lit(hub_id).cast("string").alias("hub_id"),
        (F.col("cost") / MICROS_PER_MINUTE).alias("travel_min"),
        (F.col("median") / MICROS_PER_MINUTE).alias("direct_min"),
    )


def station_communities(trips: DataFrame) -> DataFrame:
    """Return each station's community (service area) with total and intra-community trip counts."""
    routes = checkpoint(_count_routes(_drop_self_loops(_trips_to_edges(trips))))
    community_lookup = Lookup(find_communities(routes), ["node"])
    edges = routes.union(routes.select("dst", "src", "weight"))
    for endpoint, label_col in {
        "src": "community_id",
        "dst": "other_community",
    }.items():
        labelled = community_lookup.join(edges.withColumn("node", F.col(endpoint)))
        edges = labelled.withColumnRenamed("community", label_col).drop("node")
    internal_weight = F.when(
        F.col("community_id") == F.col("other_community"), F.col("weight")
    ).otherwise(0)
    return (
        edges.groupBy(F.col("src").alias("station_id"), "community_id")
        .agg(
            F.sum("weight").alias("trips"), F.sum(internal_weight).alias("inside_trips")
        )
        .select("station_id", "trips", "community_id", "inside_trips")
    )


def _trips_to_edges(trips: DataFrame) -> DataFrame:
    return trips.dropna(subset=ROUTE_KEY).withColumnsRenamed(
        dict(zip(ROUTE_KEY, ["src", "dst"]))
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst"))


def _count_routes(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
