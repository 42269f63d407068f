"""Tests that compare graph results with single-machine reference implementations."""

import heapq
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators.graph import communities, propagation
from ridelake.operators.graph.communities import find_communities
from ridelake.operators.graph.components import connected_components
from ridelake.operators.graph.pagerank import page_rank
from ridelake.operators.graph.shortest_paths import shortest_paths
from ridelake.stations import queries as stations
from tests.support.compare import assert_same_rows, read_input_rows, collect_rows

EDGE_SCHEMA = "src long, dst long, weight long"


def read_routes(data_dir: str) -> list[tuple[str, str, dict]]:
    trips = read_input_rows(data_dir, "trips")
    routes = [(row["start_station_id"], row["end_station_id"], row) for row in trips]
    return [route for route in routes if None not in route]


def solve_page_rank(edges: list[tuple]) -> dict:
    """Compute PageRank as the stationary distribution of the full transition matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for src, dst in edges:
        adjacency[node_index[src], node_index[dst]] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15) / n
            ),
        )
    )


def dijkstra(edge_weights: dict, source: object) -> dict:
    distances, queue = {}, [(0.0, source)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost
            for neighbor, weight in edge_weights.get(node, {}).items():
                heapq.heappush(queue, (cost + weight, neighbor))
    return distances


def test_flow_rank_matches_reference_page_rank(spark, any_data_dir):
    edges = [route[:2] for route in read_routes(any_data_dir)]
    departures = Counter(src for src, _ in edges)
    arrivals = Counter(dst for _, dst in edges)
    expected = [
        {
            "station_id": id_,
            "departures": departures[id_],
            "arrivals": arrivals[id_],
            "score": score,
        }
        for id_, score in solve_page_rank(edges).items()
    ]
    assert_same_rows(
        stations.station_flow_rank(spark, any_data_dir), expected, tolerance=2e-8
    )


@pytest.mark.parametrize(
    "steps",
    [
        [(0, 0)],
        [(0, 1), (1, 0)],
        [(0, 1), (0, 2)],
        [(n, (n + 1) % 14) for n in range(14)] + [(20, 0)],
    ],
    ids=["one loop", "pair", "dead ends", "slowly mixing ring"],
)
def test_page_rank_of_degenerate_graphs(spark, steps):
    edges_df = spark.createDataFrame([(*edge, 1) for edge in steps], EDGE_SCHEMA)
    assert dict(page_rank(edges_df).collect()) == pytest.approx(
        solve_page_rank(steps), rel=2e-8
    )


def test_travel_times_match_dijkstra(spark, any_data_dir):
    route_minutes = defaultdict(lambda: defaultdict(list))
    for src, dst, row in read_routes(any_data_dir):
        start, end = row["started_at"], row["ended_at"]
        if src != dst and start and end and end > start:
            route_minutes[src][dst].append((end - start) / timedelta(minutes=1))
    edge_weights = {
        src: {dst: statistics.median(durations) for dst, durations in targets.items()}
        for src, targets in route_minutes.items()
    }
    hubs = sorted(
        route_minutes,
        key=lambda src: (-sum(map(len, route_minutes[src].values())), src),
    )[:1]
    expected = [
        {
            "station_id": id_,
            "hub_id": hub,
            "travel_min": cost,
            "direct_min": edge_weights[hub].get(id_),
        }
        for hub in hubs
        for id_, cost in dijkstra(edge_weights, hub).items()
    ]
    assert_same_rows(stations.travel_times_from_hub(spark, any_data_dir), expected)


def test_shortest_paths_prefers_cheaper_multi_hop_path_to_direct_edge(spark):
    edges = [(n, n + 1, 1) for n in range(13)] + [(0, 13, 99), (50, 0, 1), (13, 0, 0)]
    distances_df = shortest_paths(spark.createDataFrame(edges, EDGE_SCHEMA), 0)
    assert dict(distances_df.collect()) == {n: float(n) for n in range(14)}


def test_hub_edges_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(propagation, "EDGES_PER_TASK", 10)
    edges_df = spark.createDataFrame(
        [(0, n, n) for n in range(1, 61)] + [(1, 60, 1)], EDGE_SCHEMA
    )
    with propagation.propagation(edges_df) as graph:
        node_partitions = graph.links.select("node", F.spark_partition_id()).collect()
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert (
        len({partition_id for node, partition_id in node_partitions if node == 0}) > 2
    )
    assert dict(shortest_paths(edges_df, 0).collect()) == {n: n for n in range(60)} | {
        60: 2
    }


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:599], [nodes[599]] * 2]
    edges = [(a, b, 1) for chain in chains for a, b in zip(chain, chain[1:])]
    actual = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert sorted(actual) == sorted(
        {(node, min(chain)) for chain in chains for node in chain}
    )


def test_community_labels_trip_counts_and_modularity(spark, any_data_dir, sample_dir):
    rows = collect_rows(stations.station_communities(spark, any_data_dir))
    community_by_station = {row["station_id"]: row["community_id"] for row in rows}
    trip_counts = Counter()
    internal_counts = Counter()
    for src, dst, _ in read_routes(any_data_dir):
        if src != dst:
            trip_counts.update([src, dst])
            internal_counts.update(
                [src, dst]
                if community_by_station[src] == community_by_station[dst]
                else []
            )
    assert sorted(
        (row["station_id"], row["trips"], row["inside_trips"]) for row in rows
    ) == sorted(
        (station, trip_counts[station], internal_counts[station])
        for station in trip_counts
    )

    modularity = 0.0
    for community_id in set(community_by_station.values()):
        members = [
            station
            for station in community_by_station
            if community_by_station[station] == community_id
        ]
        assert community_id == min(members)
        modularity += (
            sum(internal_counts[station] for station in members) / trip_counts.total()
        )
        modularity -= (
            sum(trip_counts[station] for station in members) / trip_counts.total()
        ) ** 2
    assert modularity >= (0.45 if any_data_dir == sample_dir else 0)


def test_cliques_joined_by_low_weight_edges_form_separate_communities(spark):
    clique_edges = [(a, b, 10) for a in range(15) for b in range(a) if a // 5 == b // 5]
    edges_df = spark.createDataFrame(
        [*clique_edges, (4, 5, 1), (9, 10, 1), (20, 21, 3)], EDGE_SCHEMA
    )
    assert dict(find_communities(edges_df).collect()) == {
        n: n - n % 5 for n in [*range(15), 20, 21]
    }


def test_community_detection_iterates_while_modularity_improves(spark):
    rng = random.Random(2)
    pairs = [(a, b) for a in range(160) for b in range(a)]
    edges = [
        (a, b, 1) for a, b in pairs if rng.random() < (0.5 if a % 2 == b % 2 else 0.02)
    ]
    with mock.patch.object(
        communities, "_may_move", wraps=communities._may_move
    ) as may_move_spy:
        actual = dict(
            find_communities(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
        )
    assert actual == {node: node % 2 for node in range(160)}
    assert max(call.args[0] for call in may_move_spy.call_args_list) > 4
