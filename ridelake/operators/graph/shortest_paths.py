"""Weighted single-source shortest paths (Bellman-Ford)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph.propagation import get_own_state, propagation
from ridelake.session import rebind_to_session
from ridelake.storage.scratch import checkpoint

_STEPS_PER_CHECKPOINT = 4


def shortest_paths(edges: DataFrame, source: object) -> DataFrame:
    """Return the minimum path ``cost`` from ``source`` to each reachable node, including itself.

    Weights must be non-negative. There is no hop limit: iteration stops when a step improves no
    cost.
    """
    cost = F.min(F.col("cost") + F.col("weight"))
    improved = F.coalesce(cost < get_own_state("cost"), F.lit(True))
    with propagation(edges) as graph:
        distances = graph.nodes.filter(F.col("node") == source).withColumn(
            "cost", F.lit(0.0)
        )
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                distances = graph.step(
                    distances, cost.alias("cost"), improved.alias("improved")
                )
            distances = checkpoint(distances)
            if distances.filter("improved").isEmpty():
                return rebind_to_session(edges.sparkSession, distances.drop("improved"))
