"""Message passing along edges, the step shared by PageRank and shortest paths."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import Lookup
from ridelake.session import ADAPTIVE_EXECUTION, rebind_to_session, clone_session
from ridelake.storage.scratch import Spool, spooling

EDGES_PER_TASK = 250_000
_MIN_PARTITIONS = 4


class MessagePassingGraph:
    """A graph whose edges are partitioned once by source ``node``, so steps only shuffle state.

    Every node gets a zero-weight self-loop through which it receives its own state. A step
    therefore reads the state only once, and the query plan grows linearly with chained steps.

    The edges of a hub (a node with too many outgoing edges for one task) are salted into slices,
    and the hub's state is replicated to each slice.
    """

    def __init__(self, edges: DataFrame, spool: Spool) -> None:
        endpoints = edges.unpivot([], ["src", "dst"], "end", "node")
        n_slices = F.ceil(F.count_if(F.col("end") == "src") / EDGES_PER_TASK).alias(
            "slices"
        )
        nodes = spool(endpoints.groupBy("node").agg(n_slices))
        hubs = nodes.filter(F.col("slices") > 1)
        self._hubs = None if hubs.isEmpty() else Lookup(hubs, ["node"])
        self._keys = ["node", "slice"] if self._hubs else ["node"]

        self.nodes = nodes.select("node")
        self_loops = nodes.select("node", "node", F.lit(0), F.lit(True))
        links = edges.select("src", "dst", "weight", F.lit(False)).union(self_loops)
        links = links.toDF("node", "dst", "weight", "is_own")
        if self._hubs:
            links = self._with_slice(links, F.pmod(F.xxhash64("dst"), F.col("slices")))
        self.links = links.repartition(*self._keys)

    def step(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Send each node's ``state`` along its edges and aggregate the messages by destination."""
        return self.send(state).groupBy(F.col("dst").alias("node")).agg(*aggregates)

    def send(self, state: DataFrame) -> DataFrame:
        """Join each edge with the ``state`` of its source node."""
        if self._hubs:
            state = self._with_slice(
                state, F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
        return self.links.join(state.hint("shuffle_hash"), self._keys)

    def _with_slice(self, df: DataFrame, number: Column) -> DataFrame:
        joined = self._hubs.join(df, "left").fillna(1, "slices")
        return joined.select(*df.columns, number.alias("slice"))


@contextmanager
def propagation(edges: DataFrame) -> Iterator[MessagePassingGraph]:
    """Yield a cached graph built from ``edges``. Checkpoint any result used after the block exits.

    Steps run in a separate session with tuned settings. Move results back to the caller's session
    with :func:`ridelake.session.rebind_to_session`.
    """
    spark = edges.sparkSession
    with spooling(spark) as spool:
        edges = spool(edges.select("src", "dst", "weight"))
        session = clone_session(spark, _get_static_plan_settings(edges.count()))
        graph = MessagePassingGraph(
            rebind_to_session(session, edges),
            lambda df: rebind_to_session(session, spool(df)),
        )
        graph.links.persist()
        try:
            yield graph
        finally:
            graph.links.unpersist()


def get_own_state(column: str) -> Column:
    """Return an aggregate for the receiving node's own ``column`` value (null if it had none)."""
    return F.sum(F.when(F.col("is_own"), F.col(column)))


def _get_static_plan_settings(n_edges: int) -> dict[str, str]:
    """Return settings that disable AQE and derive the shuffle partition count from the edge count.

    Every step has the same size. AQE would measure it again after each step and replan all the
    remaining ones.
    """
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_edges / EDGES_PER_TASK))
    return {
        ADAPTIVE_EXECUTION: "false",
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
