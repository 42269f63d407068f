"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Each community is
then collapsed into one node of a smaller graph, and the process repeats while modularity improves.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph.propagation import (
    MessagePassingGraph,
    get_own_state,
    propagation,
)
from ridelake.operators.joins import JoinFunction, choose_lookup_join
from ridelake.storage.scratch import Spool, checkpoint, spooling


def find_communities(edges: DataFrame, min_gain: float = 0.0001) -> DataFrame:
    """Return each node's ``community``, labelled by its smallest node. Edge direction is ignored.

    A level ends when no node has a better community, or two consecutive passes improve modularity
    by less than ``min_gain``. The algorithm stops at the first level that gains less than that.
    """
    symmetric_edges = edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )
    with spooling(edges.sparkSession) as spool:
        merged_edges = spool(_merge_parallel_edges(symmetric_edges))
        join = choose_lookup_join(merged_edges.select("src").distinct(), n_columns=3)
        membership = checkpoint(
            _run_louvain_levels(merged_edges, min_gain, join, spool)
        )
    labels = (
        membership.groupBy("community").agg(F.min("node")).toDF("node", "community")
    )
    return _map_nodes_to_communities(membership, ["community"], labels, join)


def _run_louvain_levels(
    edges: DataFrame, min_gain: float, join: JoinFunction, spool: Spool
) -> DataFrame:
    membership = edges.select("src", "src").toDF("node", "community").distinct()
    total_weight = edges.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return membership
    modularity = _compute_modularity(edges, total_weight)
    gain = float("inf")
    while gain >= min_gain:
        assignments = _run_local_moving(edges, total_weight, min_gain, join, spool)
        edges = spool(
            _merge_parallel_edges(
                _map_nodes_to_communities(edges, ["src", "dst"], assignments, join)
            )
        )
        gain = _compute_modularity(edges, total_weight) - modularity
        if gain <= 0:
            break
        membership = _map_nodes_to_communities(
            membership, ["community"], assignments, join
        )
        modularity = modularity + gain
    return membership


def _run_local_moving(
    edges: DataFrame,
    total_weight: float,
    min_gain: float,
    join: JoinFunction,
    spool: Spool,
) -> DataFrame:
    """Start from singleton communities and move nodes to their best community until convergence.

    Edge weights are normalised by the destination node's degree, and self-loops get weight 0.
    """
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    degrees = checkpoint(degrees)
    normalised_weight = F.when(
        F.col("src") != F.col("dst"), F.col("weight") / F.col("degree")
    ).otherwise(0)
    normalised_edges = join(edges, degrees.toDF("dst", "degree"), ["dst"]).withColumn(
        "weight", normalised_weight
    )

    with propagation(normalised_edges) as graph:
        state = degrees.withColumn("community", F.col("node"))
        best_state, best_modularity, stalled_passes = state, float("-inf"), 0
        for pass_number in count():
            # A checkpoint would retain the planner's size estimate, which blows up across passes.
            choices = spool(
                _choose_best_communities(graph, state, pass_number, total_weight, join)
            )
            modularity, has_better_move = choices.agg(
                F.sum("quality"), F.bool_or("is_restless")
            ).first()
            stalled_passes = (
                0 if modularity - best_modularity >= min_gain else stalled_passes + 1
            )
            if modularity > best_modularity:
                best_state, best_modularity = state, modularity
            if not has_better_move or stalled_passes == 2:
                return best_state
            state = choices.select("node", "degree", "community")


def _choose_best_communities(
    graph: MessagePassingGraph,
    state: DataFrame,
    pass_number: int,
    total_weight: float,
    join: JoinFunction,
) -> DataFrame:
    """Return each node's next ``community``; ``is_restless`` flags nodes that would gain by moving.

    ``quality`` sums to the modularity of ``state``, up to a constant for the self-loops.
    """
    volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
    candidates = (
        graph.send(join(state, volumes, ["community"]))
        .groupBy(
            F.col("dst").alias("node"), F.col("community").alias("choice"), "volume"
        )
        .agg(
            F.sum("weight").alias("share"), get_own_state("degree").alias("own_degree")
        )
    )
    is_current = F.col("own_degree").isNotNull()
    gain = (
        F.col("share") - (F.col("volume") - F.zeroifnull("own_degree")) / total_weight
    )
    candidate = F.struct(gain, is_current.alias("stays"), "choice")
    modularity_term = (
        F.col("own_degree")
        / total_weight
        * (F.col("share") - F.col("volume") / total_weight)
    )
    return candidates.groupBy("node").agg(
        F.max("own_degree").alias("degree"),
        F.max(F.when(is_current | _may_move(pass_number), candidate))["choice"].alias(
            "community"
        ),
        (~F.max(candidate)["stays"]).alias("is_restless"),
        F.sum(modularity_term).alias("quality"),
    )


def _may_move(pass_number: int) -> Column:
    """Restrict simultaneous moves so that two nodes cannot swap communities indefinitely.

    In the first pass, where oscillation is most likely, nodes only move to smaller labels. Each
    later pass skips a third of the nodes, selected by hash to keep reruns deterministic.
    """
    if pass_number == 0:
        return F.col("choice") < F.col("node")
    return F.pmod(F.xxhash64("node", F.lit(str(pass_number))), 3) != 0


def _map_nodes_to_communities(
    df: DataFrame, columns: list[str], state: DataFrame, join: JoinFunction
) -> DataFrame:
    """Replace the node ids in ``columns`` with their community labels."""
    for column in columns:
        labels = state.select("node", "community").toDF(column, "_label")
        df = (
            join(df, labels, [column])
            .withColumn(column, F.col("_label"))
            .drop("_label")
        )
    return df


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _compute_modularity(edges: DataFrame, total_weight: float) -> float:
    """Compute modularity, treating each node in ``edges`` as its own community."""
    internal_weight = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    )
    term = internal_weight / total_weight - (F.sum("weight") / total_weight) ** 2
    return edges.groupBy("src").agg(term.alias("term")).agg(F.sum("term")).first()[0]
