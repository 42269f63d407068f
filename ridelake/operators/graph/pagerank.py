"""Weighted PageRank with a proven error bound.

The scores are proportional to the solution of ``x = 1 + damping * P'x``, where ``P`` holds the edge
weights normalised per source node (Del Corso, Gulli and Romani, 2005). In this formulation,
dangling nodes need no special handling, and the largest change in a step bounds the relative error
of every score.

Plain iteration needs over a hundred steps. Periodically combining the iterates to minimise the
residual (reduced rank extrapolation; Sidi, 2008) cuts the number of steps by two thirds.
"""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph.propagation import get_own_state, propagation
from ridelake.operators.joins import join_lookup
from ridelake.session import rebind_to_session
from ridelake.storage.scratch import checkpoint

_STEPS_PER_EXTRAPOLATION = 10
_ITERATE_COLUMNS = [f"x{step}" for step in range(_STEPS_PER_EXTRAPOLATION + 1)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each node's PageRank ``score``, with a relative error of at most about ``tolerance``.

    Weights must be positive. Scores are positive and sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_weight = damping * F.col("weight") / F.col("leaving")
    transitions = join_lookup(edges, out_weights, ["src"]).withColumn(
        "weight", transition_weight
    )

    previous_iterates = [get_own_state(name).alias(name) for name in _ITERATE_COLUMNS]
    with propagation(transitions) as graph:
        state, error = graph.nodes.withColumn("x0", F.lit(1.0)), float("inf")
        while error > tolerance:
            for step in range(1, _STEPS_PER_EXTRAPOLATION + 1):
                incoming_score = F.sum(
                    F.col("weight") * F.col(_ITERATE_COLUMNS[step - 1])
                )
                state = graph.step(
                    state,
                    *previous_iterates[:step],
                    (1 + incoming_score).alias(_ITERATE_COLUMNS[step]),
                )
            state, error = _extrapolate(checkpoint(state))
    state = rebind_to_session(edges.sparkSession, state)
    return state.select(
        "node", (F.col("x0") / state.agg(F.sum("x0")).scalar()).alias("score")
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the best starting vector for the next steps, ``x0``, and its relative error bound."""
    deltas = [
        F.col(current) - F.col(previous)
        for previous, current in zip(_ITERATE_COLUMNS, _ITERATE_COLUMNS[1:])
    ]
    # Include the last iterate so that convergence is never slower than without extrapolation.
    candidates = [
        np.eye(_STEPS_PER_EXTRAPOLATION)[-1],
        _solve_extrapolation_weights(iterates, deltas),
    ]
    residuals = [F.abs(_weighted_sum(weights, deltas)) for weights in candidates]
    residual_norms = iterates.agg(
        *[F.array(F.sum(r), F.max(r)) for r in residuals]
    ).first()
    weights, (_, error) = min(
        zip(candidates, residual_norms), key=lambda pair: pair[1][0] or 0.0
    )
    extrapolated = _weighted_sum(
        weights, [F.col(name) for name in _ITERATE_COLUMNS[1:]]
    )
    return iterates.select("node", extrapolated.alias("x0")), error or 0.0


def _solve_extrapolation_weights(
    iterates: DataFrame, deltas: list[Column]
) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the norm of the weighted sum of ``deltas``."""
    pairs = list(combinations_with_replacement(range(_STEPS_PER_EXTRAPOLATION), 2))
    dot_products = iterates.agg(
        *[F.sum(deltas[i] * deltas[j]) for i, j in pairs]
    ).first()
    gram = np.zeros((_STEPS_PER_EXTRAPOLATION, _STEPS_PER_EXTRAPOLATION))
    for (i, j), dot_product in zip(pairs, dot_products):
        gram[i, j] = gram[j, i] = dot_product or 0.0
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(_STEPS_PER_EXTRAPOLATION)[-1]
    regularised_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(
        _STEPS_PER_EXTRAPOLATION
    )
    weights = np.linalg.solve(regularised_gram, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, columns: list[Column]) -> Column:
    return reduce(
        add, [float(weight) * column for weight, column in zip(weights, columns)]
    )
