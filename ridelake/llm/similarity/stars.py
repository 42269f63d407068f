"""Connected components with a per-partition union-find pass to reduce the distributed work."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.common.tasks import Columns, map_partitions
from ridelake.operators.graph.components import connected_components

LINKS_PER_TASK = 1_000_000


def components_of(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component. ``edges`` must be materialised."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, 1 + edges.count() // LINKS_PER_TASK)
    star_edges = map_partitions(
        edges.repartition(n_partitions), _link_to_roots, "src long, dst long"
    )
    return connected_components(star_edges)


def _link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if not (edge_arrays := [np.column_stack(batch.columns) for batch in batches]):
        return
    nodes, node_indices = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = node_indices.reshape(-1, 2)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    yield {"src": nodes, "dst": nodes[roots]}
