"""Generate candidate pairs from shared signatures without enumerating all pairs.

A signature's *pivot* is the text with the lowest ``oddness`` among those that contain it. A pivot's
neighbourhood is every text with a signature assigned to that pivot, so similar texts always share
a neighbourhood.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common.ragged import Ragged, python_values
from ridelake.llm.common.tasks import Columns, map_groups
from ridelake.llm.common.workspace import Workspace
from ridelake.llm.similarity.parity import JaccardThreshold, fold_to_width
from ridelake.operators.joins import salted_join

# Sketch bytes per side of a tile. Small sketches count as a minimum size, which also bounds row count.
TILE_BYTES = 512 * 1024
_MIN_SKETCH_BYTES = 512


def assign_pivots(probes: DataFrame) -> DataFrame:
    """Return each ``text_id`` with every ``pivot`` assigned to it and that pivot's ``oddness``."""
    pivots = (
        probes.groupBy("signature")
        .agg(
            F.min(F.struct("oddness", F.col("text_id").alias("pivot"))).alias("best"),
            F.count("*").alias("n_holders"),
        )
        .filter("n_holders > 1")
        .select("signature", "best.*")
    )
    return (
        salted_join(probes.drop("oddness"), pivots, ["signature"])
        .drop("signature")
        .distinct()
    )


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each text with its best pivot other than itself, usually a near-duplicate's original."""
    best_pivot = F.min(F.struct("oddness", "pivot"))["pivot"].alias("dst")
    return (
        members.filter("text_id != pivot")
        .groupBy(F.col("text_id").alias("src"))
        .agg(best_pivot)
    )


def find_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    threshold: JaccardThreshold,
    nearest_only: bool,
    work: Workspace,
) -> DataFrame:
    """Return pairs of neighbours in different components whose sketches are within the threshold.

    ``texts`` holds ``text_id``, ``component``, ``n_shingles`` and the folded ``sketch``. Pairs
    within a neighbourhood's largest component are skipped. The remaining members (``is_outsider``)
    are compared with all members, in tiles of bounded size. With ``nearest_only``, each tile
    returns at most one match per outsider.
    """
    weight = F.greatest(F.length("sketch"), F.lit(_MIN_SKETCH_BYTES)).alias("weight")
    labels = texts.select("text_id", "component", weight)
    labelled = work.store(members.select("pivot", "text_id").join(labels, "text_id"))
    grids = (
        labelled.groupBy("pivot", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / TILE_BYTES).alias("n_rows"),
            F.ceil(F.sum("weight") / TILE_BYTES).alias("n_columns"),
        )
        .filter("n_rows > 0")
    )
    is_outsider = (F.col("component") != F.col("largest")).alias("is_outsider")
    tiled = (
        salted_join(labelled, grids, ["pivot"])
        .join(texts.drop("component"), "text_id")
        .select(
            *texts.columns, "pivot", is_outsider, F.inline(_assign_tiles(is_outsider))
        )
    )
    compare = partial(_compare_tile, threshold=threshold, nearest_only=nearest_only)
    return map_groups(
        tiled, ["pivot", "row", "column"], compare, "src long, dst long"
    ).distinct()


def _assign_tiles(is_outsider: Column) -> Column:
    """Replicate members as targets down their grid column, and outsiders as queries across their row."""

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("text_id"), F.col(count_col))

    def all_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    def make_tile(row: Column, column: Column, is_query: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_query).alias("asks")
        )

    target_tiles = F.transform(
        all_buckets("n_rows"),
        lambda row: make_tile(row, hash_bucket("n_columns"), False),
    )
    query_tiles = F.transform(
        all_buckets("n_columns"),
        lambda column: make_tile(hash_bucket("n_rows"), column, True),
    )
    return F.when(is_outsider, F.concat(target_tiles, query_tiles)).otherwise(
        target_tiles
    )


def _compare_tile(
    tile: pa.Table, threshold: JaccardThreshold, nearest_only: bool
) -> Columns:
    columns = "text_id", "component", "n_shingles", "is_outsider", "asks"
    ids, components, sizes, is_outsider, is_query = (
        tile[name].to_numpy() for name in columns
    )
    sketches = _SketchesByWidth(
        Ragged.of_bytes(python_values(tile["sketch"]), np.uint64)
    )

    pairs = [np.empty((0, 2), np.int64)]
    for query in np.flatnonzero(is_query):
        max_distances = threshold.max_difference(sizes[query], sizes)
        is_candidate = (
            ~is_query
            & (components != components[query])
            & (abs(sizes - sizes[query]) <= max_distances)
        )
        if not nearest_only:
            is_candidate &= ~is_outsider | (ids > ids[query])
        if not len(targets := np.flatnonzero(is_candidate)):
            continue
        margins = max_distances[targets] - sketches.distances(query, targets)
        matches = np.flatnonzero(margins >= 0)
        if nearest_only and len(matches):
            matches = [margins.argmax()]
        pairs.append(
            np.column_stack([np.full(len(matches), ids[query]), ids[targets[matches]]])
        )
    pairs = np.concatenate(pairs)
    return {"src": pairs.max(axis=1), "dst": pairs.min(axis=1)}


class _SketchesByWidth:
    """A cache of a tile's sketches, folded on demand to each comparison width."""

    def __init__(self, sketches: Ragged) -> None:
        self._sketches = sketches
        self._widths = sketches.lengths
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def distances(self, query: int, targets: np.ndarray) -> np.ndarray:
        width = min(self._widths[query], self._widths[targets].min())
        if width not in self._folded:
            folded = [
                fold_to_width(row[None], width)
                for row in self._sketches
                if len(row) >= width
            ]
            self._folded[width] = np.cumsum(self._widths >= width) - 1, np.concatenate(
                folded
            )
        row_indices, matrix = self._folded[width]
        diff_bits = matrix[row_indices[targets]] ^ matrix[row_indices[query]]
        return np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
