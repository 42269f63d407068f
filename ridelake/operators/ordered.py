"""A scalable ``lag`` for groups that are too large to sort in one task.

A window sorts each group in a single task. Here, each group is split into ordered blocks, and each
block is prefixed with the last row of the previous one, so a window only spans one block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_id: Column
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` columns of the preceding row in the group.

    It is null for a group's first row. ``block_id`` must be non-decreasing in ``order_by`` order.
    """
    block_rows = df.withColumns(
        {"_block": block_id, "_place": F.struct(*order_by), "_own": F.lit(True)}
    )
    boundary_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(F.max("_place").alias("_place"))
        .withColumn(
            "_place", F.lag("_place").over(Window.partitionBy(*keys).orderBy("_block"))
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_place")
    return (
        block_rows.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("previous", F.lag("_place").over(block_window))
        .filter("_own")
        .drop("_block", "_place", "_own")
    )
