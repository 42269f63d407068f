"""Distributed prefix scan: table-wide running aggregates without moving all rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

FAN_OUT_BITS = 12


def with_prefix_aggregates(
    df: DataFrame,
    order_col: str,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima over rows with a smaller ``order_col`` (null if there are none).

    ``sums`` and ``maxima`` map output columns to source columns. ``order_col`` must be an integer
    column that is unique in each ``within`` group. The first pass scans blocks of
    ``2 ** FAN_OUT_BITS`` consecutive ``order_col`` values, and the second scans one aggregate per
    block. ``df`` is read twice, so materialise it first.
    """
    aggregates = {name: F.sum(source) for name, source in sums.items()}
    aggregates |= {name: F.max(source) for name, source in (maxima or {}).items()}
    keys = [*within, "_stretch"]
    blocked_df = df.withColumn("_stretch", F.shiftright(order_col, FAN_OUT_BITS))

    carry_cols, prefix_cols = [], {}
    for name, aggregate in aggregates.items():
        agg_func = F.sum if name in sums else F.max
        carry_cols.append(
            agg_func(aggregate)
            .over(_preceding_rows_window(within, "_stretch"))
            .alias(name)
        )
        local = aggregate.over(_preceding_rows_window(keys, order_col))
        carry = F.col("_carried")[name]
        combined = local + carry if name in sums else F.greatest(local, carry)
        prefix_cols[name] = F.coalesce(combined, local, carry)

    block_prefixes = blocked_df.groupBy(*keys).agg(
        F.struct(*carry_cols).alias("_carried")
    )
    return (
        blocked_df.join(block_prefixes, keys)
        .withColumns(prefix_cols)
        .drop("_stretch", "_carried")
    )


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
