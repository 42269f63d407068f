"""Top-k rows, overall or per group. Each input partition is reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1 in a leading ``rank_column``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_column), "*")


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, ranked from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, comparing the ``precedence`` columns in order.

    Null sorts lowest and NaN highest. The result has the ``keys``, the ``precedence`` columns and
    any additional ``aggregates``, computed over all rows for the key.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence)).alias("_row"), *aggregates
    )
    return grouped.select("*", "_row.*").drop("_row")
