"""Column expression helpers for text operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every array element whose lambda references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
