"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one task. Here that
is done only for non-skewed groups, in a single shuffle. For a skewed group, a first pass builds a
histogram with narrow bins to locate the target positions, and a second pass processes only the
values in the bins that contain them. Both strategies give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import Lookup, join_lookup

VALUES_PER_GROUP = 250_000
# Sampling at least this many values per skewed group keeps the error in skew detection small.
_SAMPLES_PER_GROUP = 100


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    bin_width: float,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``keys``, ``n_values`` and a column per ``fractions`` entry.

    A quantile is the value at position ``fraction * (n_values - 1)`` of the sorted non-null values,
    interpolated linearly between neighbours. Values must be finite. ``bin_width`` only affects how
    the work is divided between the passes over a skewed group, never the result.

    Pass precomputed ``group_sizes`` to skip the sampling pass that detects skew. It must have a
    ``count`` for each value of some or all ``keys``, and is read twice.
    """
    values = df.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_value")
    )
    positions = {
        name: (F.col("n_values") - 1) * fraction for name, fraction in fractions.items()
    }
    binned = values.withColumn("_bin", F.floor(F.col("_value") / bin_width))

    if group_sizes is None:
        sample_fraction = min(1.0, _SAMPLES_PER_GROUP / VALUES_PER_GROUP)
        group_sizes = values.sample(sample_fraction, seed=0).groupBy(*keys).count()
        is_skewed = F.col("count") > sample_fraction * VALUES_PER_GROUP
        has_skew = not group_sizes.filter(is_skewed).isEmpty()
    else:
        is_skewed = F.col("count") > VALUES_PER_GROUP
        unskewed_total = F.zeroifnull(F.sum(F.when(~is_skewed, F.col("count"))))
        has_skew, n_unskewed_values = group_sizes.agg(
            F.bool_or(is_skewed), unskewed_total
        ).first()
        if has_skew and n_unskewed_values <= VALUES_PER_GROUP:
            # The non-skewed groups have too few values to justify a separate pass.
            return _compute_quantiles_by_binning(binned, keys, positions)
    if not has_skew:
        return _compute_quantiles_by_sorting(values, keys, positions)
    skewed_keys = group_sizes.filter(is_skewed).drop("count")
    skewed = Lookup(skewed_keys, skewed_keys.columns)
    return _compute_quantiles_by_sorting(
        skewed.join(values, "left_anti"), keys, positions
    ).union(
        _compute_quantiles_by_binning(skewed.join(binned, "left_semi"), keys, positions)
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bin_width: float,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``keys``, ``n_values`` and ``median``."""
    return exact_quantiles(df, keys, value, {"median": 0.5}, bin_width, group_sizes)


def _compute_quantiles_by_sorting(
    values: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.get("_values", position.cast("int"))

    sorted_values = F.sort_array(F.collect_list("_value")).alias("_values")
    groups = (
        values.repartition(*keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_values"), sorted_values)
    )
    quantiles = [
        _interpolate(pos, value_at).alias(name) for name, pos in positions.items()
    ]
    return groups.select(*keys, "n_values", *quantiles)


def _compute_quantiles_by_binning(
    values: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.max(F.when(_run_contains_position(position), F.col("_value")))

    cumulative_window = Window.partitionBy(*keys).orderBy("_bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = values.groupBy(*keys, "_bin").count()
    bins = bins.withColumns(
        {
            "n_values": F.sum("count").over(group_window),
            "_first_place": F.sum("count").over(cumulative_window) - F.col("count"),
        }
    )
    is_target_bin = reduce(
        or_,
        [
            _run_contains_position(F.floor(pos)) | _run_contains_position(F.ceil(pos))
            for pos in positions.values()
        ],
    )
    target_bins = bins.filter(is_target_bin).drop("count")

    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    offset_in_bin = F.sum("count").over(bin_window) - F.col("count")
    return (
        join_lookup(values, target_bins, [*keys, "_bin"])
        .groupBy(*keys, "_bin", "n_values", "_first_place", "_value")
        .count()
        .repartition(*keys)
        .withColumn("_first_place", F.col("_first_place") + offset_in_bin)
        .groupBy(*keys, "n_values")
        .agg(
            *[
                _interpolate(pos, value_at).alias(name)
                for name, pos in positions.items()
            ]
        )
    )


def _run_contains_position(position: Column) -> Column:
    """Check if the run of ``count`` values starting at ``_first_place`` contains ``position``."""
    return (F.col("_first_place") <= position) & (
        position < F.col("_first_place") + F.col("count")
    )


def _interpolate(position: Column, value_at: Callable[[Column], Column]) -> Column:
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))
