"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the subset of a group's points whose covariance has the
smallest determinant. It is fitted with concentration steps (C-steps; Rousseeuw and Van Driessen,
1999): select the points closest to the current estimate and refit. As in the regularised MCD of
Boudt et al. (2020), a ridge term keeps the matrix invertible when a feature is constant.

A C-step avoids sorting the points. They are aggregated map-side into narrow distance bins, which
are then selected in ascending order, with a partial weight for the last bin.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common.workspace import Workspace
from ridelake.llm.quality import chi_square
from ridelake.operators.joins import choose_lookup_join

# A candidate has converged once a C-step reduces the log-determinant by less than this.
TOLERANCE = 0.01

_DISTANCE_BINS_PER_LOG_UNIT = 64
_MEDIAN_STEPS_PER_RESOLUTION = 8


class RobustModels:
    """Fit one MCD estimate per ``group`` of ``points``, whose ``features`` are arrays of doubles.

    ``resolutions`` gives the minimum standard deviation of each feature.
    ``support`` is the fraction of points used for an estimate; the rest may be arbitrary outliers.
    ``table`` holds each group's ``centre`` and its ``precision`` matrix in row-major order.
    """

    def __init__(
        self,
        points: DataFrame,
        resolutions: Sequence[float],
        support: float,
        work: Workspace,
    ) -> None:
        self._resolutions = resolutions
        self._support = support
        self._axes = range(len(resolutions))
        consistency = _consistency_factor(support, len(resolutions))

        candidates = work.store(self._starts(points))
        values_per_group = 2 * (len(resolutions) + 2) ** 2
        self._join = choose_lookup_join(
            candidates.select("group").distinct(), values_per_group
        )
        converged = [candidates.filter("is_settled")]
        while not (unconverged := candidates.filter("NOT is_settled")).isEmpty():
            candidates = work.store(self._concentrate(points, unconverged))
            converged.append(candidates.filter("is_settled"))

        best = F.min(F.struct("log_det", "start", "centre", "scatter")).alias("best")
        best_estimates = (
            reduce(DataFrame.unionByName, converged).groupBy("group").agg(best)
        )
        scatter = F.transform("best.scatter", lambda value: value * consistency)
        precision = self._inverted(scatter)["matrix"].alias("precision")
        self.table = work.store(
            best_estimates.select("group", "best.centre", precision)
        )

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``squared_distance`` to the group centre; null for unknown groups."""
        joined = self._join(points, self.table, ["group"], "left")
        return joined.select(
            *points.columns, self._squared_distance().alias("squared_distance")
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates per group: empirical, and ridge-only around the medians."""
        # Quantise to bound the number of distinct values that the median aggregate has to buffer.
        steps = [
            resolution / _MEDIAN_STEPS_PER_RESOLUTION
            for resolution in self._resolutions
        ]
        medians = [
            F.median(F.rint(_feature(i) / step)) * step for i, step in enumerate(steps)
        ]
        means = points.groupBy("group").agg(
            F.array(*medians).alias("medians"),
            *(F.avg(moment).alias(name) for name, moment in self._moments().items()),
        )
        centre, scatter = self._estimate()
        zero_scatter = F.array_repeat(F.lit(0.0), len(self._axes) ** 2)
        initial = F.array(
            F.struct(centre.alias("centre"), scatter.alias("scatter")),
            F.struct(F.col("medians").alias("centre"), zero_scatter.alias("scatter")),
        )
        return means.select(
            "group", F.posexplode(initial).alias("start", "estimate")
        ).select(
            *("group", "start", "estimate.*"),
            self._inverted(F.col("estimate.scatter"))["matrix"].alias("precision"),
            F.lit(float("inf")).alias("log_det"),
            F.lit(False).alias("is_settled"),
        )

    def _concentrate(self, points: DataFrame, candidates: DataFrame) -> DataFrame:
        key_cols = ["group", "start", "log_det"]
        moments = self._moments()
        distance_bin = F.floor(
            F.log1p(self._squared_distance()) * _DISTANCE_BINS_PER_LOG_UNIT
        )
        bins = (
            self._join(
                points, candidates.select(*key_cols, "centre", "precision"), ["group"]
            )
            .groupBy(*key_cols, distance_bin.alias("shell"))
            .agg(
                F.count("*").alias("n"),
                *(F.avg(m).alias(name) for name, m in moments.items()),
            )
        )

        candidate_window = Window.partitionBy(*key_cols)
        n_support = F.ceil(F.sum("n").over(candidate_window) * self._support)
        n_closer = F.sum("n").over(candidate_window.orderBy("shell")) - F.col("n")
        weight = F.greatest(F.lit(0), F.least("n", n_support - n_closer))
        means = (
            bins.withColumn("weight", weight)
            .groupBy(*key_cols)
            .agg(
                *(
                    F.expr(f"sum(weight * {name}) / sum(weight)").alias(name)
                    for name in moments
                )
            )
        )

        centre, scatter = self._estimate()
        estimates = means.select(
            *key_cols, centre.alias("centre"), scatter.alias("scatter")
        )
        return estimates.withColumn(
            "inverted", self._inverted(F.col("scatter"))
        ).select(
            *("group", "start", "centre", "scatter"),
            F.col("inverted.matrix").alias("precision"),
            "inverted.log_det",
            (F.col("inverted.log_det") > F.col("log_det") - TOLERANCE).alias(
                "is_settled"
            ),
        )

    def _moments(self) -> dict[str, Column]:
        pairs = combinations_with_replacement(self._axes, 2)
        first_moments = {f"m_{i}": _feature(i) for i in self._axes}
        return first_moments | {
            f"m_{i}_{j}": _feature(i) * _feature(j) for i, j in pairs
        }

    def _estimate(self) -> tuple[Column, Column]:
        """Compute the centre and covariance matrix from the means of :meth:`_moments`."""
        pairs = product(self._axes, repeat=2)
        scatter = [
            F.expr(f"m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}") for i, j in pairs
        ]
        return F.array(*(f"m_{i}" for i in self._axes)), F.array(*scatter)

    def _inverted(self, scatter: Column) -> Column:
        """Regularise a covariance matrix and return its inverse ``matrix`` and its ``log_det``.

        Uses in-place Gauss-Jordan elimination. The matrix is positive definite, so the diagonal
        entries can be used as pivots.
        """
        size = len(self._axes)
        ridge = [
            (i == j) * self._resolutions[i] ** 2
            for i, j in product(self._axes, repeat=2)
        ]

        def eliminate(state: Column, k: Column) -> Column:
            matrix = state["matrix"]
            pivot = matrix[k * (size + 1)]

            def update(value: Column, index: Column) -> Column:
                column = index % size
                row_start = index - column
                scaled = (
                    F.when(column == k, 1.0).otherwise(matrix[k * size + column])
                    / pivot
                )
                current = F.when(column == k, 0.0).otherwise(value)
                reduced = current - matrix[row_start + k] * scaled
                return F.when(row_start == k * size, scaled).otherwise(reduced)

            log_det = state["log_det"] + F.log(pivot)
            return F.struct(
                F.transform(matrix, update).alias("matrix"), log_det.alias("log_det")
            )

        matrix = F.zip_with(
            scatter, F.lit(ridge), lambda value, ridge_term: value + ridge_term
        )
        initial_state = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
        return F.aggregate(F.lit(list(self._axes)), initial_state, eliminate)

    def _squared_distance(self) -> Column:
        terms = (
            f"{1 if i == j else 2} * precision[{i * len(self._axes) + j}]"
            f" * (features[{i}] - centre[{i}]) * (features[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(self._axes, 2)
        )
        return F.abs(reduce(add, map(F.expr, terms)))


def _feature(index: int) -> Column:
    return F.col("features")[index]


def _consistency_factor(support: float, n_features: int) -> float:
    """Return the factor that corrects the underestimated covariance of a trimmed normal sample."""
    return support / chi_square.cdf(
        chi_square.quantile(support, n_features), n_features + 2
    )
