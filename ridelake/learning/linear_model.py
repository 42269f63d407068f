"""Generalized linear models trained with a single pass over any number of trips.

Trips with identical attributes have identical features, so training on one row per group, with the
mean label and the row count as weight, gives the same fit. The attributes have low cardinality,
which bounds the number of groups, and the solver iterates only over the aggregated rows.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.storage.scratch import checkpoint

# Just enough regularization to keep the fit stable with constant or collinear features.
_REGULARIZATION = 1e-5
_MAX_ITERATIONS = 100

logger = logging.getLogger(__name__)


class LinearModel:
    """A GLM that predicts ``label`` from ``features``, which must depend only on ``keys``.

    Training rows are grouped by the ``keys`` columns. Boolean features are cast to 0 or 1, and
    null features are filled with 0.
    """

    def __init__(
        self,
        train_df: DataFrame,
        keys: Sequence[str],
        features: Sequence[Column],
        label: Column,
    ) -> None:
        self._features = [
            F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
        ]
        aggregated = train_df.groupBy(*keys).agg(
            F.array(*self._features).alias("features"),
            F.avg(label.cast("double")).alias("label"),
            F.count("*").alias("weight"),
        )
        self._cells = checkpoint(aggregated.drop(*keys))

    def mean_label(self) -> float | None:
        """Return the mean label of the training data, or ``None`` if it is empty."""
        weighted_sum = F.sum(F.col("label") * F.col("weight"))
        return self._cells.agg(weighted_sum / F.sum("weight")).first()[0]

    def fit(self, family: str) -> Column:
        """Fit the model and return its linear predictor as an expression for inline scoring."""
        regression = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_REGULARIZATION, tol=1e-3
        ).setMaxIter(_MAX_ITERATIONS)
        model = regression.fit(
            self._cells.withColumn("features", array_to_vector("features"))
        )
        if model.summary.numIterations >= _MAX_ITERATIONS:
            logger.warning(
                "the model has not converged after %d iterations", _MAX_ITERATIONS
            )
        terms = [
            float(coef) * feature
            for coef, feature in zip(model.coefficients, self._features)
        ]
        return sum(terms, F.lit(model.intercept))
