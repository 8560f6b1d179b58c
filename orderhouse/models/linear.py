"""Linear and logistic models, fitted with MLlib and stored as a single-row table of weights.

Storing a model as a table lets it be versioned and published with its lookup tables, queried with
SQL, and applied as a plain column expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from orderhouse.session import materialize, single_row_df

_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A model with one weight per feature column. A ``logistic`` model predicts a probability."""

    logistic: bool
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], logistic: bool
    ) -> LinearModel:
        """Fit a model to the ``label`` column. A constant label gives an intercept-only model."""
        train_df = materialize(train_df.select("label", *feature_cols))
        row_count, label_sum, label_varies = train_df.selectExpr(
            "count(*)", "coalesce(sum(label), 0)", "min(label) < max(label)"
        ).first()
        if not label_varies and logistic:
            return cls(
                logistic, math.log((label_sum + 1) / (row_count - label_sum + 1)), {}
            )
        if not label_varies:
            return cls(logistic, label_sum / max(row_count, 1), {})
        if logistic:
            estimator = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4)
        else:
            estimator = LinearRegression(regParam=_L2_PENALTY, solver="normal")
        feature_vector = array_to_vector(
            array(*feature_cols).cast("array<double>")
        ).alias("features")
        model = estimator.fit(train_df.select("label", feature_vector))
        return cls(
            logistic,
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients))),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        weights = table.first().asDict()
        return cls(weights.pop("logistic"), weights.pop("intercept"), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return single_row_df(
            spark, logistic=self.logistic, intercept=self.intercept, **self.weights
        )

    def prediction(self) -> Column:
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        score = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-score)) if self.logistic else score
