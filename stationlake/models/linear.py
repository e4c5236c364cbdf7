"""Small linear models, fitted by a single aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per named feature."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        label: Column,
        features: Mapping[str, Column],
        ridge: float = 1.0,
    ) -> "LinearModel":
        """Fit a ridge regression by aggregating the normal equations in Spark.

        Their size depends only on the number of features. Unlike MLlib's estimator, this accepts an
        empty training set and returns zero weights for it.
        """
        names = list(features)
        table = training_df.select(
            *(value.alias(name) for name, value in features.items()),
            label.alias("_label")
        )
        products = [F.sum(col(a) * col(b)) for a in names for b in table.columns]
        sums = [total or 0.0 for total in table.agg(*products).first()]
        equations = np.reshape(sums, (len(names), len(names) + 1))
        solution = np.linalg.solve(
            equations[:, :-1] + ridge * np.eye(len(names)), equations[:, -1]
        )
        return cls(dict(zip(names, solution.tolist(), strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a single-row Parquet table."""
        weights = (lit(weight).alias(name) for name, weight in self.weights.items())
        spark.range(1, numPartitions=1).select(*weights).write.mode(
            "overwrite"
        ).parquet(path)

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the weighted sum of the features."""
        return sum(features[name] * weight for name, weight in self.weights.items())
