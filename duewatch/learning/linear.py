"""Regularised MLlib linear models over hashed features.

Feature hashing keeps the model size fixed regardless of categorical cardinality, and needs no
special handling for categories unseen during training.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

_NUM_HASH_FEATURES = 2**13
_CONVERGENCE_PARAMS = {"maxIter": 50, "tol": 1e-4}


@dataclass(frozen=True)
class FeatureSpec:
    """Features as named SQL expressions. Nulls get a missing indicator, so no rows are dropped."""

    numeric: Mapping[str, str]
    categorical: Mapping[str, str]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        feature_exprs = {
            f"_{name}": f"coalesce('=' || {sql}, 'missing')"
            for name, sql in self.categorical.items()
        }
        for name, sql in self.numeric.items():
            feature_exprs[f"_{name}"] = f"double({sql})"
            feature_exprs[f"_{name}_missing"] = f"if({sql} IS NULL, 1D, NULL)"
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=list(feature_exprs),
            outputCol="features",
        )
        prepared_df = df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
        )
        return hasher.transform(prepared_df).drop(*feature_exprs)


def predict_chance(
    rows: DataFrame, label: str, name: str, penalty: float = 0.003
) -> DataFrame:
    """Fit a logistic regression and add the probability that ``label`` is true as ``name``.

    ``rows`` must have a ``features`` column. The model trains on rows with a non-null label;
    if there are none, the probability defaults to 0.5.
    """
    train_df = rows.selectExpr("features", f"double({label}) AS label").filter(
        "label IS NOT NULL"
    )
    if train_df.isEmpty():
        return rows.selectExpr("*", f"0.5D AS {name}")
    output_cols = {"probabilityCol": name, "predictionCol": "", "rawPredictionCol": ""}
    model = LogisticRegression(
        regParam=penalty, **output_cols, **_CONVERGENCE_PARAMS
    ).fit(train_df)
    return model.transform(rows).withColumn(name, vector_to_array(name)[1])


def predict_mean(
    rows: DataFrame, target: str, name: str, weight: str = "1", penalty: float = 0.003
) -> DataFrame:
    """Fit a weighted least squares regression and add the predicted ``target`` as ``name``.

    ``rows`` must have a ``features`` column. The model trains on rows with a non-null target
    and a positive weight; if there are none, the prediction defaults to 0.
    """
    train_df = rows.selectExpr(
        "features", f"double({target}) AS label", f"double({weight}) AS weight"
    ).filter("label IS NOT NULL AND weight > 0")
    if train_df.isEmpty():
        return rows.selectExpr("*", f"0D AS {name}")
    regression = LinearRegression(
        regParam=penalty,
        solver="l-bfgs",
        weightCol="weight",
        predictionCol=name,
        **_CONVERGENCE_PARAMS,
    )
    return regression.fit(train_df).transform(rows)
