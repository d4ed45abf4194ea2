"""Shared feature engineering and model training helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, zeroifnull

from pitlake.operators.skew import skew_aware_join

_L2_PENALTY = 1e-4


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )


def fit_linear_model(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["gaussian", "binomial", "poisson"],
    weight: Column | float = 1.0,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a generalized linear model and return a function that adds a ``prediction`` column.

    With a few dozen features, iteratively reweighted least squares needs only a few passes over
    ``train_df``, which should be materialized. If it is empty, the prediction is 0.5 for the
    binomial family and 0 otherwise.
    """
    if train_df.isEmpty():
        default_prediction = lit(0.5 if family == "binomial" else 0.0)
        return lambda df: df.withColumn("prediction", default_prediction)
    feature_vector = build_feature_vector(features)
    assembled_df = train_df.select(feature_vector, label.cast("double"), lit(weight))
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_L2_PENALTY, tol=1e-3
    )
    model = estimator.setWeightCol("weight").fit(
        assembled_df.toDF("features", "label", "weight")
    )
    return lambda df: model.transform(df.withColumn("features", feature_vector)).drop(
        "features"
    )


def with_group_effect(
    df: DataFrame, key: str, residual: Column, output_column: str, shrinkage: int = 10
) -> DataFrame:
    """Add each key's mean residual, shrunk toward 0 by ``shrinkage`` pseudo-observations.

    This target-encodes a category of any cardinality as one feature. Rows outside the training set
    must have a null residual to avoid leakage. Unseen and null keys get 0.
    """
    effect = F.sum(residual) / (count(residual) + shrinkage)
    effects = df.groupBy(key).agg(effect.alias(output_column))
    return skew_aware_join(df, effects, [key], "left").fillna(0.0, output_column)
