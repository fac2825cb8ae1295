"""Shared feature preparation and model fitting helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(
        term * float(weight) for term, weight in zip(terms, weights, strict=True)
    )


def standardise_features(df: DataFrame, exprs: Sequence[str]) -> list[Column]:
    """Scale each SQL expression to zero mean and unit variance over ``df``, or 0 if constant."""
    moments = df.selectExpr(
        *[f"array(avg({expr}), stddev_pop({expr}))" for expr in exprs]
    ).first()
    return [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(exprs, moments)
    ]


def fit_logistic_regression(train_df: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a logistic regression weighted by ``weight`` and return the probability of ``label`` 1.

    A fixed prior shrinks the coefficients toward zero, with less effect as the training set grows.
    Falls back to the smoothed base rate unless both classes are present.

    The result is a column expression over ``features``. MLlib's own scoring would serialize the
    training summary and its session into tasks, which fails once that session has observed a metric.
    """
    total_weight, positive_weight = train_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if not 0 < positive_weight < total_weight:
        return F.lit((positive_weight + 1) / (total_weight + 2))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, standardization=False, tol=1e-5
    )
    model = estimator.fit(
        train_df.select(assemble_features(features), "label", "weight")
    )
    return 1 / (
        1
        + F.exp(-model.intercept - weighted_sum(features, model.coefficients.toArray()))
    )
