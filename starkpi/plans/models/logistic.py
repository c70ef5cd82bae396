"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, exp, lit

from starkpi.operators.materialize import scratch_tables, stage


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    reg_param: float = 1e-4,
) -> Column:
    """Fit `label` on `features` and return a column expression for the predicted probability.

    Training uses all rows and their exact feature values, which are computed once. Null features are imputed as 0.
    If the training data has fewer than two classes, the result is the Laplace-smoothed positive rate.
    """
    feature_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    with scratch_tables():
        staged_df = stage(
            train_df.select(
                array(*feature_cols).alias("features"),
                label.cast("double").alias("label"),
            )
        )
        label_counts = dict(staged_df.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
        vectorized_df = staged_df.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(vectorized_df)
    terms = [
        float(weight) * value for weight, value in zip(model.coefficients, feature_cols)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
