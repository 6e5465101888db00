"""Estimate probabilities from binary features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

_L2_PENALTY = 1e-3


def fit_logistic_regression(
    training_df: DataFrame, label: str, features: Sequence[str]
) -> Column:
    """Fit a logistic regression and return the probability of `label` as a column expression.

    `label` and `features` are SQL predicates, and each feature is a positive signal for the label.
    The training data is read once and counted by feature vector and label, so the fit iterates over
    at most 2^(len(features) + 1) rows. Two synthetic examples, a positive with every feature set
    and a negative with none, keep the fit well-defined when there is little or no training data.
    """
    feature_exprs = [f"double(({condition}) IS TRUE)" for condition in features]
    label_expr = f"double(({label}) IS TRUE) AS label"
    observed = training_df.selectExpr(
        f"array({', '.join(feature_exprs)}) AS flags", label_expr
    )
    synthetic = training_df.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(double(id), {len(feature_exprs)}) AS flags",
        "double(id) AS label",
    )
    # Sort in a single partition so the fit is deterministic.
    pattern_counts = observed.union(synthetic).groupBy("flags", "label").count()
    pattern_counts = pattern_counts.coalesce(1).sortWithinPartitions("flags", "label")
    estimator = LogisticRegression(weightCol="count", regParam=_L2_PENALTY, tol=1e-4)
    model = estimator.fit(
        pattern_counts.withColumn("features", array_to_vector("flags"))
    )
    weights = model.coefficients.toArray().tolist()
    terms = (F.expr(expr) * weight for expr, weight in zip(feature_exprs, weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
