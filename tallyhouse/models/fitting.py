"""Models that are fitted with Spark ML and applied as plain SQL expressions.

A fitted model has only a few parameters. Inlining them in an expression lets Spark score rows in generated code
without a vector column. Features are SQL expressions too. Each function scans its training data several
times, so that data should be materialized first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str, shrinkage: float
) -> str:
    """Fit a ridge logistic regression and return a SQL expression for the probability that `label` is true.

    Null features are imputed with their mean, and constant features are dropped. If no feature varies
    or either class is missing, the smoothed base rate is returned instead.
    """
    mean_exprs = (
        f"IF(min({feature}) < max({feature}), avg({feature}), NULL)"
        for feature in features
    )
    total, positives, *means = train_df.selectExpr(
        "count(*)", f"count_if({label})", *mean_exprs
    ).first()
    feature_means = {
        feature: mean
        for feature, mean in zip(features, means, strict=True)
        if mean is not None
    }
    if not feature_means or positives in (0, total):
        return _rounded_literal((positives + 1) / (total + 2))
    features = [
        f"coalesce({feature}, {_rounded_literal(mean)})"
        for feature, mean in feature_means.items()
    ]
    estimator = LogisticRegression(regParam=shrinkage, tol=1e-3)
    model = estimator.fit(
        _assemble_features(train_df, features, label=f"double({label})")
    )
    return f"1 / (1 + exp(-({_rounded_literal(model.intercept)} + {_weighted_sum(model.coefficients, features)})))"


def fit_blend(
    train_df: DataFrame, estimates: Sequence[str], label: str, weight: str
) -> str:
    """Return a SQL expression for the weighted sum of `estimates` that best fits `label`, or their mean if it is constant."""
    min_label, max_label = train_df.selectExpr(f"min({label})", f"max({label})").first()
    if min_label == max_label:
        return _weighted_sum([1 / len(estimates)] * len(estimates), estimates)
    estimator = LinearRegression(
        solver="normal", fitIntercept=False, weightCol="weight", regParam=1e-3
    )
    model = estimator.fit(
        _assemble_features(
            train_df, estimates, label=f"double({label})", weight=f"double({weight})"
        )
    )
    return _weighted_sum(model.coefficients, estimates)


def fit_k_means(
    train_df: DataFrame, features: Sequence[str], num_clusters: int, seed: int = 1
) -> str:
    """Fit k-means and return a SQL expression for the index of the nearest centroid.

    Features are scaled to unit variance, and constant features are dropped. Centroids are indexed in ascending
    order of the first feature to keep cluster IDs comparable across runs.
    """
    stddevs = train_df.selectExpr(
        *(f"IF(min({name}) < max({name}), stddev_pop({name}), 0)" for name in features)
    ).first()
    scaled = [
        f"{name} / {_rounded_literal(stddev)}"
        for name, stddev in zip(features, stddevs, strict=True)
        if stddev
    ]
    if not scaled:
        return "0L"
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.03).fit(
        _assemble_features(train_df, scaled)
    )
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - {_rounded_literal(value)}, 2)"
            for feature, value in zip(scaled, centroid, strict=True)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    )
    return f"array_position(array({distances}), array_min(array({distances}))) - 1"


def _assemble_features(
    df: DataFrame, features: Sequence[str], **columns: str
) -> DataFrame:
    values = F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    return df.select(array_to_vector(values).alias("features"), *named(**columns))


def _weighted_sum(weights: Sequence[float], terms: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(
            f"{_rounded_literal(weight)} * ({term})"
            for weight, term in zip(weights, terms, strict=True)
        )
        + ")"
    )


def _rounded_literal(value: float) -> str:
    """Format `value` as a SQL double literal with eight significant digits.

    Further digits depend on task completion order and would make results differ between runs.
    """
    return f"({value:.7e}D)"
