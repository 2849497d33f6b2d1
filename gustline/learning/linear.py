"""Linear models as column expressions, and single-pass ridge regression."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.model import EPSILON


def linear_score(
    intercept: float, coefficients: Iterable[float], features: Sequence[Column]
) -> Column:
    """Return the intercept plus the weighted features. Supports codegen and builds no vector."""
    terms = (
        feature * float(coef)
        for feature, coef in zip(features, coefficients, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))


def fit_ridge_predictor(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a weighted ridge regression for ``target`` and return its prediction expression.

    None of the columns may be null. ``penalty`` is relative to each feature's variance. If ``df``
    is empty, the prediction is 0. MLlib would scan the data a second time for a training summary.
    """
    gram = _compute_gram_matrix(df, [F.lit(1.0), *features, target], weight)
    if not gram[0, 0]:
        return F.lit(0.0)
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    ridge = np.diag(penalty * feature_cov.diagonal() + EPSILON)
    coefficients, *_ = np.linalg.lstsq(feature_cov + ridge, target_cov, rcond=None)
    return linear_score(means[-1] - means[:-1] @ coefficients, coefficients, features)


def _compute_gram_matrix(
    df: DataFrame, terms: Sequence[Column], weight: Column
) -> np.ndarray:
    """Compute the weighted Gram matrix of ``terms``. Each task emits one small partial matrix."""
    size = len(terms)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            weights, *values = (column.to_numpy() for column in batch.columns)
            gram += np.inner(weights * values, values)
        yield pa.record_batch({"cell": np.arange(gram.size), "sum": gram.ravel()})

    aliased_terms = (term.alias(f"term_{i}") for i, term in enumerate([weight, *terms]))
    partial_sums = df.select(*aliased_terms).mapInArrow(
        aggregate_partition, "cell long, sum double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("sum").collect())
    return np.reshape(
        [total for _, total in cells] or np.zeros(size * size), (size, size)
    )
