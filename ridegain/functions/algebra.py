"""Linear algebra helpers that reduce any number of rows to a few summary statistics per model."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum an array in element order. The result is null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the dot product of a row's features and the coefficients."""
    return sum(
        F.col(name) * float(coefficient)
        for name, coefficient in zip(features, coefficients, strict=True)
    )


def weighted_sums(features: Sequence[str], weight: Column) -> Column:
    """Build an aggregate that returns an array with the weighted sum of each feature."""
    return F.array(*(F.sum(weight * F.col(name)) for name in features))


def weighted_products(features: Sequence[str], weight: Column) -> Column:
    """Build an aggregate for the upper triangle of the features' weighted Gram matrix, in row-major order."""
    rows = [
        weighted_sums(features[i:], weight * F.col(name))
        for i, name in enumerate(features)
    ]
    return F.concat(*rows)


def symmetric_matrix(triangle: Sequence[float], size: int) -> np.ndarray:
    """Reconstruct a symmetric matrix from the upper triangle returned by `weighted_products`."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T
