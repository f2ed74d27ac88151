"""Weighted least squares in a single aggregation, for models that MLlib does not support.

Spark aggregates the normal equations for any number of models at once. Their size depends only on
the number of features, so they are solved on the driver with NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


def normal_equation_sums(
    features: Sequence[str], target_col: str, weight_col: str
) -> Column:
    """Return an aggregate of the weighted sums of all pairwise products of the features and target."""
    terms = [*features, target_col]
    index_pairs = zip(*np.triu_indices(len(terms)))
    sums = [f"sum({weight_col} * {terms[i]} * {terms[j]})" for i, j in index_pairs]
    return expr(f"array({', '.join(sums)})")


def solve_ridge(sums: Sequence[float | None], penalties: Sequence[float]) -> np.ndarray:
    """Solve for the coefficients from ``normal_equation_sums``, with one ridge penalty each.

    Returns zeros if no rows were aggregated.
    """
    size = len(penalties) + 1
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = [value or 0.0 for value in sums]
    products += np.triu(products, 1).T
    gram = products[:-1, :-1] + np.diag(penalties)
    moments = products[:-1, -1]
    return np.linalg.lstsq(gram, moments, rcond=None)[0]


def linear_predictor(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the dot product of the features and coefficients as a column expression."""
    return expr(
        " + ".join(f"{value}D * {name}" for name, value in zip(features, coefficients))
    )
