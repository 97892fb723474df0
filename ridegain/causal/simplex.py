"""Simplex-constrained least squares: find non-negative row weights that sum to 1 and best approximate a target.

The weights minimise |target - weighted_sum|**2 + ridge * |weights|**2. The primal has one variable per row, so
the solver uses the dual, which has len(target) + 1 variables regardless of the row count.
A row's `terms` are its values with a 1 appended, and its weight is max(0, terms . dual) / ridge. Each
Newton step needs only the Gram matrix of the active set (the rows with positive weight).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.errors import ConvergenceError
from ridegain.functions.algebra import array_sum
from ridegain.session import register_module_by_value

register_module_by_value(__name__)

MAX_ITERATIONS = 200
STEP_SIZES = 0.6 ** np.arange(40)


def _compute_grams(terms: np.ndarray, duals: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of the rows with positive weight for each candidate dual vector."""
    return np.stack(
        [terms[is_active].T @ terms[is_active] for is_active in duals @ terms.T > 0]
    )


def _compute_grams_distributed(terms: DataFrame, duals: np.ndarray) -> np.ndarray:
    """Compute the Gram matrices in one pass over a DataFrame by aggregating per-partition sums."""
    shape = (*duals.shape, duals.shape[1])

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(shape)
        for batch in batches:
            sums += _compute_grams(np.stack(batch["terms"]), duals)
        yield pd.DataFrame({"cell": np.arange(sums.size), "value": sums.ravel()})

    gram_entries = (
        terms.mapInPandas(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return gram_entries.sort_by("cell")[1].to_numpy().reshape(shape)


def _solve_dual(
    gram_fn: Callable[[np.ndarray], np.ndarray], target: np.ndarray, ridge: float
) -> np.ndarray:
    """Maximise the piecewise quadratic dual with Newton's method, evaluating all step sizes in the same pass."""
    augmented_target = np.append(target, 1.0)
    base_hessian = np.diag(np.append(np.ones(len(target)), 0.0))

    def objective(dual: np.ndarray, hessian: np.ndarray) -> float:
        return 2 * dual @ augmented_target - dual @ hessian @ dual

    dual = np.append(np.zeros(len(target)), ridge)
    hessian = base_hessian + gram_fn(np.array([dual]))[0] / ridge
    for _ in range(MAX_ITERATIONS):
        candidates = dual + np.outer(
            STEP_SIZES, np.linalg.solve(hessian, augmented_target) - dual
        )
        hessians = base_hessian + gram_fn(candidates) / ridge
        # A full step that leaves the active set unchanged is optimal for its quadratic piece, and hence globally.
        if np.allclose(hessians[0], hessian, rtol=1e-12, atol=0):
            return candidates[0]
        best = max(
            zip(candidates, hessians, strict=True),
            key=lambda candidate: objective(*candidate),
        )
        if objective(*best) <= objective(dual, hessian):
            return dual
        dual, hessian = best
    raise ConvergenceError(f"the weights did not settle in {MAX_ITERATIONS} passes")


def solve_simplex_weights(
    df: DataFrame, values: Column, target: list[float], ridge: float
) -> Column:
    """Return each row's optimal weight as an expression over its `values` array. `df` must not be empty."""
    terms = F.array_append(values, 1.0)
    dual = _solve_dual(
        partial(_compute_grams_distributed, df.select(terms.alias("terms"))),
        np.array(target),
        ridge,
    )
    products = F.zip_with(
        terms, F.lit(dual.tolist()), lambda term, coefficient: term * coefficient
    )
    return F.greatest(array_sum(products) / ridge, F.lit(0.0))
