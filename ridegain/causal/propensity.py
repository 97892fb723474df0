"""Estimate each rider's probability of being managed using ridge logistic regression on pre-launch behaviour.

Newton's method converges to the unique optimum at machine precision in about six passes over the riders.
Each pass is a single aggregation that returns fifteen sums.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.causal.panel import years_before_launch
from ridegain.errors import ConvergenceError
from ridegain.functions.algebra import (
    dot,
    symmetric_matrix,
    weighted_products,
    weighted_sums,
)
from ridegain.functions.rules import MANAGED
from ridegain.settings import Settings
from ridegain.sources.scratch import stage

FEATURES = ["constant", "log_business_rides", "log_personal_rides", "years_active"]
PENALTY = np.diag([0.0, 1.0, 1.0, 1.0])
MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is roughly the square of the last step.
STEP_TOLERANCE = 1e-6


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _newton_step(
    features_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the penalised log loss and the Newton step at the given coefficients."""
    logit = F.col("score")
    label = F.col("label")
    probability = F.col("chance")
    log_loss = (
        F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))) - label * logit
    )
    loss, gradient, hessian = (
        features_df.withColumn("score", dot(FEATURES, coefficients))
        .withColumn("chance", _sigmoid(logit))
        .agg(
            F.sum(log_loss),
            weighted_sums(FEATURES, probability - label),
            weighted_products(FEATURES, probability * (1 - probability)),
        )
        .first()
    )
    penalised_hessian = symmetric_matrix(hessian, len(FEATURES)) + PENALTY
    step = -np.linalg.solve(penalised_hessian, gradient + PENALTY @ coefficients)
    return loss + coefficients @ PENALTY @ coefficients / 2, step


def _fit(features_df: DataFrame, managed_share: float) -> np.ndarray:
    coefficients = np.array(
        [np.log(managed_share / (1 - managed_share)), 0.0, 0.0, 0.0]
    )
    loss, step = _newton_step(features_df, coefficients)
    for _ in range(MAX_ITERATIONS):
        if np.abs(step).max() < STEP_TOLERANCE:
            return coefficients + step
        next_loss, next_step = _newton_step(features_df, coefficients + step)
        if next_loss > loss * (1 + 1e-10):
            step = step / 2
        else:
            coefficients = coefficients + step
            loss = next_loss
            step = next_step
    raise ConvergenceError(
        f"the propensity model did not settle in {MAX_ITERATIONS} passes"
    )


def with_propensity(totals_df: DataFrame, settings: Settings) -> DataFrame:
    """Add each rider's `propensity` score and a `control_weight` that reweights organic riders to match managed ones.

    Both are null if either arm is empty.
    """
    is_managed = F.col("arm") == MANAGED
    training_cols = {
        "label": is_managed.cast("double"),
        "constant": F.lit(1.0),
        "log_business_rides": F.log1p("pre_rides"),
        "log_personal_rides": F.log1p("pre_personal_rides"),
        "years_active": years_before_launch("activated_at", settings),
    }
    features_df = stage(totals_df.withColumns(training_cols), "propensity-features")
    managed_share = features_df.agg(F.avg("label")).first()[0]
    has_both_arms = managed_share not in (None, 0, 1)
    logit = (
        dot(FEATURES, _fit(features_df, managed_share))
        if has_both_arms
        else F.lit(None).cast("double")
    )
    weight = F.when(is_managed & logit.isNotNull(), 1.0).otherwise(F.exp(logit))
    return features_df.select(
        *totals_df.columns,
        _sigmoid(logit).alias("propensity"),
        weight.alias("control_weight"),
    )
