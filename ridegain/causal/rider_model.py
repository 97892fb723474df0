"""Predict each rider's counterfactual business rides without rewards, using a model trained on organic riders.

A prediction is the rider's pre-launch rides times the overall organic growth factor, plus a ridge regression
correction for noise, recency and tenure. The correction uses only log features, so its relative effect shrinks
for high-volume accounts and the model extrapolates to travel desks far larger than any in the training data.

Per-fold normal equations are computed in one pass, then summed to fit each cross-validated model.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridegain.causal.panel import (
    aggregate_rider_totals,
    count_rides_in_weeks,
    years_before_launch,
)
from ridegain.functions.algebra import (
    dot,
    symmetric_matrix,
    weighted_products,
    weighted_sums,
)
from ridegain.functions.rules import ORGANIC
from ridegain.settings import Settings
from ridegain.sources.scratch import stage

FOLDS = 5
MIN_ORGANIC_RIDERS = 10
RECENT_WEEKS = 8
MEASURES = [
    "pre_rides",
    "recent_rides",
    "earlier_rides",
    "all_rides",
    "pre_personal_rides",
    "years_active",
    "years_signed_up",
]
FEATURES = ["constant", *(f"log_{measure}" for measure in MEASURES)]
PENALTY = np.diag([0.0] + [1.0] * len(MEASURES))


def _build_rider_features(rides_df: DataFrame, settings: Settings) -> DataFrame:
    is_pre_panel_business_ride = F.col("is_business_ride") & (
        F.col("relative_week") < -settings.panel_weeks
    )
    totals_df = aggregate_rider_totals(
        rides_df,
        settings,
        count_rides_in_weeks(-RECENT_WEEKS, -1).alias("recent_rides"),
        F.count_if(is_pre_panel_business_ride).alias("earlier_rides"),
        F.min(F.least("signed_up_at", "user_first_bp_activated_at")).alias("joined_at"),
    )
    derived_cols = {
        "all_rides": F.col("pre_rides") + F.col("earlier_rides"),
        "years_active": years_before_launch("activated_at", settings),
        "years_signed_up": years_before_launch("joined_at", settings),
    }
    return totals_df.withColumns(derived_cols).select(
        "rider_id",
        "arm",
        "pre_rides",
        "post_rides",
        F.when(F.col("arm") == ORGANIC, F.pmod(F.hash("rider_id"), F.lit(FOLDS))).alias(
            "fold"
        ),
        # Inverse-variance weighting: the variance of a count is roughly equal to its mean.
        (1 / (1 + F.col("all_rides"))).alias("weight"),
        F.lit(1.0).alias("constant"),
        *(F.log1p(measure).alias(f"log_{measure}") for measure in MEASURES),
    )


def _collect_fold_sums(features_df: DataFrame) -> list[Row]:
    weight = F.col("weight")
    ride_cols = ("pre_rides", "post_rides")
    grouped_by_fold = features_df.filter(F.col("arm") == ORGANIC).groupBy("fold")
    return grouped_by_fold.agg(
        F.count("*").alias("riders"),
        weighted_products(FEATURES, weight).alias("products"),
        *(F.sum(name).alias(name) for name in ride_cols),
        *(
            weighted_sums(FEATURES, weight * F.col(name)).alias(f"weighted_{name}")
            for name in ride_cols
        ),
    ).collect()


def _prediction(train_folds: Sequence[Row]) -> Column:
    """Fit the model on the given folds and return an expression for predicted rides."""

    def sum_across_folds(name: str) -> np.ndarray:
        return np.sum([fold[name] for fold in train_folds], axis=0)

    if not train_folds:
        return F.col("pre_rides").cast("double")
    growth = (
        float(sum_across_folds("post_rides") / sum_across_folds("pre_rides"))
        if sum_across_folds("pre_rides")
        else 1.0
    )
    gram = symmetric_matrix(sum_across_folds("products"), len(FEATURES))
    coefficients = np.linalg.solve(
        gram + PENALTY,
        sum_across_folds("weighted_post_rides")
        - growth * sum_across_folds("weighted_pre_rides"),
    )
    return F.greatest(
        growth * F.col("pre_rides") + dot(FEATURES, coefficients), F.lit(0.0)
    )


def predict_rides(rides_df: DataFrame, settings: Settings) -> DataFrame:
    """Predict each panel rider's post-launch business rides, or null if there are too few organic riders.

    Organic riders get out-of-fold predictions. Managed riders are scored by the model trained on all folds.
    """
    features_df = stage(_build_rider_features(rides_df, settings), "rider-features")
    folds = _collect_fold_sums(features_df)
    predicted = F.lit(None).cast("double")
    if sum(fold.riders for fold in folds) >= MIN_ORGANIC_RIDERS:
        predicted = _prediction(folds)
        for held_out in folds:
            train_folds = [fold for fold in folds if fold is not held_out]
            predicted = F.when(
                F.col("fold") == held_out.fold, _prediction(train_folds)
            ).otherwise(predicted)
    return features_df.select(
        "rider_id",
        "arm",
        "pre_rides",
        "post_rides",
        "fold",
        predicted.alias("predicted_rides"),
    )
