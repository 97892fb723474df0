"""Overall and weekly difference-in-differences estimates for managed versus organic riders.

Integer ride counts are averaged before dividing by the number of weeks, so means do not depend on summation order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridegain.causal.panel import ARMS
from ridegain.functions.rules import MANAGED, ORGANIC
from ridegain.models.autoregressive import Z_95
from ridegain.settings import Settings
from ridegain.sources.scratch import stage

OUTCOMES = ("business", "personal", "total")


def _when_arm(arm: str, value: Column) -> Column:
    return F.when(F.col("arm") == arm, value)


def _arm_difference_aggs(rides: Column, num_weeks: int) -> list[Column]:
    """Build aggregates for the between-arm difference in mean weekly rides and its unequal-variance standard error."""
    managed_rides, organic_rides = (_when_arm(arm, rides) for arm in ARMS)
    mean_diff = F.avg(managed_rides) - F.avg(organic_rides)
    variance = sum(
        F.try_divide(F.var_samp(values), F.count(values))
        for values in (managed_rides, organic_rides)
    )
    return [
        (mean_diff / num_weeks).alias("effect"),
        (F.sqrt(variance) / num_weeks).alias("std_error"),
    ]


def compute_rider_changes(totals_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each rider's arm and post-launch minus pre-launch rides for each outcome."""
    business = F.col("post_rides") - F.col("pre_rides")
    personal = F.col("post_personal_rides") - F.col("pre_personal_rides")
    return totals_df.select(
        "arm", *extra_cols, business, personal, business + personal
    ).toDF("arm", *extra_cols, *OUTCOMES)


def _aggregate_per_outcome(
    df: DataFrame, build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    """Aggregate to one row per outcome in a single pass, even if the input is empty."""
    structs = [
        F.struct(F.lit(outcome).alias("outcome"), *build_aggs(F.col(outcome)))
        for outcome in OUTCOMES
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def difference_in_differences(changes_df: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the change in weekly rides for managed riders minus that for organic riders, per outcome."""
    num_weeks = settings.panel_weeks

    def build_aggs(change: Column) -> list[Column]:
        arm_sizes = [
            F.count(_when_arm(arm, change)).alias(f"{arm}_riders") for arm in ARMS
        ]
        arm_means = [
            (F.avg(_when_arm(arm, change)) / num_weeks).alias(f"{arm}_change")
            for arm in ARMS
        ]
        return [*arm_sizes, *arm_means, *_arm_difference_aggs(change, num_weeks)]

    return _aggregate_per_outcome(changes_df, build_aggs)


def clustered_difference(changes_df: DataFrame, settings: Settings) -> DataFrame:
    """Estimate difference-in-differences with a standard error clustered by `org_id` and a 95% confidence interval.

    Riders with no organisation form singleton clusters. Cluster totals use map-side partial aggregation.
    `changes_df` is scanned twice: once for the arm means and once for the clusters' deviations from them.
    """
    unclustered_df = stage(
        difference_in_differences(changes_df, settings), "plain-effects"
    )

    def cluster_score(estimate: Row) -> Column:
        def arm_contribution(arm: str) -> Column:
            residual = F.col(estimate.outcome) / settings.panel_weeks - F.lit(
                estimate[f"{arm}_change"]
            )
            return _when_arm(
                arm, F.try_divide(residual, F.lit(estimate[f"{arm}_riders"]))
            )

        return F.sum(
            F.coalesce(arm_contribution(MANAGED), -arm_contribution(ORGANIC))
        ).alias(estimate.outcome)

    singleton_key = F.when(F.isnull("org_id"), F.col("rider_id")).alias("alone")
    scores_df = changes_df.groupBy("org_id", singleton_key).agg(
        *map(cluster_score, unclustered_df.collect())
    )
    cluster_stats_df = _aggregate_per_outcome(
        scores_df,
        lambda score: [
            F.count("*").alias("clusters"),
            F.sum(score * score).alias("squares"),
        ],
    )

    num_clusters = F.col("clusters")
    arm_sizes = [F.col(f"{arm}_riders") for arm in ARMS]
    small_sample_correction = (
        num_clusters / (num_clusters - 1) * (sum(arm_sizes) - 1) / (sum(arm_sizes) - 2)
    )
    std_error = F.when(
        F.least(num_clusters, *arm_sizes) >= 2,
        F.sqrt(F.col("squares") * small_sample_correction),
    )
    return unclustered_df.join(cluster_stats_df, "outcome").select(
        "outcome",
        *arm_sizes,
        num_clusters,
        "effect",
        F.col("std_error").alias("rider_std_error"),
        std_error.alias("std_error"),
        (F.col("effect") - Z_95 * std_error).alias("ci_low"),
        (F.col("effect") + Z_95 * std_error).alias("ci_high"),
    )


def weighted_difference(changes_df: DataFrame, settings: Settings) -> DataFrame:
    """Estimate difference-in-differences with riders weighted by `control_weight`.

    `effective_controls` is the effective sample size of the weighted organic riders.
    """
    weight = F.col("control_weight")
    organic_weight = _when_arm(ORGANIC, weight)
    effective_controls = F.try_divide(
        F.pow(F.sum(organic_weight), 2), F.sum(organic_weight * organic_weight)
    ).alias("effective_controls")

    def build_aggs(change: Column) -> list[Column]:
        managed_mean, organic_mean = (
            F.try_divide(
                F.sum(_when_arm(arm, weight * change)), F.sum(_when_arm(arm, weight))
            )
            / settings.panel_weeks
            for arm in ARMS
        )
        effect = (managed_mean - organic_mean).alias("effect")
        return [
            managed_mean.alias("managed_change"),
            organic_mean.alias("organic_change"),
            effect,
            effective_controls,
        ]

    return _aggregate_per_outcome(changes_df, build_aggs)


def event_study(panel_df: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the between-arm difference for each week after subtracting each rider's pre-launch mean."""
    rides = F.col("business_rides")
    arm_means = [F.avg(_when_arm(arm, rides)).alias(f"{arm}_mean") for arm in ARMS]
    scaled_deviation = rides * settings.panel_weeks - F.col("pre_rides")
    return panel_df.groupBy("relative_week").agg(
        *arm_means, *_arm_difference_aggs(scaled_deviation, settings.panel_weeks)
    )
