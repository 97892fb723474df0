"""Full-history summaries built from mergeable sketches, whose size is bounded regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, hours_between, utc_date, utc_week
from ridegain.functions.rules import (
    is_after_launch,
    is_valid_business_ride,
    is_valid_ride,
    loaded_since,
)
from ridegain.operators.rides import deduplicate_rides
from ridegain.settings import Settings
from ridegain.sources.scratch import stage

REGION = "ride_request_region"

HLL_PRECISION = 14  # 2**14 registers: a standard error of 0.8%
QUANTILE_ACCURACY = 2_000  # relative rank error is at most 1 / QUANTILE_ACCURACY


def estimate_active_riders(rides: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct business riders per region.

    One HyperLogLog sketch is built per region and week. Longer periods merge sketches to avoid rescanning rides.
    """
    weekly_sketches = (
        rides.filter(is_valid_business_ride())
        .dropna(subset=["rider_id", "requested_at"])
        .groupBy(REGION, utc_week("requested_at").alias(WEEK))
        .agg(F.hll_sketch_agg("rider_id", HLL_PRECISION).alias("riders"))
    )

    def estimate_rolling_riders(start_offset_days: int) -> Column:
        window = (
            Window.partitionBy(REGION)
            .orderBy("day")
            .rangeBetween(start_offset_days, Window.currentRow)
        )
        return F.hll_sketch_estimate(F.hll_union_agg("riders").over(window))

    return weekly_sketches.withColumn("day", F.unix_date(WEEK)).select(
        REGION,
        WEEK,
        F.hll_sketch_estimate("riders").alias("weekly_riders"),
        estimate_rolling_riders(-21).alias("four_week_riders"),
        estimate_rolling_riders(Window.unboundedPreceding).alias("cumulative_riders"),
    )


def _estimate_quantiles(
    groups: GroupedData, value: Column, count_alias: str, quantiles: Mapping[str, float]
) -> DataFrame:
    estimates = F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        groups.agg(F.count("*").alias(count_alias), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def estimate_payment_quantiles(rides: DataFrame, settings: Settings) -> DataFrame:
    """Estimate p50, p90 and p99 payments per region for business and personal rides, before and after launch."""
    valid_rides = rides.filter(loaded_since(settings.ride_cutoff) & is_valid_ride())
    groups = deduplicate_rides(
        valid_rides.dropna(subset=["requested_at", "is_business_ride"])
    ).groupBy(
        REGION,
        "is_business_ride",
        is_after_launch("requested_at", settings.launch).alias("after_launch"),
    )
    return _estimate_quantiles(
        groups,
        F.col("rider_payment_usd"),
        "num_rides",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def estimate_activation_delays(first_rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from signup to first business ride, in whole hours, per activation month."""
    activation_column = "user_first_bp_activated_at"
    activated_riders = first_rides.join(riders, "rider_id").dropna(
        subset=[activation_column, "signup_at"]
    )
    cohorts = activated_riders.groupBy(
        F.trunc(utc_date(activation_column), "month").alias("activation_month")
    )
    delay_hours = hours_between("signup_at", activation_column).cast("long")
    return _estimate_quantiles(
        cohorts,
        delay_hours,
        "rider_count",
        {"p25_hours": 0.25, "p50_hours": 0.5, "p90_hours": 0.9},
    )


def find_heavy_riders(rides: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Find heavy hitters: riders with at least `1 / share_denominator` of a calendar year's valid rides.

    Deduplication already shuffles the rides, so exact counts add little cost.
    """
    valid_rides = rides.filter(is_valid_ride()).dropna(
        subset=["rider_id", "requested_at"]
    )
    rider_years = deduplicate_rides(valid_rides).groupBy(
        F.year(utc_date("requested_at")).alias("ride_year"), "rider_id"
    )
    counts = stage(
        rider_years.agg(F.count("*").alias("estimated_rides")), "rider-years"
    )
    yearly_totals = counts.groupBy("ride_year").agg(
        F.sum("estimated_rides").alias("total_rides")
    )
    counts_with_totals = counts.join(F.broadcast(yearly_totals), "ride_year")
    return counts_with_totals.filter(
        F.col("estimated_rides") * share_denominator >= F.col("total_rides")
    )
