"""Synthetic control (Abadie, Diamond and Hainmueller, 2010) for managed riders' weekly rides.

Each region's organic riders form one donor. Every series is normalised by its own pre-launch mean, and
donor weights are fitted to match the managed series over the pre-launch period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.causal.panel import relative_weeks
from ridegain.causal.simplex import solve_simplex_weights
from ridegain.functions.rules import MANAGED, ORGANIC
from ridegain.settings import Settings

RIDGE = 0.01


def build_arm_series(
    rides_df: DataFrame, home_regions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build the weekly business `rides` array and its `pre_mean` for the managed arm and each organic region."""
    week = F.col("relative_week")
    weekly_df = (
        rides_df.groupBy("rider_id", "arm", week)
        .agg(F.count_if("is_business_ride").alias("rides"))
        .join(home_regions_df, "rider_id", "left")
        .groupBy(
            "arm",
            F.when(F.col("arm") == ORGANIC, F.col("home_region")).alias("home_region"),
            week,
        )
        .agg(F.sum("rides").alias("rides"))
    )
    rides_by_week = F.map_from_entries(
        F.collect_list(F.when(week.isNotNull(), F.struct(week, "rides")))
    )
    pre_rides = F.sum(
        F.when(week.between(-settings.panel_weeks, -1), F.col("rides")).otherwise(0)
    )
    zero_filled_rides = F.transform(
        relative_weeks(settings),
        lambda offset: F.zeroifnull(F.try_element_at("by_week", offset)),
    )
    return (
        weekly_df.groupBy("arm", "home_region")
        .agg(
            rides_by_week.alias("by_week"),
            (pre_rides / settings.panel_weeks).alias("pre_mean"),
        )
        .select("arm", "home_region", zero_filled_rides.alias("rides"), "pre_mean")
    )


def donor_weights(series_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each donor region's `weight`, or an empty DataFrame if there is no usable donor or target series."""
    normalised_rides = F.transform(
        F.slice("rides", 1, settings.panel_weeks),
        lambda rides: rides / F.col("pre_mean"),
    )
    valid_df = series_df.filter(F.col("pre_mean") > 0)
    target_row = (
        valid_df.filter(F.col("arm") == MANAGED).select(normalised_rides).first()
    )
    donors_df = valid_df.filter(F.col("home_region").isNotNull())
    if target_row is None or donors_df.isEmpty():
        return donors_df.select("home_region", F.lit(0.0).alias("weight")).filter(
            F.lit(False)
        )
    return donors_df.select(
        "home_region",
        solve_simplex_weights(donors_df, normalised_rides, target_row[0], RIDGE).alias(
            "weight"
        ),
    )


def build_synthetic_control(
    series_df: DataFrame, weights_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return actual managed rides and the donor-weighted counterfactual for each relative week."""
    is_target = F.col("arm") == MANAGED
    target_mean = F.max(F.when(is_target, F.col("pre_mean")))
    weighted_donor_sum = F.sum(F.col("weight") * F.try_divide("count", "pre_mean"))
    return (
        series_df.join(weights_df, "home_region", "left")
        .select(
            "arm",
            "pre_mean",
            "weight",
            F.posexplode("rides").alias("position", "count"),
        )
        .groupBy((F.col("position") - settings.panel_weeks).alias("relative_week"))
        .agg(
            F.sum(F.when(is_target, F.col("count")).otherwise(0)).alias(
                "managed_rides"
            ),
            (weighted_donor_sum * target_mean).alias("synthetic_rides"),
        )
    )
