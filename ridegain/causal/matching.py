"""Nearest-neighbour matching of managed to organic riders, without a pairwise join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegain.functions.rules import MANAGED, ORGANIC
from ridegain.operators.joins import lookup_join
from ridegain.sources.scratch import stage

MATCH_KEYS = ["home_region", "pre_rides"]


def _find_nearest_controls(riders_df: DataFrame) -> DataFrame:
    """For each region and pre-launch ride count, aggregate the organic riders with the nearest count.

    Riders are grouped by ride count first. A region with n rides has fewer than sqrt(2n) + 1 distinct
    counts, so its window partition stays small regardless of the number of riders.
    """
    control_rides = F.when(F.col("arm") == ORGANIC, F.col("post_rides"))
    strata_df = (
        riders_df.filter(F.col("home_region").isNotNull())
        .groupBy(*MATCH_KEYS)
        .agg(
            F.count(control_rides).alias("riders"), F.sum(control_rides).alias("rides")
        )
    )
    control_pool = F.when(F.col("riders") > 0, F.struct("pre_rides", "riders", "rides"))

    def find_nearest_pool(order: Column, frame_end: int) -> Column:
        window = (
            Window.partitionBy("home_region")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.last(control_pool, ignorenulls=True).over(window)

    neighbours = {
        "below": find_nearest_pool(F.asc("pre_rides"), 0),
        "above": find_nearest_pool(F.desc("pre_rides"), -1),
    }
    distances = {
        side: F.abs(F.col(side)["pre_rides"] - F.col("pre_rides"))
        for side in neighbours
    }
    min_distance = F.least(*distances.values())

    def sum_nearest(field: str) -> Column:
        return sum(
            F.when(dist == min_distance, F.col(side)[field]).otherwise(0)
            for side, dist in distances.items()
        )

    return strata_df.withColumns(neighbours).select(
        *MATCH_KEYS,
        min_distance.alias("distance"),
        sum_nearest("riders").alias("control_count"),
        F.try_divide(sum_nearest("rides"), sum_nearest("riders")).alias(
            "control_post_rides"
        ),
    )


def estimate_matched_effects(
    totals_df: DataFrame, home_regions_df: DataFrame
) -> DataFrame:
    """Return each managed rider's post-launch rides minus the mean for matched organic riders in the same region."""
    with_region_df = totals_df.join(home_regions_df, "rider_id", "left")
    riders_df = stage(
        with_region_df.select("rider_id", "arm", *MATCH_KEYS, "post_rides"),
        "panel-riders",
    )
    managed_df = riders_df.filter(F.col("arm") == MANAGED)
    return lookup_join(
        managed_df, _find_nearest_controls(riders_df), MATCH_KEYS, spread_by="rider_id"
    ).select(
        "rider_id",
        *MATCH_KEYS,
        "post_rides",
        "distance",
        F.zeroifnull("control_count").alias("control_count"),
        "control_post_rides",
        (F.col("post_rides") - F.col("control_post_rides")).alias("effect"),
    )
