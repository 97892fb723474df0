"""Build the panel of eligible riders and their rides in the weeks around the launch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import add_weeks, utc_date, utc_midnight, weeks_between
from ridegain.functions.rules import MANAGED, ORGANIC
from ridegain.settings import Settings

ARMS = (MANAGED, ORGANIC)


def panel_rides(fact_df: DataFrame, settings: Settings) -> DataFrame:
    """Return all rides by managed and organic riders who activated before the panel start.

    Adds the rider's `arm` and the ride's `relative_week`, which is 0 in the launch week.
    """
    last_week = settings.launch + timedelta(weeks=settings.panel_weeks - 1)
    if settings.panel_start < settings.ride_cutoff or last_week > settings.report_start:
        raise ValueError(
            f"the rides do not cover {settings.panel_weeks} weeks on either side of the launch"
        )
    arm = F.col("most_used_business_program_type_cleaned")
    activated_before_panel = F.col("user_first_bp_activated_at") < utc_midnight(
        settings.panel_start
    )
    relative_week = weeks_between(settings.launch, utc_date("requested_at"))
    return fact_df.filter(arm.isin(*ARMS) & activated_before_panel).withColumns(
        {"arm": arm, "relative_week": relative_week}
    )


def relative_weeks(settings: Settings) -> Column:
    """Return the panel's week offsets from launch as an array."""
    return F.sequence(F.lit(-settings.panel_weeks), F.lit(settings.panel_weeks - 1))


def count_rides_in_weeks(
    start_week: int, end_week: int, *, business: bool = True
) -> Column:
    """Build an aggregate that counts business or personal rides in an inclusive range of relative weeks."""
    return F.count_if(
        (F.col("is_business_ride") == business)
        & F.col("relative_week").between(start_week, end_week)
    )


def years_before_launch(timestamp_col: str, settings: Settings) -> Column:
    """Return the time from a timestamp's UTC date to the launch, in 365-day years."""
    return F.datediff(F.lit(settings.launch), utc_date(timestamp_col)) / 365


def aggregate_rider_totals(
    rides_df: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Return one row per panel rider with pre- and post-launch ride counts and any extra aggregates."""
    pre_period = (-settings.panel_weeks, -1)
    post_period = (0, settings.panel_weeks - 1)
    return rides_df.groupBy("rider_id", "arm").agg(
        F.min("user_first_bp_activated_at").alias("activated_at"),
        count_rides_in_weeks(*pre_period).alias("pre_rides"),
        count_rides_in_weeks(*post_period).alias("post_rides"),
        count_rides_in_weeks(*pre_period, business=False).alias("pre_personal_rides"),
        count_rides_in_weeks(*post_period, business=False).alias("post_personal_rides"),
        *extra_aggs,
    )


def build_balanced_panel(rides_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per panel rider and week, with zero-filled ride counts and the rider's `pre_rides`.

    Only weeks with rides are shuffled. Missing weeks are zero-filled afterwards from a small per-rider map.
    """
    week = F.col("relative_week")
    in_panel = week.between(-settings.panel_weeks, settings.panel_weeks - 1)
    active_weeks_df = rides_df.groupBy(
        "rider_id", "arm", F.when(in_panel, week).alias("relative_week")
    ).agg(
        F.count_if("is_business_ride").alias("business"),
        F.count_if(~F.col("is_business_ride")).alias("personal"),
    )
    map_entry = F.when(in_panel, F.struct(week, F.struct("business", "personal")))
    riders_df = active_weeks_df.groupBy("rider_id", "arm").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("weeks"),
        F.sum(F.when(week < 0, F.col("business")).otherwise(0)).alias("pre_rides"),
    )
    counts = F.try_element_at("weeks", week)
    return riders_df.withColumn(
        "relative_week", F.explode(relative_weeks(settings))
    ).select(
        "rider_id",
        add_weeks(settings.launch, week).alias("starting_week_date"),
        "arm",
        "relative_week",
        F.zeroifnull(counts["business"]).alias("business_rides"),
        F.zeroifnull(counts["personal"]).alias("personal_rides"),
        "pre_rides",
    )
