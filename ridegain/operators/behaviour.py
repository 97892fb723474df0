"""Rider behaviour over time: business and personal ride mix, cohort retention and program switches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, on_or_before, utc_week, weeks_between
from ridegain.functions.rules import is_valid_ride, loaded_since
from ridegain.operators.ordering import with_previous
from ridegain.operators.rides import business_rides, deduplicate_rides
from ridegain.operators.series import fill_weeks
from ridegain.settings import Settings


def compute_business_personal_mix(fact: DataFrame) -> DataFrame:
    """Count business rides, personal rides and riders who took both, by segment and week."""
    business_count = F.col("business_rides")
    personal_count = F.col("personal_rides")
    rider_weeks = (
        fact.filter(F.col("requested_at").isNotNull())
        .groupBy("sub_user_type", utc_week("requested_at").alias(WEEK), "rider_id")
        .agg(
            F.count_if("is_business_ride").alias("business_rides"),
            F.count_if(~F.col("is_business_ride")).alias("personal_rides"),
        )
    )
    return (
        rider_weeks.groupBy("sub_user_type", WEEK)
        .agg(
            F.sum(business_count).alias("business_rides"),
            F.sum(personal_count).alias("personal_rides"),
            F.count("*").alias("active_riders"),
            F.count_if((business_count > 0) & (personal_count > 0)).alias(
                "mixed_riders"
            ),
        )
        .withColumn(
            "business_share", business_count / (business_count + personal_count)
        )
    )


def compute_cohort_retention(rides: DataFrame, settings: Settings) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each rider's first business ride."""
    history = business_rides(rides).filter(
        loaded_since(settings.history_cutoff)
        & is_valid_ride()
        & on_or_before("requested_at", settings.report_end)
    )
    # Pre-aggregate by week so window partitions stay small, even for the most active riders.
    rider_weeks = (
        deduplicate_rides(history)
        .groupBy("rider_id", utc_week("requested_at").alias("week"))
        .count()
    )
    cohort_weeks = (
        rider_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("rider_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_riders"), F.sum("count").alias("num_rides"))
    )
    cohort_size = F.first("active_riders").over(
        Window.partitionBy("cohort_week").orderBy("week")
    )
    return (
        fill_weeks(cohort_weeks, ["cohort_week"], last=settings.report_start)
        .select(
            "cohort_week",
            weeks_between("cohort_week", "week").alias("weeks_since"),
            cohort_size.alias("cohort_riders"),
            "active_riders",
            "num_rides",
        )
        .withColumn("retention", F.col("active_riders") / F.col("cohort_riders"))
    )


def count_program_switches(fact: DataFrame) -> DataFrame:
    """Count business rides per week whose program type differs from that of the rider's previous business ride."""
    to_type = F.col("business_program_type_cleaned").alias("to_type")
    program_rides = (
        business_rides(fact)
        .select("rider_id", "requested_at", "ride_id", to_type)
        .dropna()
    )
    return (
        with_previous(
            program_rides,
            "rider_id",
            ["requested_at", "ride_id"],
            "to_type",
            name="from_type",
        )
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy(utc_week("requested_at").alias(WEEK), "from_type", "to_type")
        .agg(
            F.count("*").alias("switch_count"),
            F.count_distinct("rider_id").alias("rider_count"),
        )
    )
