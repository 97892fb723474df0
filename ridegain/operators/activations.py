"""Program activations per rider and per week, used to train the counterfactual models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import iso_labels, on_or_before, utc_week
from ridegain.functions.rules import MANAGED, ORGANIC, PRE_BTP, activation_type
from ridegain.operators.ordering import get_first_per_group
from ridegain.operators.rides import TAG_COLUMNS
from ridegain.operators.series import fill_weeks
from ridegain.settings import Settings

CLEANED_TYPE = "business_program_type_cleaned"
BY_TYPE = ("activation_type",)
BY_REGION_AND_TYPE = ("home_region", "activation_type")


def latest_activations(program_usage: DataFrame, riders: DataFrame) -> DataFrame:
    """Return each known rider's most recently activated program and whether they rode before activating it.

    `program_usage` contains either business rides or their distinct rider and program combinations.
    """
    latest_programs = get_first_per_group(
        program_usage,
        ["rider_id"],
        order_by=[-F.unix_micros("bp_activated_at"), *TAG_COLUMNS],
        carry=[CLEANED_TYPE, "bp_activated_at"],
    )
    return latest_programs.join(riders, "rider_id").select(
        "rider_id",
        "business_program_user_id",
        CLEANED_TYPE,
        "bp_activated_at",
        activation_type("first_ride_finished_at", "bp_activated_at").alias(
            "activation_type"
        ),
    )


def count_weekly_activations(activations: DataFrame) -> DataFrame:
    """Count riders by activation week, cleaned program type and activation type, including null groups."""
    return (
        activations.groupBy(
            utc_week("bp_activated_at").alias("week"), CLEANED_TYPE, "activation_type"
        )
        .agg(F.count("*").alias("count_activations"))
        .withColumns(iso_labels("week"))
        .select(
            "week",
            "week_num",
            "year_num",
            CLEANED_TYPE,
            "activation_type",
            "count_activations",
        )
    )


def activation_matrix(weekly_counts: DataFrame) -> DataFrame:
    """Pivot weekly counts to one column per program type. Weeks without activations are not filled in."""
    program_type = F.col(CLEANED_TYPE)

    def sum_activations(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count_activations")).otherwise(0))

    return (
        weekly_counts.dropna(subset=["week", CLEANED_TYPE])
        .groupBy("activation_type", "week")
        .agg(
            sum_activations(program_type == MANAGED).alias("managed"),
            sum_activations(program_type == ORGANIC).alias("organic"),
            sum_activations(program_type == PRE_BTP).alias("pre_btp"),
            sum_activations(~program_type.isin(MANAGED, ORGANIC, PRE_BTP)).alias(
                "other_types"
            ),
        )
    )


def regional_series(
    home_regions: DataFrame, activations: DataFrame, settings: Settings
) -> DataFrame:
    """Count managed and organic activations by home region and activation type, for every week up to the report week."""
    program_type = F.col(CLEANED_TYPE)
    counts = (
        activations.filter(
            program_type.isin(MANAGED, ORGANIC)
            & on_or_before("bp_activated_at", settings.report_end)
        )
        .join(home_regions, "rider_id")
        .groupBy(*BY_REGION_AND_TYPE, utc_week("bp_activated_at").alias("week"))
        .agg(
            F.count_if(program_type == MANAGED).alias("managed"),
            F.count_if(program_type == ORGANIC).alias("organic"),
        )
    )
    return fill_weeks(counts, BY_REGION_AND_TYPE, last=settings.report_start)


def compare_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two versions of the activation matrix, marking each week as added, removed, changed or same."""
    join_keys = ["activation_type", "week"]

    def select_counts(matrix: DataFrame, prefix: str) -> DataFrame:
        return matrix.select(
            *join_keys,
            *(
                F.col(column).alias(f"{prefix}_{column}")
                for column in (MANAGED, ORGANIC)
            ),
        )

    is_same = (F.col("old_managed") == F.col("new_managed")) & (
        F.col("old_organic") == F.col("new_organic")
    )
    status = (
        F.when(F.col("old_managed").isNull(), "added")
        .when(F.col("new_managed").isNull(), "removed")
        .when(is_same, "same")
        .otherwise("changed")
    )
    return (
        select_counts(old, "old")
        .join(select_counts(new, "new"), join_keys, "full")
        .withColumn("status", status)
    )


def compare_definitions(fact: DataFrame, activations: DataFrame) -> DataFrame:
    """Count riders and rides by segment (based on signup) and activation type (based on first ride)."""
    is_managed = (
        F.col(f"most_used_{CLEANED_TYPE}").eqNullSafe(MANAGED).alias("is_managed")
    )
    segment_size = F.sum("rider_count").over(
        Window.partitionBy("is_managed", "user_type")
    )
    return (
        fact.groupBy("rider_id", is_managed, "user_type")
        .count()
        .join(activations, "rider_id")
        .groupBy("is_managed", "user_type", "activation_type")
        .agg(F.count("*").alias("rider_count"), F.sum("count").alias("num_rides"))
        .withColumn("rider_share", F.col("rider_count") / segment_size)
    )
