"""Attribute the launch effect to individual rides and aggregate it by organisation, region and financial metric."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK
from ridegain.functions.rules import loaded_since
from ridegain.functions.uplift import incremental_weight, segment_share
from ridegain.operators.incrementality import (
    pivot_weekly_shares,
    with_lifts,
    with_lifts_and_shares,
)
from ridegain.operators.ordering import get_first_per_group, with_rank
from ridegain.operators.programs import PROGRAM_USER
from ridegain.sources.scratch import stage

# Maps each ledger amount column to its incremental output column.
AMOUNTS = {
    "bookings": "incremental_bookings",
    "net_revenue": "incremental_net_revenue",
    "post_marketing_margin": "incremental_margin",
}


def with_weights(df: DataFrame, lifts: DataFrame, excess: DataFrame) -> DataFrame:
    """Add the `incremental_weight` for each row's week and segment."""
    enriched = with_lifts_and_shares(df, lifts, excess)
    return enriched.select(
        *df.columns, incremental_weight(F.col("user_type")).alias("incremental_weight")
    )


def sum_ride_financials(ledger_lines: DataFrame, since: date) -> DataFrame:
    """Sum amounts per ride, rounded to cents. Ledger lines have no ID, so exact duplicates are included."""
    totals = [F.round(F.sum(amount), 2).alias(amount) for amount in AMOUNTS]
    recent_lines = ledger_lines.filter(loaded_since(since))
    return recent_lines.groupBy("ride_id").agg(
        *totals, F.count("*").alias("line_count")
    )


def get_billed_orgs(enterprise_rides: DataFrame, since: date) -> DataFrame:
    """Return the organisation on each ride's latest enterprise record, breaking ties by lowest `org_id`."""
    newest_first = -F.unix_date(F.col("ds").cast("date"))
    return get_first_per_group(
        enterprise_rides.filter(loaded_since(since)),
        ["ride_id"],
        [newest_first, "org_id"],
    )


def deduplicate_sales_segments(org_segments: DataFrame) -> DataFrame:
    """Return one row per organisation, keeping the minimum `sales_segment`."""
    return org_segments.groupBy("org_id").agg(
        F.min("sales_segment").alias("sales_segment")
    )


def deduplicate_billing_accounts(program_users: DataFrame) -> DataFrame:
    """Return one row per program user, keeping the minimum `account_id`."""
    grouped_users = program_users.groupBy(F.col("bp_user_id").alias(PROGRAM_USER))
    return grouped_users.agg(F.min("account_id").alias("account_id"))


def compute_incremental_financials(
    weighted_rides: DataFrame, ride_totals: DataFrame
) -> DataFrame:
    """Sum incremental amounts by week and segment, and count the rides with no ledger lines."""
    return (
        weighted_rides.join(ride_totals, "ride_id", "left")
        .groupBy(WEEK, "user_type")
        .agg(
            F.count("*").alias("observed_rides"),
            F.count_if(F.isnull("line_count")).alias("unbooked_rides"),
            *(
                F.sum(F.col("incremental_weight") * F.col(amount)).alias(alias)
                for amount, alias in AMOUNTS.items()
            ),
        )
    )


def aggregate_rides_by_org(
    weighted_rides: DataFrame, org_lookup: DataFrame, sales_segments: DataFrame
) -> DataFrame:
    """Sum observed and incremental rides by the most used program's organisation, ranked within each sales segment.

    Rides are pre-aggregated by program user. Each rider has one most used program, so rider counts
    are additive, and the join to `org_lookup` is one-to-one.
    """
    program_totals = weighted_rides.groupBy(
        F.col(f"most_used_{PROGRAM_USER}").alias(PROGRAM_USER)
    ).agg(
        F.count_distinct("rider_id").alias("riders"),
        F.count("*").alias("rides"),
        F.sum(F.coalesce("incremental_weight", F.lit(0.0))).alias("weight"),
    )
    org_totals = (
        program_totals.join(org_lookup, PROGRAM_USER, "left")
        .groupBy("org_id")
        .agg(
            F.sum("riders").alias("rider_count"),
            F.sum("rides").alias("observed_rides"),
            F.round(F.sum("weight"), 6).alias("incremental_rides"),
        )
        .join(sales_segments, "org_id", "left")
        .select(
            "org_id",
            "sales_segment",
            "rider_count",
            "observed_rides",
            "incremental_rides",
        )
    )
    return with_rank(
        stage(org_totals, "orgs"),
        "sales_segment",
        "incremental_rides",
        "segment_rank",
        "org_id",
    )


def aggregate_rides_by_region(
    counted_rides: DataFrame,
    home_regions: DataFrame,
    lifts: DataFrame,
    regional_excess: DataFrame,
) -> DataFrame:
    """Compute observed and incremental rides by home region, segment and week, using regional excess shares."""
    group_keys = ["home_region", "user_type", WEEK]
    rider_weeks = counted_rides.groupBy("rider_id", "user_type", WEEK).count()
    counts = (
        rider_weeks.join(home_regions, "rider_id")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("num_rides"))
    )
    shares = pivot_weekly_shares(regional_excess, by=["home_region"])
    return (
        with_lifts(counts, lifts)
        .join(shares, ["home_region", WEEK], "left")
        .select(
            *group_keys,
            "num_rides",
            segment_share().alias("perc_addl_activations"),
            (F.col("num_rides") * incremental_weight(F.col("user_type"))).alias(
                "incremental_rides"
            ),
        )
    )
