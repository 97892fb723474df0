"""Creation times, first activations and program types of program users (riders' business profiles)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import hours_between, utc_midnight, utc_week
from ridegain.functions.rules import FINISHED, clean_program_type, loaded_since
from ridegain.operators.joins import (
    SkewProbe,
    salt_with_input_split,
    lookup_join,
    mostly_among,
    union_all,
)
from ridegain.operators.ordering import get_first_per_group

PROGRAM_USER = "business_program_user_id"


def _get_earliest_records(records: DataFrame, key: str) -> DataFrame:
    return get_first_per_group(records, [key], order_by=["requested_at", "org_id"])


def first_activations(
    program_rides: DataFrame,
    enterprise_rides: DataFrame,
    eligible: DataFrame,
    since: date,
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Return the request time and organisation of each program user's first finished ride by an eligible rider.

    A ride counts for every program user it is tagged with. Only its earliest enterprise record can be a
    first activation, so records are deduplicated by ride before joining the tags to avoid fan-out.
    """
    records = enterprise_rides.withColumnRenamed("passenger_key", "rider_id")
    finished_records = records.filter(
        loaded_since(since) & (F.col("status") == FINISHED)
    )
    eligible_records = mostly_among(
        finished_records.select("ride_id", "rider_id", "requested_at", "org_id"),
        eligible.select("rider_id"),
        spread_by=salt_with_input_split("ride_id"),
        probe=probe,
    )
    earliest_records = _get_earliest_records(eligible_records, "ride_id")
    tags = (
        program_rides.filter(loaded_since(since))
        .select("ride_id", PROGRAM_USER)
        .dropna()
    )
    tagged_rides = lookup_join(
        tags,
        earliest_records,
        "ride_id",
        "inner",
        spread_by=salt_with_input_split(PROGRAM_USER),
    )
    return _get_earliest_records(tagged_rides, PROGRAM_USER).select(
        PROGRAM_USER,
        F.col("requested_at").alias("first_activated_at"),
        F.when(F.col("requested_at").isNotNull(), F.col("org_id")).alias("org_id"),
    )


def merge_first_activations(*partial_results: DataFrame) -> DataFrame:
    """Merge `first_activations` results from possibly overlapping ride subsets, keeping each user's earliest."""
    activations = union_all(
        df.select(PROGRAM_USER, "first_activated_at", "org_id")
        for df in partial_results
    )
    return get_first_per_group(
        activations, [PROGRAM_USER], order_by=["first_activated_at", "org_id"]
    )


def program_directory(
    activations: DataFrame, orgs: DataFrame, probe: SkewProbe | None = None
) -> DataFrame:
    """Enrich first activations with their organisation's reward eligibility."""
    return lookup_join(activations, orgs, "org_id", spread_by=PROGRAM_USER, probe=probe)


def with_program(
    rows: DataFrame,
    directory: DataFrame,
    types_since: date,
    spread_by: str,
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Add `bp_activated_at` and `business_program_type_cleaned` to rows with a program user and type."""
    programs = directory.select(
        PROGRAM_USER,
        F.col("first_activated_at").alias("bp_activated_at"),
        "bp_rewards_eligible",
    )
    cleaned_type = clean_program_type(
        "business_program_type", "bp_activated_at", "bp_rewards_eligible", types_since
    )
    return lookup_join(
        rows, programs, PROGRAM_USER, spread_by=spread_by, probe=probe
    ).select(
        *rows.columns,
        "bp_activated_at",
        cleaned_type.alias("business_program_type_cleaned")
    )


def filter_valid_events(events: DataFrame, since: date) -> DataFrame:
    """Keep events loaded since the given date that have a non-null program user ID."""
    return events.filter(loaded_since(since) & F.col("program_user_id").isNotNull())


def get_creation_times(events: DataFrame, since: date) -> DataFrame:
    """Return each program user's earliest event time. Duplicates cannot affect it, so deduplication is skipped."""
    events_by_user = filter_valid_events(events, since).groupBy(
        F.col("program_user_id").alias(PROGRAM_USER)
    )
    return events_by_user.agg(F.min("occurred_at").alias("created_at"))


def summarise_lifecycles(events: DataFrame, since: date) -> DataFrame:
    """Return each program user's first and last event times and distinct event count."""
    return (
        filter_valid_events(events, since)
        .dropDuplicates(["event_id"])
        .groupBy("program_user_id")
        .agg(
            F.min("occurred_at").alias("created_at"),
            F.max("occurred_at").alias("last_changed_at"),
            F.count("*").alias("event_count"),
        )
    )


def compute_activation_funnel(
    creation_times: DataFrame, activations: DataFrame, since: date
) -> DataFrame:
    """Count created and activated program users per weekly creation cohort, with a breakdown by activation delay."""
    delay_hours = hours_between("created_at", "first_activated_at")
    return (
        creation_times.filter(F.col("created_at") >= utc_midnight(since))
        .join(activations, PROGRAM_USER, "left")
        .groupBy(utc_week("created_at").alias("created_week"))
        .agg(
            F.count("*").alias("created_users"),
            F.count("first_activated_at").alias("activated_users"),
            F.count_if(delay_hours < 0).alias("activated_early"),
            F.count_if(delay_hours.between(0, 7 * 24)).alias("activated_7d"),
            F.count_if(delay_hours.between(0, 28 * 24)).alias("activated_28d"),
        )
        .withColumn(
            "activation_rate", F.col("activated_users") / F.col("created_users")
        )
    )
