"""Rider-level attributes: most used program, first business ride, segment and home region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import RIDE_WEEK, utc_date, utc_week
from ridegain.functions.rules import (
    clean_program_type,
    is_after_launch,
    is_valid_business_ride,
    loaded_since,
    sub_user_type,
    user_type,
)
from ridegain.operators.joins import SkewProbe, lookup_join
from ridegain.operators.ordering import get_first_per_group
from ridegain.operators.programs import PROGRAM_USER, with_program
from ridegain.operators.rides import TAG_COLUMNS, business_rides
from ridegain.settings import Settings

PROGRAM_COLUMNS = [*TAG_COLUMNS, "business_program_type_cleaned", "bp_activated_at"]
MOST_USED_ALIASES = {column: f"most_used_{column}" for column in PROGRAM_COLUMNS}


def program_usage(rides: DataFrame) -> DataFrame:
    """Count each rider's business rides per program user and type. Null tags form their own groups."""
    return (
        business_rides(rides)
        .groupBy("rider_id", *TAG_COLUMNS)
        .agg(F.count("*").alias("count_rides"))
    )


def get_dominant_programs(usage: DataFrame) -> DataFrame:
    """Return each rider's most used program user and type, breaking ties by ascending user ID, then type."""
    return get_first_per_group(
        usage,
        ["rider_id"],
        [-F.col("count_rides"), *TAG_COLUMNS],
        carry=["count_rides"],
    )


def first_business_rides(rides: DataFrame, since: date) -> DataFrame:
    """Return each rider's earliest request time among valid business rides loaded since the given date."""
    valid_rides = rides.filter(loaded_since(since) & is_valid_business_ride())
    return valid_rides.groupBy("rider_id").agg(
        F.min("requested_at").alias("user_first_bp_activated_at")
    )


def rider_profiles(
    usage: DataFrame,
    first_rides: DataFrame,
    riders: DataFrame,
    directory: DataFrame,
    settings: Settings,
    probe: SkewProbe,
) -> DataFrame:
    """Return the most used program, first business ride and segments of each rider in both `usage` and `riders`."""
    matched_riders = (
        get_dominant_programs(usage)
        .join(
            riders.select("rider_id", F.col("signup_at").alias("signed_up_at")),
            "rider_id",
        )
        .join(first_rides, "rider_id", "left")
    )
    return (
        with_program(
            matched_riders,
            directory,
            settings.program_types_since,
            spread_by="rider_id",
            probe=probe,
        )
        .withColumnsRenamed(MOST_USED_ALIASES)
        .withColumn(
            "user_type",
            user_type("user_first_bp_activated_at", "signed_up_at", settings.launch),
        )
        .withColumn(
            "sub_user_type",
            sub_user_type("user_type", "most_used_business_program_type_cleaned"),
        )
    )


def with_creation_time(
    profiles: DataFrame, creation_times: DataFrame, probe: SkewProbe
) -> DataFrame:
    """Add the creation time of each rider's most used program user."""
    aliases = MOST_USED_ALIASES | {"created_at": "most_used_bp_created_at"}
    creation_lookup = creation_times.withColumnsRenamed(aliases)
    return lookup_join(
        profiles,
        creation_lookup,
        aliases[PROGRAM_USER],
        spread_by="rider_id",
        probe=probe,
    )


def with_profiles(
    rides: DataFrame, profiles: DataFrame, launch: date, probe: SkewProbe | None = None
) -> DataFrame:
    """Inner join rides to rider profiles and add the ride date, ride week and launch flags."""
    return lookup_join(
        rides, profiles, "rider_id", "inner", spread_by="ride_id", probe=probe
    ).withColumns(
        {
            "ds": utc_date("requested_at"),
            RIDE_WEEK: utc_week("requested_at"),
            "has_signed_up_after_launch": is_after_launch("signed_up_at", launch),
            "has_requested_after_launch": is_after_launch("requested_at", launch),
        }
    )


def with_ride_program(
    rides: DataFrame, directory: DataFrame, types_since: date, probe: SkewProbe
) -> DataFrame:
    """Add the `with_program` columns to rides already joined to rider profiles.

    The profile already describes the most used program, so only rides on other programs need a lookup.
    """
    is_most_used = F.struct(*TAG_COLUMNS) == F.struct(
        *(F.col(MOST_USED_ALIASES[tag]).alias(tag) for tag in TAG_COLUMNS)
    )
    # A single expression prevents predicate pushdown below the profile join, so both branches reuse that shuffle.
    needs_lookup = F.when(~is_most_used, F.col(PROGRAM_USER)).isNotNull()
    from_lookup = with_program(
        rides.filter(needs_lookup),
        directory,
        types_since,
        spread_by="ride_id",
        probe=probe,
    )

    fallback_type = clean_program_type(
        "business_program_type", "bp_activated_at", "bp_rewards_eligible", types_since
    )
    cleaned_type = F.when(
        is_most_used, F.col("most_used_business_program_type_cleaned")
    ).otherwise(fallback_type)
    without_lookup = (
        rides.filter(~needs_lookup)
        .withColumn(
            "bp_activated_at", F.when(is_most_used, F.col("most_used_bp_activated_at"))
        )
        .withColumn("bp_rewards_eligible", F.lit(None).cast("string"))
        .withColumn("business_program_type_cleaned", cleaned_type)
    )
    return without_lookup.select(*from_lookup.columns).unionByName(from_lookup)


def home_regions(rides: DataFrame) -> DataFrame:
    """Return each rider's most frequent business ride region, breaking ties by ascending region name."""
    rides_with_region = business_rides(rides).filter(
        F.col("ride_request_region").isNotNull()
    )
    region_counts = rides_with_region.groupBy(
        "rider_id", F.col("ride_request_region").alias("home_region")
    ).count()
    return get_first_per_group(
        region_counts, ["rider_id"], order_by=[-F.col("count"), "home_region"]
    )
