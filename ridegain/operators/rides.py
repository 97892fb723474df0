"""Select the rides and riders in the study population.

Every source is deduplicated to one row per ride before it is joined. This combines duplicates on the map
side, prevents join fan-out, and leaves both sides of the join partitioned by `ride_id`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.rules import is_valid_ride, loaded_since
from ridegain.operators.joins import lookup_join

RIDE_COLUMNS = [
    "rider_id",
    "ride_id",
    "requested_at",
    "ride_request_region",
    "is_business_ride",
]
TAG_COLUMNS = ["business_program_user_id", "business_program_type"]


def deduplicate_rides(rides: DataFrame) -> DataFrame:
    """Deduplicate the ride log by `ride_id`. Rows with the same ID are assumed to be copies."""
    return rides.dropDuplicates(["ride_id"])


def filter_valid_ride_records(rides: DataFrame, since: date) -> DataFrame:
    """Keep valid rides loaded since the given date with a non-null `is_business_ride`, including duplicates."""
    valid_rides = rides.filter(
        loaded_since(since) & is_valid_ride() & F.col("is_business_ride").isNotNull()
    )
    return valid_rides.select(*RIDE_COLUMNS)


def enterprise_ride_ids(enterprise_rides: DataFrame, since: date) -> DataFrame:
    """Return the distinct enterprise ride IDs loaded since the given date, regardless of status."""
    return enterprise_rides.filter(loaded_since(since)).select("ride_id").distinct()


def with_confirmation(rides: DataFrame, enterprise_ids: DataFrame) -> DataFrame:
    """Add `is_confirmed`: true for rides with a matching enterprise record, otherwise null."""
    return rides.join(
        enterprise_ids.withColumn("is_confirmed", F.lit(True)), "ride_id", "left"
    )


def confirmed_rides(rides: DataFrame, enterprise_ids: DataFrame) -> DataFrame:
    """Keep all personal rides, plus the business rides that have a matching enterprise record."""
    flagged_rides = with_confirmation(rides, enterprise_ids)
    return flagged_rides.filter(
        ~F.col("is_business_ride") | F.col("is_confirmed")
    ).select(*rides.columns)


def program_tags(program_rides: DataFrame, since: date) -> DataFrame:
    """Return one program user and type per ride, taking the minimum of each column independently."""
    recent_rides = program_rides.filter(loaded_since(since))
    return recent_rides.groupBy("ride_id").agg(
        *(F.min(column).alias(column) for column in TAG_COLUMNS)
    )


def business_rides(rides: DataFrame) -> DataFrame:
    """Keep business rides with a non-null `rider_id`."""
    return rides.filter(F.col("is_business_ride") & F.col("rider_id").isNotNull())


def eligible_riders(confirmed: DataFrame) -> DataFrame:
    """Return the riders with at least one confirmed business ride, along with their business ride counts."""
    return (
        business_rides(confirmed)
        .groupBy("rider_id")
        .agg(F.count("*").alias("business_rides"))
    )


def filter_by_riders(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Keep rides whose `rider_id` appears in `riders`."""
    return lookup_join(
        rides, riders.select("rider_id"), "rider_id", "left_semi", spread_by="ride_id"
    )


def union_rider_rides(confirmed: DataFrame, eligible_riders: DataFrame) -> DataFrame:
    """Union all confirmed business rides with the personal rides of eligible riders."""
    personal_rides = filter_by_riders(
        confirmed.filter(~F.col("is_business_ride")), eligible_riders
    )
    return (
        confirmed.filter("is_business_ride")
        .unionByName(personal_rides)
        .select(*RIDE_COLUMNS, *TAG_COLUMNS)
    )
