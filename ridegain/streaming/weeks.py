"""Streaming job that maintains weekly counts per region."""

from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, utc_week
from ridegain.functions.rules import is_valid_ride
from ridegain.streaming.repeats import deduplicate_stream
from ridegain.streaming.sinks import StreamJob, build_upsert_job
from ridegain.study import Study

REGION_WEEKS_SCHEMA = """
    starting_week_date date, ride_request_region string, business_rides bigint, personal_rides bigint,
    active_riders bigint
"""


def region_weeks(study: Study) -> StreamJob:
    """Build a job that maintains exact distinct ride and rider counts per week and region.

    Each ride is exploded into a ride ID row and a rider ID row, which are deduplicated and counted. The state
    is therefore one small entry per ID, partitioned by ID, rather than a set of riders per region.
    """
    keys = [WEEK, "ride_request_region"]
    purpose = F.when(F.col("is_business_ride"), "business_rides").otherwise(
        "personal_rides"
    )
    ids = F.create_map(
        purpose, F.col("ride_id"), F.lit("active_riders"), F.col("rider_id")
    )
    measures = ("business_rides", "personal_rides", "active_riders")
    exploded_ids = (
        study.warehouse.stream("rides")
        .filter(is_valid_ride())
        .dropna(subset=["requested_at", "is_business_ride"])
        .select(
            utc_week("requested_at").alias(WEEK),
            "ride_request_region",
            F.explode(ids).alias("measure", "id"),
        )
        .dropna(subset="id")
    )
    distinct_ids = deduplicate_stream(exploded_ids, exploded_ids.columns)
    counts = distinct_ids.groupBy(*keys).agg(
        *(F.count_if(F.col("measure") == name).alias(name) for name in measures)
    )
    return build_upsert_job(
        counts, study.outputs.table("region_weeks", REGION_WEEKS_SCHEMA, keys=keys)
    )
