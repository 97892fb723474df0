"""Streaming jobs that write ride-level records."""

from pyspark.sql import functions as F

from ridegain.functions.calendar import utc_date
from ridegain.functions.rules import is_valid_business_ride, is_valid_ride, loaded_since
from ridegain.streaming.repeats import deduplicate_stream
from ridegain.streaming.sinks import StreamJob, build_append_job
from ridegain.study import Study

STORED = "stored"
QUARANTINED = "quarantined"


def ride_ingest(study: Study) -> StreamJob:
    """Build a job that appends each valid ride once, quarantining those with a null rider, time or purpose.

    Stored and quarantined rides are the two `status` partitions of one table, so the source is read
    once and both are written in the same commit. Each status is further partitioned by ride month.
    """
    is_incomplete = (
        F.isnull("rider_id") | F.isnull("requested_at") | F.isnull("is_business_ride")
    )
    valid_rides = study.warehouse.stream("rides").filter(is_valid_ride())
    rides = valid_rides.select(
        "ride_id",
        "rider_id",
        "requested_at",
        "ride_request_region",
        "is_business_ride",
        "rider_payment_usd",
        utc_date("requested_at").alias("ride_date"),
        F.col("ds").cast("date").alias("load_date"),
        F.when(is_incomplete, QUARANTINED).otherwise(STORED).alias("status"),
        F.trunc(utc_date("requested_at"), "month").alias("ride_month"),
    )
    return build_append_job(
        deduplicate_stream(rides, ["ride_id"]),
        study.outputs,
        "ingested_rides",
        ["status", "ride_month"],
    )


def enterprise_matches(study: Study) -> StreamJob:
    """Build a job that appends each (business ride, organisation) pair once both streams have delivered it.

    Both sides are deduplicated before the stream-stream join, so its state holds one row per ride or pair.
    """
    is_recent = loaded_since(study.settings.ride_cutoff)
    rides = study.warehouse.stream("rides").filter(is_recent & is_valid_business_ride())
    rides = deduplicate_stream(
        rides.select("ride_id", "rider_id", "requested_at"), ["ride_id"]
    )
    enterprise_rides = (
        study.warehouse.stream("enterprise_rides")
        .filter(is_recent)
        .select("ride_id", "org_id")
    )
    matches = deduplicate_stream(enterprise_rides, enterprise_rides.columns).join(
        rides, "ride_id"
    )
    return build_append_job(matches, study.outputs, "enterprise_matches")
