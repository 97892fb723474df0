"""Streaming jobs that run until all available source data has been processed.

When `output_dir` is set, subsequent calls resume from the job's checkpoint and read only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.settings import DEFAULTS, Settings
from ridegain.streaming import entities, ledger, rides, weeks
from ridegain.study import Study


def stream_ride_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the ride log into a deduplicated table of valid, complete rides."""
    ingested_rides = rides.ride_ingest(Study(spark, data_dir, settings)).catch_up()
    return ingested_rides.filter(F.col("status") == rides.STORED).drop(
        "status", "ride_month"
    )


def stream_enterprise_ride_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match business rides to their enterprise records, regardless of arrival order."""
    return rides.enterprise_matches(Study(spark, data_dir, settings)).catch_up()


def stream_weekly_region_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update weekly ride and rider counts per region, including late-arriving rides."""
    return weeks.region_weeks(Study(spark, data_dir, settings)).catch_up()


def stream_weekly_incremental_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each segment's observed and incremental ride counts between report runs."""
    return ledger.incremental_weeks(Study(spark, data_dir, settings)).catch_up()


def stream_first_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect each rider's first business ride, and update it if an earlier ride arrives late."""
    return entities.first_activations(Study(spark, data_dir, settings)).catch_up()


def stream_program_user_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each program user's creation time and latest event."""
    return entities.program_user_states(Study(spark, data_dir, settings)).catch_up()
