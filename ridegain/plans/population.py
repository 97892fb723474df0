"""Study population queries, covering each step from the raw tables to the ride fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.functions.calendar import RIDE_WEEK
from ridegain.jobs.publishing import publish_outputs
from ridegain.jobs.ride_fact import refresh_ride_fact, store_ride_fact
from ridegain.operators import program_rules, programs, riders, rides
from ridegain.settings import DEFAULTS, Settings
from ridegain.study import Study


def eligible_riders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return riders with a finished, paid, non-concierge business ride since the cutoff."""
    return rides.eligible_riders(
        Study(spark, data_dir, settings).population.confirmed_rides()
    )


def ride_program_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve duplicate and conflicting tags to one program user and type per ride."""
    return Study(spark, data_dir, settings).population.program_tags()


def rider_ride_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union business rides and the same riders' personal rides since the cutoff, with their program tags."""
    return Study(spark, data_dir, settings).population.ride_union()


def dominant_program(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each rider's most used business program."""
    usage = riders.program_usage(
        Study(spark, data_dir, settings).population.tagged_rides()
    )
    return riders.get_dominant_programs(usage).withColumnsRenamed(
        riders.MOST_USED_ALIASES
    )


def program_first_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time and organisation of each program user's first finished business ride."""
    return Study(spark, data_dir, settings).population.program_activations()


def rider_first_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each eligible rider's first business ride in the extended ride history."""
    population = Study(spark, data_dir, settings).population
    eligible_ids = rides.eligible_riders(population.confirmed_rides()).select(
        "rider_id"
    )
    return eligible_ids.join(population.first_business_rides(), "rider_id", "left")


def program_type_cleaning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each (program user, raw type) pair as managed, organic or pre-btp, and count its rides."""
    population = Study(spark, data_dir, settings).population
    tag_counts = (
        population.ride_union()
        .groupBy(*rides.TAG_COLUMNS)
        .agg(F.count("*").alias("num_rides"))
    )
    cleaned_tags = population.with_program(
        tag_counts, spread_by="business_program_type"
    )
    return cleaned_tags.select(
        *rides.TAG_COLUMNS, "business_program_type_cleaned", "num_rides"
    )


def rider_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each rider as pre-existing, new to business rides or new to the platform, and as managed or organic."""
    profiles = Study(spark, data_dir, settings).population.rider_profiles()
    program_type_column = "most_used_business_program_type_cleaned"
    return profiles.select(
        "rider_id",
        "user_first_bp_activated_at",
        program_type_column,
        "user_type",
        "sub_user_type",
    )


def program_user_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each program user's creation and last update times."""
    events = Study(spark, data_dir, settings).warehouse.read("program_user_events")
    return programs.summarise_lifecycles(events, settings.event_cutoff)


def ride_fact_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the fact table: one row per ride by a business rider, with programs, activations and segments.

    All downstream analyses depend on this table. The stored table is overwritten only if there are no duplicate
    rides, and the date range is logged to help detect stale sources.
    """
    study = Study(spark, data_dir, settings)
    table = study.outputs.ride_fact()
    store_ride_fact(study.population, table)
    publish_outputs(study)
    return table.read().drop(RIDE_WEEK)


def ride_fact_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the ride fact table with new and late-arriving rows, and return the changed rides.

    If the table does not exist, it is first initialised from the rows loaded before the report week.
    """
    study = Study(spark, data_dir, settings)
    table = study.outputs.ride_fact()
    if not table.exists():
        store_ride_fact(
            study.as_of(settings.report_start - timedelta(days=1)).population, table
        )
    changes = refresh_ride_fact(study)
    publish_outputs(study)
    return changes


def rider_program_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the SCD Type 2 history of each rider's most used program for point-in-time classification.

    The fact table classifies riders using all their rides, including later ones. Here each row applies from
    `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the current row.
    """
    study = Study(spark, data_dir, settings)
    return study.outputs.program_history().replace(
        program_rules.program_history(study.program_rides())
    )
