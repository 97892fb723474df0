"""Maintenance of the small tables persisted across weekly runs: experiment lifts and segment ledgers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK
from ridegain.jobs import ledgers, lifts
from ridegain.jobs.ride_fact import ensure_ride_fact
from ridegain.operators.weekly_rides import (
    count_by_arrival,
    fill_missing_weeks,
    count_window_rides,
)
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.scratch import stage
from ridegain.study import Study


def _get_first_and_latest_counts(study: Study) -> tuple[DataFrame, DataFrame]:
    """Return the ride counts as of each week's close, and the latest counts including late arrivals."""
    counts = count_by_arrival(
        study.counted_rides(), study.warehouse.read("rides"), study.settings
    )
    latest_counts = stage(counts, "weekly-counts")
    return latest_counts.withColumn("num_rides", F.col("on_time_rides")), latest_counts


def lift_lookup_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append manually entered lifts to the CSV log and return it with a version count per week.

    The CSV is an audit log: invalid and restated entries are retained, and only exact duplicates are dropped.
    """
    study = Study(spark, data_dir, settings)
    lift_log = lifts.append_lifts(study.warehouse.read("lift_entries"), study.outputs)
    return lift_log.withColumn(
        "versions", F.count("*").over(Window.partitionBy("starting_week_date"))
    )


def lift_week_delete(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete the report week's lifts so they can be re-entered, and return the remaining log entries."""
    study = Study(spark, data_dir, settings)
    entries = study.warehouse.read("lift_entries")
    report_week = settings.report_start.isocalendar()
    lifts.append_lifts(entries, study.outputs)
    lifts.delete_lift_week(entries, study.outputs, report_week.week, report_week.year)
    return study.outputs.lift_log_csv().read()


def lift_lookup_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert manually entered lifts into a lookup table with one row per week, and quarantine invalid entries.

    The report joins this lookup, so a restated or invalid entry cannot cause join fan-out.
    """
    study = Study(spark, data_dir, settings)
    return lifts.merge_lifts(study.warehouse.read("lift_entries"), study.outputs)


def segment_ledger_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each week's initial and latest ride counts to the CSV ledger, dropping exact duplicates.

    Covers pre-existing and new PP riders. A week has two rows if late-arriving rides changed its count.
    """
    study = Study(spark, data_dir, settings)
    initial_counts, latest_counts = _get_first_and_latest_counts(study)
    ledgers.append_counts(initial_counts, study.outputs)
    return ledgers.append_counts(latest_counts, study.outputs)


def segment_ledger_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert one ledger row per week and segment, restating counts changed by late-arriving rides."""
    study = Study(spark, data_dir, settings)
    initial_counts, latest_counts = _get_first_and_latest_counts(study)
    ledgers.insert_initial_counts(initial_counts, study.outputs)
    return ledgers.merge_restated_counts(
        fill_missing_weeks(latest_counts, settings.launch, settings.report_end),
        study.outputs,
    )


def picked_window_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the CSV ledger with each managed segment's weekly and total ride counts for a date range.

    The range runs from `settings.window_first_day` to `settings.window_last_day`. Partial weeks count only
    the days within the range.
    """
    study = Study(spark, data_dir, settings)
    ensure_ride_fact(study)
    date_range = settings.window_first_day, settings.window_last_day
    counts = stage(
        count_window_rides(study.stored_fact(), settings.launch, *date_range),
        "window-counts",
    )
    ledgers.append_counts(counts, study.outputs)
    return counts.withColumnRenamed(WEEK, ledgers.LEDGER_WEEK)
