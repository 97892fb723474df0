"""Validate, deduplicate and audit the manually entered log of weekly experiment lifts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, iso_labels

LIFTS = ("pre_existing_rider_lift", "new_rider_pp_lift")

# Strict yyyy-MM-dd. A cast alone would also accept padding, short fields and a time of day.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _is_invalid_lift(lift: Column) -> Column:
    """Flag lifts that are non-finite or at most -1. NaN sorts above infinity, so the same check catches it."""
    return (lift <= -1) | (lift >= float("inf"))


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add the parsed `week` date and a validation failure `reason`, which is null for valid entries."""
    week = F.when(F.col(WEEK).rlike(ISO_DATE), F.col(WEEK).try_cast("date"))
    reason = (
        F.when(week.isNull(), "bad_date")
        .when(F.weekday(week) != 0, "not_monday")
        .when(F.exists(F.array(*LIFTS), _is_invalid_lift), "bad_lift")
    )
    return entries.withColumns({"week": week, "reason": reason})


def get_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the valid entries, with `starting_week_date` parsed as a date."""
    valid_entries = validate_entries(entries).filter(F.col("reason").isNull())
    return valid_entries.select(F.col("week").alias(WEEK), *LIFTS, "entry_id")


def get_entries_as_of_week(entries: DataFrame, last_week: date) -> DataFrame:
    """Return the valid entries logged before the first valid entry for a week after `last_week`."""
    valid_entries = get_valid_entries(entries)
    cutoff_id = (
        valid_entries.filter(F.col(WEEK) > last_week).agg(F.min("entry_id")).first()[0]
    )
    return (
        valid_entries
        if cutoff_id is None
        else valid_entries.filter(F.col("entry_id") < cutoff_id)
    )


def get_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the invalid entries with their raw values and failure reason."""
    return validate_entries(entries).filter(F.col("reason").isNotNull()).drop("week")


def get_latest_per_week(valid_entries: DataFrame) -> DataFrame:
    """Return the latest valid entry for each week. Null lifts are not filled from earlier entries."""
    return (
        valid_entries.groupBy(WEEK)
        .agg(F.max_by(F.struct(*LIFTS, "entry_id"), "entry_id").alias("entry"))
        .withColumns(iso_labels(WEEK))
        .select(WEEK, "week_num", "year_num", "entry.*")
    )


def audit_entries(entries: DataFrame) -> DataFrame:
    """Label each entry with its validation failure reason, or as current, repeated or superseded."""
    current_entries = get_latest_per_week(get_valid_entries(entries)).select(
        F.col(WEEK).alias("week"),
        F.col("entry_id").alias("current_id"),
        F.struct(*LIFTS).alias("current_lifts"),
    )
    status = (
        F.when(F.col("entry_id") == F.col("current_id"), "current")
        .when(F.struct(*LIFTS) == F.col("current_lifts"), "repeated")
        .otherwise("superseded")
    )
    labels = iso_labels("week")
    labels_match = (F.col("week_num") == labels["week_num"]) & (
        F.col("year_num") == labels["year_num"]
    )
    return (
        validate_entries(entries)
        .join(current_entries, "week", "left")
        .select(
            "entry_id",
            F.col("week").alias(WEEK),
            F.coalesce("reason", status).alias("verdict"),
            F.coalesce(labels_match, F.lit(False)).alias("labels_match"),
            F.exists(F.array(*LIFTS), F.isnull).alias("lift_missing"),
        )
    )
