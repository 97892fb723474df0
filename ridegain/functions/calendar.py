"""UTC date and ISO week helpers, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Week start date (Monday) column, shared by all weekly ride tables.
WEEK = "starting_week_date"
# Partition column of the ride fact table; holds the same week start date.
RIDE_WEEK = "ride_week"

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

Day = Column | str | date
Instant = Column | str


def _to_day_column(day: Day) -> Column | str:
    return F.lit(day) if isinstance(day, date) else day


def utc_date(timestamp_col: Instant) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp_col: Instant) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp_col), "week")


def utc_midnight(day: Day) -> Column:
    """Return the start-of-day timestamp for a date in UTC."""
    return F.timestamp_seconds(
        F.unix_date(_to_day_column(day)).cast("long") * SECONDS_PER_DAY
    )


def on_or_before(timestamp_col: str, end_date: date) -> Column:
    """Check whether a timestamp falls on or before a UTC date. Supports Parquet predicate pushdown."""
    return F.col(timestamp_col) < utc_midnight(end_date + timedelta(days=1))


def within_days(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp's UTC date is between `start_date` and `end_date`, inclusive."""
    return (F.col(timestamp_col) >= utc_midnight(start_date)) & on_or_before(
        timestamp_col, end_date
    )


def monday_of(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(days=day.weekday())


def week_end(week_start: Day) -> Column:
    """Return the Sunday that ends a week, given its Monday."""
    return F.date_add(_to_day_column(week_start), 6)


def add_weeks(day: Day, num_weeks: Column | int) -> Column:
    """Add a number of weeks to a date."""
    return F.date_add(_to_day_column(day), num_weeks * 7)


def weeks_between(start: Day, end: Day) -> Column:
    """Return the number of weeks from `start` to `end`, rounded down, so the day before `start` gives -1."""
    return F.floor(F.datediff(_to_day_column(end), _to_day_column(start)) / 7).cast(
        "int"
    )


def iso_labels(day: Day) -> dict[str, Column]:
    """Return the ISO 8601 `week_num` and `year_num`, so weeks are never split at a year boundary."""
    return {
        "week_num": F.weekofyear(_to_day_column(day)),
        "year_num": F.extract(F.lit("YEAROFWEEK"), _to_day_column(day)),
    }


def hours_between(start: Instant, end: Instant) -> Column:
    """Return the elapsed time in fractional hours, negative if `end` precedes `start`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
