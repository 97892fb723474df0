"""Post-launch ride counts for managed riders, by week and segment."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import (
    RIDE_WEEK,
    WEEK,
    monday_of,
    utc_midnight,
    utc_week,
    week_end,
    within_days,
)
from ridegain.functions.rules import (
    MANAGED,
    NEW_NP,
    NEW_PP,
    PRE_EXISTING,
    USER_TYPES,
    loaded_since,
)
from ridegain.operators.joins import union_all
from ridegain.operators.series import running_total, build_week_spine
from ridegain.settings import Settings


def filter_managed(rides: DataFrame) -> DataFrame:
    """Keep the rides of riders whose most used program is managed."""
    return rides.filter(F.col("most_used_business_program_type_cleaned") == MANAGED)


def _filter_segment_rides(
    fact: DataFrame, launch: date, activated_by: Column | date
) -> DataFrame:
    segment = F.col("user_type")
    is_activated = F.col("most_used_bp_activated_at").between(
        utc_midnight(launch), utc_midnight(activated_by)
    )
    is_included = (segment == PRE_EXISTING) | (
        segment.isin(NEW_PP, NEW_NP) & is_activated
    )
    return fact.filter(is_included).withColumn(WEEK, F.col(RIDE_WEEK))


def get_segment_rides(
    fact: DataFrame, launch: date, last_week: date = date.max
) -> DataFrame:
    """Return qualifying post-launch rides with their week, before filtering to managed riders.

    A new rider's rides qualify if their most used program was activated between the launch and the
    start of that week's Sunday. An activation later that Sunday takes effect the following week.
    """
    return _filter_segment_rides(
        fact.filter(F.col(RIDE_WEEK).between(launch, last_week)),
        launch,
        week_end(RIDE_WEEK),
    )


def counted_rides(fact: DataFrame, settings: Settings) -> DataFrame:
    """Return the rides included in the report, with their week, from launch through the report end date."""
    return filter_managed(
        get_segment_rides(fact, settings.launch, settings.report_start)
    )


def window_rides(fact: DataFrame, launch: date, start: date, end: date) -> DataFrame:
    """Return managed riders' rides in an inclusive date range, with their week.

    A new rider qualifies for the whole range if they were activated between the launch and 00:00 UTC on `end`.
    """
    in_window = F.col(RIDE_WEEK).between(monday_of(start), end) & F.col("ds").between(
        start, end
    )
    return filter_managed(
        _filter_segment_rides(fact.filter(in_window), launch, activated_by=end)
    )


def count_window_rides(
    fact: DataFrame, launch: date, start: date, end: date
) -> DataFrame:
    """Count `window_rides` per segment and week, adding segment totals and each week's `days_covered`."""
    counts = fill_missing_weeks(
        count_weekly_rides(window_rides(fact, launch, start, end)),
        monday_of(start),
        end,
    )
    days_covered = (
        F.datediff(F.least(week_end(WEEK), F.lit(end)), F.greatest(WEEK, F.lit(start)))
        + 1
    )
    total = F.sum("num_rides").over(Window.partitionBy("user_type"))
    return counts.select(
        "user_type",
        WEEK,
        days_covered.alias("days_covered"),
        "num_rides",
        total.alias("window_rides"),
    )


def count_weekly_rides(rides: DataFrame) -> DataFrame:
    """Count rides per week and segment. The fact table has one row per ride, so no distinct count is needed."""
    return rides.groupBy(WEEK, "user_type").agg(F.count("*").alias("num_rides"))


def segment_weeks(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one row per segment and week from `start` (a Monday) through `end`, inclusive."""
    return build_week_spine(spark, start, end).withColumn(
        "user_type", F.explode(F.lit(list(USER_TYPES)))
    )


def fill_missing_weeks(counts: DataFrame, start: date, end: date) -> DataFrame:
    """Zero-fill each segment's missing weeks in the date range and add the running total `cum_rides`."""
    zero_counts = segment_weeks(counts.sparkSession, start, end).withColumn(
        "num_rides", F.lit(0)
    )
    return (
        zero_counts.unionByName(counts.select(*zero_counts.columns))
        .groupBy(WEEK, "user_type")
        .agg(F.sum("num_rides").alias("num_rides"))
        .withColumn("cum_rides", running_total("num_rides", by=["user_type"]))
    )


def count_by_arrival(
    report_rides: DataFrame, ride_log: DataFrame, settings: Settings
) -> DataFrame:
    """Return weekly counts with `on_time_rides`, which excludes late-arriving rides loaded after the week's Sunday."""
    is_late = F.col("ds").cast("date") > week_end(utc_week("requested_at"))
    in_report = within_days("requested_at", settings.launch, settings.report_end)
    late_ride_ids = (
        ride_log.filter(loaded_since(settings.ride_cutoff) & in_report & is_late)
        .select("ride_id")
        .distinct()
    )
    return (
        report_rides.join(
            late_ride_ids.withColumn("is_late", F.lit(True)), "ride_id", "left"
        )
        .groupBy(WEEK, "user_type")
        .agg(
            F.count("*").alias("num_rides"),
            F.count_if(F.isnull("is_late")).alias("on_time_rides"),
        )
    )


def compute_revisions(snapshots: Mapping[date, DataFrame]) -> DataFrame:
    """Union weekly count snapshots keyed by as-of date and add each count's change from the previous snapshot."""
    dated_snapshots = (
        counts.select(F.lit(as_of).alias("known_at"), "user_type", WEEK, "num_rides")
        for as_of, counts in snapshots.items()
    )
    previous_count = F.lag("num_rides").over(
        Window.partitionBy("user_type", WEEK).orderBy("known_at")
    )
    return union_all(dated_snapshots).withColumn(
        "revision", F.col("num_rides") - previous_count
    )
