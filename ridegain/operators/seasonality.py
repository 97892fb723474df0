"""Seasonal profile, target pacing and seasonal adjustment of business rides."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, utc_week, within_days
from ridegain.functions.rules import is_valid_business_ride
from ridegain.operators.rides import deduplicate_rides
from ridegain.operators.series import running_total, build_week_spine
from ridegain.settings import Settings

WEEKS_PER_YEAR = 52


def _season_week() -> Column:
    """Return the ISO week number, mapping week 53 to week 52."""
    return F.least(F.weekofyear(WEEK), F.lit(WEEKS_PER_YEAR))


def _first_monday(iso_year: int) -> date:
    return date.fromisocalendar(iso_year, 1, 1)


def _get_business_rides(rides: DataFrame, start: date, end: date) -> DataFrame:
    period_rides = rides.filter(
        is_valid_business_ride() & within_days("requested_at", start, end)
    )
    return deduplicate_rides(period_rides).withColumn(WEEK, utc_week("requested_at"))


def _with_profile(weeks: DataFrame, profile: DataFrame) -> DataFrame:
    return weeks.withColumn("ride_week", _season_week()).join(
        F.broadcast(profile), "ride_week", "left"
    )


def compute_seasonal_profile(rides: DataFrame, settings: Settings) -> DataFrame:
    """Compute the business ride count and share of the total for weeks 1-52 across `settings.season_years`."""
    first_year, last_year = settings.season_years
    last_day = _first_monday(last_year + 1) - timedelta(days=1)
    season_rides = _get_business_rides(rides, _first_monday(first_year), last_day)
    week_spine = rides.sparkSession.range(1, WEEKS_PER_YEAR + 1, numPartitions=1)
    return (
        season_rides.select(_season_week().alias("ride_week"), "ride_id")
        .unionByName(
            week_spine.select(F.col("id").cast("int").alias("ride_week")),
            allowMissingColumns=True,
        )
        .groupBy("ride_week")
        .agg(F.count("ride_id").alias("weekly_rides"))
        .withColumn(
            "pct_of_total",
            F.try_divide("weekly_rides", F.sum("weekly_rides").over(Window.orderBy())),
        )
    )


def compute_target_pacing(
    report: DataFrame, profile: DataFrame, settings: Settings
) -> DataFrame:
    """Allocate the annual target to weeks using the seasonal profile and compare reported progress against it."""
    last_week = settings.launch + timedelta(weeks=WEEKS_PER_YEAR - 1)
    return (
        _with_profile(
            build_week_spine(report.sparkSession, settings.launch, last_week), profile
        )
        .select(
            WEEK, (settings.target_rides * F.col("pct_of_total")).alias("weekly_target")
        )
        .withColumn("cum_target", running_total("weekly_target"))
        .join(report.select(WEEK, "cum_total_incre_rides"), WEEK, "left")
        .withColumn("pace", F.try_divide("cum_total_incre_rides", "cum_target"))
        .withColumn("projected_total", F.col("pace") * settings.target_rides)
    )


def seasonally_adjust_rides(
    rides: DataFrame, profile: DataFrame, settings: Settings
) -> DataFrame:
    """Divide each region's weekly business ride count by the seasonal index, for weeks after the season years."""
    recent_rides = _get_business_rides(
        rides, _first_monday(settings.season_years[1] + 1), settings.report_end
    )
    weekly_counts = recent_rides.groupBy("ride_request_region", WEEK).agg(
        F.count("*").alias("num_rides")
    )
    return (
        _with_profile(weekly_counts, profile)
        .select(
            *weekly_counts.columns,
            (WEEKS_PER_YEAR * F.col("pct_of_total")).alias("seasonal_index")
        )
        .withColumn("adjusted_rides", F.try_divide("num_rides", "seasonal_index"))
    )
