"""Seasonality queries: the seasonal profile, target pacing and seasonally adjusted rides."""

from pyspark.sql import DataFrame, SparkSession

from ridegain.operators import seasonality
from ridegain.plans.report import incrementality_report_linear
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.warehouse import Warehouse
from ridegain.study import Study


def seasonal_share_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute and export the share of business rides by week of year over `settings.season_years`."""
    study = Study(spark, data_dir, settings)
    profile = seasonality.compute_seasonal_profile(
        study.warehouse.read("rides"), settings
    )
    first_year, last_year = settings.season_years
    count_column = f"year_{first_year % 100:02d}_{last_year % 100:02d}_weekly_rides"
    profile_csv = study.outputs.seasonal_profile_csv(count_column)
    return profile_csv.replace(profile.withColumnRenamed("weekly_rides", count_column))


def seasonal_target_pacing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate the ride target across a year using the seasonal profile, and track progress against it."""
    profile = seasonality.compute_seasonal_profile(
        Warehouse(spark, data_dir).read("rides"), settings
    )
    return seasonality.compute_target_pacing(
        incrementality_report_linear(spark, data_dir, settings), profile, settings
    )


def seasonally_adjusted_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Seasonally adjust each region's weekly business rides so that weeks around the launch are comparable."""
    rides = Warehouse(spark, data_dir).read("rides")
    return seasonality.seasonally_adjust_rides(
        rides, seasonality.compute_seasonal_profile(rides, settings), settings
    )
