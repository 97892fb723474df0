"""Rider behaviour queries, using exact aggregations or sketch-based approximations."""

from pyspark.sql import DataFrame, SparkSession

from ridegain.operators import behaviour, programs, sketches
from ridegain.plans.population import rider_first_activation
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.warehouse import Warehouse
from ridegain.study import Study


def business_personal_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare business and personal rides per segment and week to check for substitution."""
    return behaviour.compute_business_personal_mix(
        Study(spark, data_dir, settings).rider_rides()
    )


def activation_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly retention for rider cohorts defined by the week of their first business ride."""
    return behaviour.compute_cohort_retention(
        Warehouse(spark, data_dir).read("rides"), settings
    )


def program_activation_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how many newly created program users take a first business ride, and how soon."""
    study = Study(spark, data_dir, settings)
    creation_times = programs.get_creation_times(
        study.warehouse.read("program_user_events"), settings.event_cutoff
    )
    return programs.compute_activation_funnel(
        creation_times, study.population.program_activations(), settings.ride_cutoff
    )


def program_switch_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count riders' weekly switches between program types, which distort the counterfactual."""
    return behaviour.count_program_switches(
        Study(spark, data_dir, settings).program_rides()
    )


def approx_active_riders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate weekly, four-week and cumulative distinct business riders per region."""
    return sketches.estimate_active_riders(Warehouse(spark, data_dir).read("rides"))


def approx_payment_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate payment quantiles per region around the launch to check whether incremental rides are cheaper."""
    return sketches.estimate_payment_quantiles(
        Warehouse(spark, data_dir).read("rides"), settings
    )


def approx_activation_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly quantiles of the hours from signup to first business ride."""
    first_rides = rider_first_activation(spark, data_dir, settings)
    return sketches.estimate_activation_delays(
        first_rides, Warehouse(spark, data_dir).read("riders")
    )


def approx_heavy_riders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find heavy hitters: shared or outlier accounts with at least 0.1% of a year's rides."""
    return sketches.find_heavy_riders(Warehouse(spark, data_dir).read("rides"))
