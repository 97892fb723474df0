"""Data quality checks for the report's sources, definitions and stability."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.functions.calendar import utc_date
from ridegain.jobs.forecasts import load_or_fit_models
from ridegain.models import autoregressive, linear
from ridegain.operators import activations, audits, incrementality, lifts, weekly_rides
from ridegain.operators.activations import BY_TYPE
from ridegain.session import run_concurrently
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.scratch import stage
from ridegain.sources.warehouse import SCHEMAS, Warehouse
from ridegain.study import Study


def source_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report row counts, date ranges and missing days for the ride fact table and each source with a `ds` column."""
    study = Study(spark, data_dir, settings)
    sources = {
        name: study.warehouse.read(name)
        for name, columns in SCHEMAS.items()
        if "ds" in columns
    }
    fact_dates = study.fact_rides().select(utc_date("requested_at").alias("ds"))
    return audits.audit_freshness({**sources, "ride_fact": fact_dates})


def late_arrival_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each source's load delay in days to determine when a reported week is final."""
    warehouse = Warehouse(spark, data_dir)
    return audits.compute_load_delays(
        {table: warehouse.read(table) for table in audits.EVENT_TIME_COLUMNS}
    )


def ride_exclusion_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all rides by load month and fact table filter outcome, and quarantine excluded rides since the cutoff."""
    study = Study(spark, data_dir, settings)
    read = study.warehouse.read
    outcome = F.col("outcome")
    outcomes = audits.classify_ride_outcomes(
        read("rides"), read("enterprise_rides"), read("riders"), settings.ride_cutoff
    )
    study.outputs.dropped_rides().replace(
        outcomes.filter(~outcome.isin(audits.BEFORE_CUTOFF, audits.KEPT))
    )
    monthly_outcomes = outcomes.groupBy(
        F.trunc("load_date", "month").alias("load_month"), outcome
    )
    return monthly_outcomes.agg(F.count("*").alias("num_rides"))


def enterprise_ride_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the ride log with the enterprise log and return mismatched rides with their discrepancies."""
    warehouse = Warehouse(spark, data_dir)
    return audits.reconcile(warehouse.read("rides"), warehouse.read("enterprise_rides"))


def join_key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure unmatched rows and fan-out for each join between source tables."""
    warehouse = Warehouse(spark, data_dir)
    table_names = {
        table
        for join in audits.JOIN_RELATIONSHIPS
        for table in (join.left_table, join.right_table)
    }
    return audits.audit_joins({table: warehouse.read(table) for table in table_names})


def lift_entry_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify manually entered lifts as current, duplicate, restated or invalid."""
    return lifts.audit_entries(Warehouse(spark, data_dir).read("lift_entries"))


def report_input_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the missing lifts and shares that exclude a week from the report's running total, for each `model`."""
    study = Study(spark, data_dir, settings)
    counts = stage(study.weekly_rides(), "weekly-rides")
    lift_lookup = study.lifts()
    series = study.activation_series

    def find_gaps(model: str, predictions: DataFrame) -> DataFrame:
        excess = incrementality.compute_excess_activations(
            predictions, BY_TYPE, settings.launch
        )
        return incrementality.find_missing_inputs(counts, lift_lookup, excess).select(
            F.lit(model).alias("model"), "*"
        )

    linear_gaps = find_gaps("linear", linear.predict(series, BY_TYPE, settings.launch))
    return linear_gaps.union(
        find_gaps(
            "ar",
            autoregressive.predict(
                series, load_or_fit_models(study), BY_TYPE, settings.launch
            ),
        )
    )


def segment_definition_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate the signup-based and first-ride-based definitions of NP and PP to measure their agreement."""
    study = Study(spark, data_dir, settings)
    return activations.compare_definitions(
        study.rider_rides(), study.latest_activations()
    )


def model_history_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare launch-time and current snapshots of pre-launch activations to detect changes in the training data."""
    study = Study(spark, data_dir, settings)
    study_at_launch = study.as_of(settings.launch - timedelta(days=1))
    snapshots = run_concurrently(
        spark, study_at_launch.activation_matrix, study.activation_matrix
    )
    return activations.compare_histories(
        *(matrix.filter(F.col("week") < settings.launch) for matrix in snapshots)
    )


def report_vintages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly ride counts as of earlier Sundays, along with their subsequent revisions."""
    study = Study(spark, data_dir, settings)
    as_of_dates = [
        settings.report_end - timedelta(weeks=age) for age in settings.vintage_ages
    ]
    as_of_dates = [
        as_of_date for as_of_date in as_of_dates if as_of_date > settings.launch
    ]

    def count_rides_as_of(as_of_date: date) -> DataFrame:
        return study.as_of(
            as_of_date, run_date=as_of_date + timedelta(days=1)
        ).weekly_rides()

    vintages = run_concurrently(
        spark, *(partial(count_rides_as_of, as_of_date) for as_of_date in as_of_dates)
    )
    return weekly_rides.compute_revisions(dict(zip(as_of_dates, vintages, strict=True)))
