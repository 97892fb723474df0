"""Queries for the weekly incremental rides report and its components."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.functions.calendar import RIDE_WEEK, WEEK, week_end
from ridegain.functions.rules import PRE_EXISTING
from ridegain.jobs.forecasts import load_or_fit_models
from ridegain.jobs.report import run_report
from ridegain.jobs.revisions import revision_breakdown
from ridegain.jobs.weekly_run import describe_outputs, run_week
from ridegain.models import autoregressive
from ridegain.operators import incrementality, program_rules, weekly_rides
from ridegain.operators.activations import BY_TYPE
from ridegain.operators.incrementality import (
    NP_COUNTS,
    NP_COMPONENTS,
    PP_COUNTS,
    PP_COMPONENTS,
    PRE_EXISTING_COUNTS,
    PRE_EXISTING_COMPONENTS,
    WEEK_COLUMNS,
)
from ridegain.operators.lifts import LIFTS
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.scratch import stage
from ridegain.study import Study


def _build_linear_report_inputs(study: Study) -> DataFrame:
    return incrementality.with_lifts_and_shares(
        study.report_weeks(), study.lifts(), study.linear_excess()
    )


def pre_existing_weekly_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly and cumulative ride counts for pre-existing managed riders since the launch."""
    weeks = incrementality.filter_reported_weeks(
        Study(spark, data_dir, settings).report_weeks(), settings
    )
    return weeks.select(*WEEK_COLUMNS, *PRE_EXISTING_COUNTS)


def new_rider_weekly_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly and cumulative ride counts for new managed riders (PP and NP), zero-filling empty weeks."""
    weekly_counts = (
        Study(spark, data_dir, settings)
        .weekly_rides()
        .filter(F.col("user_type") != PRE_EXISTING)
    )
    label_columns = [column for column in WEEK_COLUMNS if column != WEEK]
    return incrementality.with_week_labels(weekly_counts, settings.launch).select(
        "user_type",
        WEEK,
        week_end(WEEK).alias("week_end"),
        *label_columns,
        "num_rides",
        "cum_rides"
    )


def report_window_ride_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each managed segment's rides in the last complete week before the run date."""
    ride_fact = Study(spark, data_dir, settings).rider_rides()
    return weekly_rides.count_window_rides(
        ride_fact, settings.launch, settings.report_start, settings.report_end
    ).select(
        "user_type",
        F.col(WEEK).alias("report_start"),
        week_end(WEEK).alias("report_end"),
        "num_rides",
    )


def segment_week_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each managed segment's weekly rides retrospectively, including new riders' pre-activation weeks."""
    ride_fact = Study(spark, data_dir, settings).rider_rides()
    window_rides = weekly_rides.window_rides(
        ride_fact, settings.launch, settings.launch, settings.report_end
    )
    weekly_counts = incrementality.with_week_labels(
        weekly_rides.count_weekly_rides(window_rides), settings.launch
    )
    return weekly_counts.select(*WEEK_COLUMNS, "user_type", "num_rides")


def pre_existing_incremental_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute incremental rides for pre-existing managed riders from each week's experiment lift."""
    study = Study(spark, data_dir, settings)
    weeks = incrementality.with_lifts(
        incrementality.filter_reported_weeks(study.report_weeks(), settings),
        study.lifts(),
    )
    incremental_rides = incrementality.with_pre_existing_increment(weeks)
    return incremental_rides.select(
        *WEEK_COLUMNS, *PRE_EXISTING_COUNTS, *PRE_EXISTING_COMPONENTS
    )


def new_pp_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split new PP riders' weekly rides into counterfactual and additional rides, with the incremental part of each."""
    weeks = incrementality.with_new_rider_components(
        _build_linear_report_inputs(Study(spark, data_dir, settings))
    )
    share = F.col("pp_share").alias("perc_addl_activations")
    return weeks.select(WEEK, *PP_COUNTS, share, *LIFTS, *PP_COMPONENTS)


def new_np_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split new NP riders' weekly rides into counterfactual and additional rides; the latter are fully incremental."""
    weeks = incrementality.with_new_rider_components(
        _build_linear_report_inputs(Study(spark, data_dir, settings))
    )
    share = F.col("np_share").alias("perc_addl_activations")
    return weeks.select(
        WEEK, *NP_COUNTS, share, "pre_existing_rider_lift", *NP_COMPONENTS
    )


def incrementality_report_linear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the weekly report using the linear model as the counterfactual."""
    return incrementality.weekly_report(
        _build_linear_report_inputs(Study(spark, data_dir, settings)), settings
    )


def weekly_incrementality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the weekly incremental rides report, with cumulative progress against the target.

    Covers the launch through the Sunday before the run date. Refreshes the lift lookup and ride fact table,
    loads the saved models (fitting them if missing), and also exports the forecasts and report as CSV.
    """
    return run_report(Study(spark, data_dir, settings))


def weekly_incrementality_unrounded(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the report with fractional ride counts so that small effects are not lost to rounding."""
    return run_report(Study(spark, data_dir, settings), rounded=False)


def incrementality_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute report totals at the counterfactual's point forecast and at both bounds of its 95% interval."""
    study = Study(spark, data_dir, settings)
    weeks = stage(study.report_weeks(), "report-weeks")
    intervals = autoregressive.intervals(
        study.activation_series, load_or_fit_models(study), BY_TYPE, settings.launch
    )
    return incrementality.compute_report_range(
        weeks, study.lifts(), stage(intervals, "intervals"), settings
    )


def weekly_run_resume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekly pipeline through the activations step, resume it to completion, and summarise its outputs.

    Simulates recovery from an interrupted run: the two calls share only the output directory.
    A scheduled run calls `run_week` once.
    """
    study = Study(spark, data_dir, settings)
    run_week(study, stop_after="activations")
    run_week(Study(spark, data_dir, replace(settings, output_dir=study.outputs.root)))
    return describe_outputs(study.outputs)


def report_catalog_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the fact and report tables for the earlier and current run dates, and summarise each run by week.

    Simulates catalog consumers by reading the tables by name after each run. The first run sees only rows loaded
    before its run date; the second refreshes the fact table and retrains the models. A scheduled
    run calls `run_report` once, with `fact_table` and `report_table` in its settings.
    """
    destinations = {
        "fact_table": settings.fact_table or "ridegain_ride_fact",
        "report_table": settings.report_table or "ridegain_weekly_report",
        "output_dir": Study(spark, data_dir, settings).outputs.root,
    }
    total_columns = [
        "total_observed_rides",
        "pre_existing_incr_rides",
        "total_incre_rides",
        "cum_total_incre_rides",
    ]

    def publish_and_summarise(run_date: date, as_of_date: date | None) -> DataFrame:
        run_report(
            Study(
                spark,
                data_dir,
                replace(settings, run_date=run_date, **destinations),
                as_of_date,
            ),
            retrain=True,
        )
        rides_by_week = spark.table(destinations["fact_table"]).groupBy(
            F.col(RIDE_WEEK).alias(WEEK)
        )
        counts = rides_by_week.agg(
            F.count("*").alias("fact_rides"),
            F.count_distinct("rider_id").alias("fact_riders"),
        )
        summary = counts.join(
            spark.table(destinations["report_table"]).select(WEEK, *total_columns),
            WEEK,
            "full",
        )
        return stage(
            summary.select(F.lit(run_date).alias("run_date"), "*"), "published-weeks"
        )

    earlier_summary = publish_and_summarise(
        settings.earlier_run_date, settings.earlier_run_date - timedelta(days=1)
    )
    return earlier_summary.union(publish_and_summarise(settings.run_date, None))


def report_revision_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each week's change since the earlier run date to late rides, restated lifts and retrained models."""
    return revision_breakdown(
        Study(spark, data_dir, settings), settings.earlier_run_date
    )


def org_rule_change_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count reported rides gained and lost if a program's organisation comes from its first ride, not the sales list."""
    study = Study(spark, data_dir, settings)
    rides = weekly_rides.get_segment_rides(
        study.rider_rides(), settings.launch, settings.report_start
    )
    eligible_users = program_rules.get_eligible_program_users(
        study.warehouse.read("program_users"), study.warehouse.read("orgs")
    )
    return program_rules.compute_rule_change_impact(rides, eligible_users, settings)
