"""Build the weekly report of incremental rides."""

import logging

from pyspark.sql import DataFrame

from ridegain.jobs.forecasts import ensure_models, export_forecasts
from ridegain.jobs.lifts import merge_lifts
from ridegain.jobs.publishing import publish_outputs
from ridegain.jobs.ride_fact import ensure_ride_fact
from ridegain.operators.incrementality import (
    unrounded_report,
    weekly_report,
    with_lifts_and_shares,
)
from ridegain.outputs import Outputs
from ridegain.session import run_concurrently
from ridegain.settings import Settings
from ridegain.sources.scratch import stage
from ridegain.study import Study

log = logging.getLogger(__name__)


def write_report(
    weeks: DataFrame,
    lifts: DataFrame,
    excess: DataFrame,
    outputs: Outputs,
    settings: Settings,
    rounded: bool = True,
) -> DataFrame:
    """Overwrite the report table and CSV, and return the table as read back from storage."""
    build_report = weekly_report if rounded else unrounded_report
    report_rows = build_report(with_lifts_and_shares(weeks, lifts, excess), settings)
    with outputs.report(rounded).replacing(report_rows) as report:
        outputs.report_csv(rounded).replace(report)
    log.info(
        "reported the weeks from %s through %s", settings.launch, settings.report_end
    )
    return report


def run_report(
    study: Study, *, rounded: bool = True, retrain: bool = False
) -> DataFrame:
    """Build the report through the Sunday before the run date and publish the configured catalog tables.

    The fact table and the lift lookup are refreshed first. Unless `retrain` is set, saved models are reused
    to keep the counterfactual stable from week to week.
    """
    outputs, settings = study.outputs, study.settings
    ensure_ride_fact(study)

    def run_forecast() -> DataFrame:
        ensure_models(study, retrain)
        return export_forecasts(study.activation_series, outputs, settings, rounded)

    weeks, lifts, excess = run_concurrently(
        study.spark,
        lambda: stage(study.report_weeks(), "report-weeks"),
        lambda: merge_lifts(study.warehouse.read("lift_entries"), outputs),
        run_forecast,
    )
    report = write_report(weeks, lifts, excess, outputs, settings, rounded)
    publish_outputs(study)
    return report
