"""Attribute changes in weekly incremental rides between two runs to late rides, restated lifts or retrained models."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK
from ridegain.jobs.training import fit_models
from ridegain.models import autoregressive, linear
from ridegain.operators import incrementality, lifts
from ridegain.operators.activations import BY_TYPE
from ridegain.operators.joins import union_all
from ridegain.outputs import Outputs
from ridegain.session import run_concurrently
from ridegain.settings import Settings
from ridegain.sources.scratch import stage
from ridegain.study import Study

MODELS = ("linear", "ar")
CAUSES = ("late_rides", "restated_lifts", "retrained_models")


@dataclass(frozen=True)
class _ReportInputs:
    """The inputs to a report. Each DataFrame has at most a few rows per week."""

    weeks: DataFrame
    series: DataFrame
    lifts: DataFrame
    lines: DataFrame
    ar_models: DataFrame


def revision_breakdown(study: Study, earlier_run_date: date) -> DataFrame:
    """Return the old total, new total and delta per cause for each model type and week of the earlier report.

    The earlier run's inputs are replaced with the later run's in `CAUSES` order, so the deltas sum to the overall
    difference. Deltas treat a null total as 0. Each run's models are stored under `runs/<run date>`.
    """
    if earlier_run_date >= study.settings.run_date:
        raise ValueError(
            f"{earlier_run_date} is not before the run date {study.settings.run_date}"
        )
    earlier_study = study.as_of(earlier_run_date - timedelta(days=1), earlier_run_date)
    outputs = study.outputs
    earlier_entries = lifts.get_entries_as_of_week(
        study.warehouse.read("lift_entries"), earlier_study.settings.report_start
    )
    old, new = run_concurrently(
        study.spark,
        lambda: _build_report_inputs(
            earlier_study, lifts.get_latest_per_week(earlier_entries), outputs
        ),
        lambda: _build_report_inputs(study, study.lifts(), outputs),
    )
    with_late_rides = replace(old, weeks=new.weeks, series=new.series)
    steps = [old, with_late_rides, replace(with_late_rides, lifts=new.lifts), new]
    totals = union_all(
        _compute_weekly_totals(inputs, study.settings).withColumn("step", F.lit(n))
        for n, inputs in enumerate(steps)
    )

    def build_agg_exprs(model: str) -> list[Column]:
        model_total = F.when(F.col("model") == model, F.col("total_incre_rides"))
        step_totals = [
            F.max(F.when(F.col("step") == step, model_total))
            for step in range(len(steps))
        ]
        deltas = [
            F.zeroifnull(after) - F.zeroifnull(before)
            for before, after in zip(step_totals, step_totals[1:])
        ]
        named_columns = zip(
            ("old", *CAUSES, "new"),
            (step_totals[0], *deltas, step_totals[-1]),
            strict=True,
        )
        return [column.alias(f"{model}_{name}") for name, column in named_columns]

    comparable_totals = totals.filter(
        F.col(WEEK) <= earlier_study.settings.report_start
    )
    return comparable_totals.groupBy(WEEK).agg(
        *(column for model in MODELS for column in build_agg_exprs(model))
    )


def _build_report_inputs(
    study: Study, lookup: DataFrame, outputs: Outputs
) -> _ReportInputs:
    run_outputs = replace(
        outputs, root=f"{outputs.root}/runs/{study.settings.run_date}"
    )
    weeks = stage(study.report_weeks(), "report-weeks")
    series = study.activation_series
    linear_models = run_outputs.linear_models().replace(
        linear.fit(series, BY_TYPE, study.settings.launch)
    )
    return _ReportInputs(
        weeks,
        series,
        stage(lookup, "lifts"),
        linear_models,
        fit_models(series, run_outputs, study.settings),
    )


def _compute_weekly_totals(inputs: _ReportInputs, settings: Settings) -> DataFrame:
    """Compute total incremental rides per week and `model`. Weeks excluded from the report get a null total."""
    predictions = (
        linear.apply(inputs.series, inputs.lines, BY_TYPE),
        autoregressive.predict(
            inputs.series, inputs.ar_models, BY_TYPE, settings.launch
        ),
    )

    def compute_model_totals(model: str, model_predictions: DataFrame) -> DataFrame:
        excess = incrementality.compute_excess_activations(
            model_predictions, BY_TYPE, settings.launch
        )
        weeks = incrementality.with_increments(
            incrementality.with_lifts_and_shares(inputs.weeks, inputs.lifts, excess)
        )
        reported_total = F.when(
            incrementality.is_reported(settings), F.col("total_incre_rides")
        )
        return weeks.select(
            WEEK, F.lit(model).alias("model"), reported_total.alias("total_incre_rides")
        )

    return union_all(map(compute_model_totals, MODELS, predictions))
