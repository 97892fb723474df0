"""Run the resumable end-to-end pipeline from the raw tables to the report.

Each stage labels its output with the run date and a hash of the settings and the upstream stage's version.
The output's commit marker therefore also records the stage's completion atomically, and rerunning a
stage invalidates all downstream stages.
"""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.jobs.forecasts import export_forecasts
from ridegain.jobs.lifts import merge_lifts, read_lookup
from ridegain.jobs.publishing import publish_outputs
from ridegain.jobs.report import write_report
from ridegain.jobs.ride_fact import store_ride_fact
from ridegain.jobs.training import fit_models
from ridegain.operators.joins import union_all
from ridegain.outputs import Outputs
from ridegain.population import FACT_SOURCES
from ridegain.sources.store import StoredTable
from ridegain.study import Study

log = logging.getLogger(__name__)


def _build_fact(study: Study, outputs: Outputs) -> None:
    store_ride_fact(study.population, outputs.ride_fact())


def _merge_lifts(study: Study, outputs: Outputs) -> None:
    merge_lifts(study.warehouse.read("lift_entries"), outputs)


def _count_activations(study: Study, outputs: Outputs) -> None:
    outputs.activations().replace(study.activation_matrix())


def _fit_models(study: Study, outputs: Outputs) -> None:
    fit_models(outputs.activations().read(), outputs, study.settings)


def _forecast(study: Study, outputs: Outputs) -> None:
    export_forecasts(outputs.activations().read(), outputs, study.settings)


def _report(study: Study, outputs: Outputs) -> None:
    lifts = read_lookup(outputs)
    excess = outputs.forecasts().read()
    write_report(study.report_weeks(), lifts, excess, outputs, study.settings)


class Stage(NamedTuple):
    """A pipeline stage, the last table it commits, and that table's date column."""

    name: str
    run: Callable[[Study, Outputs], None]
    table: Callable[[Outputs], StoredTable]
    date_column: str


STAGES = (
    Stage("ride_fact", _build_fact, Outputs.ride_fact, "ds"),
    Stage("lift_lookup", _merge_lifts, Outputs.lift_lookup, "starting_week_date"),
    Stage("activations", _count_activations, Outputs.activations, "week"),
    Stage("models", _fit_models, Outputs.ar_models, "last_train_week"),
    Stage("forecasts", _forecast, Outputs.forecasts, "week"),
    Stage("report", _report, Outputs.report, "starting_week_date"),
)
STAGE_NAMES = [stage.name for stage in STAGES]


def _build_run_label(study: Study, upstream_version: str | None) -> str:
    inputs = repr(
        (
            replace(study.settings, output_dir=None),
            study.warehouse.root,
            upstream_version,
        )
    )
    return (
        f"{study.settings.run_date}-{hashlib.sha256(inputs.encode()).hexdigest()[:8]}"
    )


def run_week(
    study: Study, stop_after: str | None = None, redo_from: str | None = None
) -> list[str]:
    """Run the stages that have not yet completed for the run date, and return their names.

    Args:
        stop_after: Stop after this stage.
        redo_from: Rerun this stage and all downstream stages, e.g. after correcting a lift.
    """
    if unknown_stages := {stop_after, redo_from} - {None, *STAGE_NAMES}:
        raise ValueError(f"no stage is called {unknown_stages.pop()!r}")
    study.warehouse.check_schemas([*FACT_SOURCES, "lift_entries"])
    executed_stages, upstream_version = [], None
    for stage in STAGES:
        outputs = replace(
            study.outputs, label=_build_run_label(study, upstream_version)
        )
        if stage.name != redo_from and stage.table(outputs).has_own_version():
            log.info("stage %s is already finished", stage.name)
        else:
            log.info("running stage %s", stage.name)
            stage.run(study, outputs)
            executed_stages.append(stage.name)
        if stage.name == stop_after:
            break
        upstream_version = stage.table(outputs).version()
    publish_outputs(study)
    return executed_stages


def describe_outputs(outputs: Outputs) -> DataFrame:
    """Return the row count and date range of each stage's output table."""
    return union_all(
        stage.table(outputs)
        .read()
        .agg(
            F.lit(stage.name).alias("stage"),
            F.count("*").alias("row_count"),
            F.min(stage.date_column).alias("first_date"),
            F.max(stage.date_column).alias("last_date"),
        )
        for stage in STAGES
    )
