"""Test that the weekly report is consistent with its stored inputs and that interrupted runs can resume."""

import csv
from dataclasses import replace
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.errors import SchemaError
from ridegain.jobs import lifts
from ridegain.jobs.revisions import CAUSES, MODELS
from ridegain.jobs.weekly_run import STAGE_NAMES, STAGES, run_week
from ridegain.outputs import Outputs
from ridegain.plans import report
from ridegain.plans.catalog import load_reference_sql
from ridegain.plans.counterfactuals import (
    activation_forecast_export,
    ar_model_predictions,
)
from ridegain.plans.quality import report_input_gaps
from ridegain.sources.warehouse import Warehouse
from ridegain.study import Study
from tests.support import (
    assert_results_equal,
    run_reference_sql,
    connect_duckdb,
    rows,
    session_options,
    collect_sorted_tuples,
)

WEEK_COLUMN = "starting_week_date"


def read_csv_rows(table):
    (path,) = Path(table.folder()).glob("*.csv")
    with path.open() as csv_file:
        return list(csv.DictReader(csv_file))


def test_exported_forecasts_match_rounded_predictions(
    spark, sample_dir, with_sample_fact, outputs
):
    exported = collect_sorted_tuples(
        activation_forecast_export(spark, sample_dir, with_sample_fact)
    )
    expected = []
    for row in rows(
        ar_model_predictions(spark, sample_dir, with_sample_fact).filter(
            "phase = 'test'"
        )
    ):
        managed = row["managed"]
        predicted = round(row["predicted_managed"])
        excess = max(managed - predicted, 0)
        share = excess / managed if managed else None
        expected.append(
            (row["activation_type"], row["week"], managed, predicted, excess, share)
        )
    assert exported == sorted(expected)
    for activation_type in ("NP", "PP"):
        csv_rows = [
            tuple(row.values())
            for row in read_csv_rows(outputs.forecast_csv(activation_type))
        ]
        assert csv_rows == [
            tuple(map(str, row[1:4])) for row in exported if row[0] == activation_type
        ]


def test_report_matches_exported_forecasts_and_is_idempotent(
    spark, sample_dir, with_sample_fact, outputs
):
    first_report = report.weekly_incrementality_report(
        spark, sample_dir, with_sample_fact
    )
    first_csv = read_csv_rows(outputs.report_csv())
    model_version = outputs.ar_models().version()
    connection = connect_duckdb(sample_dir)
    connection.register("exported", outputs.forecasts().read().toArrow())
    sql = load_reference_sql("incrementality_report_linear").replace(
        "JOIN excess_activation_share", "JOIN exported"
    )
    assert_results_equal(first_report, connection.sql(sql).to_arrow_table())
    assert [row[WEEK_COLUMN] for row in first_csv] == [
        str(week) for (week,) in collect_sorted_tuples(first_report, WEEK_COLUMN)
    ]

    assert_results_equal(
        report.weekly_incrementality_report(spark, sample_dir, with_sample_fact),
        first_report,
    )
    assert read_csv_rows(outputs.report_csv()) == first_csv
    assert outputs.ar_models().version() == model_version


def test_earlier_run_date_limits_report_to_completed_weeks(
    spark, sample_dir, with_sample_fact
):
    settings = replace(with_sample_fact, run_date=date(2025, 9, 3))
    expected = rows(
        run_reference_sql("incrementality_report_linear", sample_dir), WEEK_COLUMN
    )[:4]
    assert (
        rows(
            report.incrementality_report_linear(spark, sample_dir, settings),
            WEEK_COLUMN,
        )
        == expected
    )


def test_weekly_counts_scan_fact_table_once_and_prune_pre_launch_partitions(
    spark, sample_dir, with_sample_fact, capsys
):
    Study(spark, sample_dir, with_sample_fact).report_weeks().explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    (partition_filters,) = (
        line for line in plan if line.startswith("PartitionFilters")
    )
    (read_schema,) = (line for line in plan if line.startswith("ReadSchema"))
    assert ">= 2025-08-04" in partition_filters
    assert len(read_schema.split(",")) == 3


def test_report_week_scans_single_partition(spark, sample_dir, with_sample_fact):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts = report.report_window_ride_counts(spark, sample_dir, with_sample_fact)
        counts.collect()
    scan = counts._jdf.queryExecution().executedPlan().collectLeaves().last()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_deleted_lift_is_excluded_from_report_until_upserted(
    spark, sample_dir, with_sample_fact, outputs
):
    def get_last_week_status(query):
        week = rows(query(spark, sample_dir, with_sample_fact), WEEK_COLUMN)[-1]
        return week["pre_existing_rider_lift"], week["total_incre_rides"] is not None

    lifts.delete_lift_week(
        Warehouse(spark, sample_dir).read("lift_entries"), outputs, 1, 2026
    )
    assert get_last_week_status(report.weekly_incrementality_report) == (None, False)
    assert get_last_week_status(report.incrementality_report_linear) == (None, False)
    lifts.upsert_lift(outputs, date(2025, 12, 29), 0.5, 0.1)
    assert get_last_week_status(report.weekly_incrementality_report) == (0.5, True)


def test_gap_audit_matches_null_weeks_in_both_reports(
    spark, sample_dir, with_sample_fact, outputs
):
    report.weekly_incrementality_report(spark, sample_dir, with_sample_fact)
    outputs.ar_models().replace(
        outputs.ar_models().read().withColumn("beta", F.lit(None))
    )
    gaps = report_input_gaps(spark, sample_dir, with_sample_fact).toArrow()
    for model, query in (
        ("linear", report.incrementality_report_linear),
        ("ar", report.weekly_incrementality_report),
    ):
        null_weeks = collect_sorted_tuples(
            query(spark, sample_dir, with_sample_fact).filter(
                "total_incre_rides IS NULL"
            ),
            WEEK_COLUMN,
        )
        assert null_weeks and set(
            collect_sorted_tuples(gaps.filter(pc.field("model") == model), WEEK_COLUMN)
        ) == set(null_weeks)
    linear_gaps = gaps.filter(pc.field("model") == "linear").drop_columns("model")
    assert_results_equal(
        linear_gaps, run_reference_sql("linear_input_gaps", sample_dir)
    )


def test_catalog_tables_reflect_each_run(spark, sample_dir, with_sample_fact, outputs):
    weeks = rows(
        report.report_catalog_publish(
            spark, sample_dir, Settings(fact_table="fact", report_table="weekly")
        )
    )
    assert_results_equal(
        spark.table("weekly"),
        report.weekly_incrementality_report(spark, sample_dir, with_sample_fact),
    )
    assert_results_equal(spark.table("fact"), outputs.ride_fact().read())
    earlier_run = [week for week in weeks if week["run_date"] == date(2025, 12, 10)]
    assert sum(week["fact_rides"] for week in earlier_run) == len(
        run_reference_sql("ride_fact_build", sample_dir, date(2025, 12, 9))
    )
    assert max(
        week[WEEK_COLUMN] for week in earlier_run if week["total_observed_rides"]
    ) == date(2025, 12, 1)


def test_revision_breakdown_reconciles_old_and_new_reports(
    spark, sample_dir, with_sample_fact, outputs
):
    weeks = rows(
        report.report_revision_breakdown(spark, sample_dir, with_sample_fact),
        WEEK_COLUMN,
    )

    def get_totals(result):
        return [week["total_incre_rides"] for week in rows(result, WEEK_COLUMN)[:18]]

    connection = connect_duckdb(sample_dir, date(2025, 12, 9))
    cutoff_id_sql = f"""SELECT min(entry_id) FROM ({load_reference_sql("lift_entry_audit")})
        WHERE verdict IN ('current', 'repeated', 'superseded') AND starting_week_date > '2025-12-01'"""
    connection.execute(
        f"CREATE TABLE typed_then AS SELECT * FROM lift_entries WHERE entry_id < ({cutoff_id_sql})"
    )
    connection.execute(
        "CREATE OR REPLACE VIEW lift_entries AS SELECT * FROM typed_then"
    )
    expected = {
        "linear_old": get_totals(
            connection.sql(
                load_reference_sql("incrementality_report_linear")
            ).to_arrow_table()
        ),
        "linear_new": get_totals(
            run_reference_sql("incrementality_report_linear", sample_dir)
        ),
        "ar_new": get_totals(
            report.weekly_incrementality_report(spark, sample_dir, with_sample_fact)
        ),
    }
    assert {name: [week[name] for week in weeks] for name in expected} == expected
    for week, model in product(weeks, MODELS):
        change = (week[f"{model}_new"] or 0) - (week[f"{model}_old"] or 0)
        assert sum(week[f"{model}_{cause}"] for cause in CAUSES) == change
    for run_date in ("2025-12-10", "2026-01-07"):
        assert Outputs(spark, f"{outputs.root}/runs/{run_date}").ar_models().exists()


def test_unrounded_report_preserves_fractional_rides(
    spark, sample_dir, with_sample_fact, outputs
):
    result = rows(
        report.weekly_incrementality_unrounded(spark, sample_dir, with_sample_fact),
        WEEK_COLUMN,
    )
    shares = {}
    for activation_type in ("NP", "PP"):
        for row in read_csv_rows(outputs.forecast_csv(activation_type, rounded=False)):
            if managed := int(row["managed"]):
                shares[activation_type, row["week"]] = (
                    int(max(managed - float(row["predicted_managed"]), 0)) / managed
                )

    running_total = 0
    for row, week in zip(
        result,
        rows(
            run_reference_sql("incrementality_report_linear", sample_dir), WEEK_COLUMN
        ),
        strict=True,
    ):
        pp_share, np_share = (
            shares.get((activation_type, str(week[WEEK_COLUMN])))
            for activation_type in ("PP", "NP")
        )
        week_lifts = week["pre_existing_rider_lift"], week["new_rider_pp_lift"]
        assert (row["pp_share"], row["np_share"], row["total_observed_rides"]) == (
            pp_share,
            np_share,
            week["total_observed_rides"],
        )
        if None in (pp_share, np_share, *week_lifts):
            assert (
                row["total_incre_rides"] is None
                and row["cum_total_incre_rides"] is None
            )
            continue
        base_rate, pp_rate = (lift / (1 + lift) for lift in week_lifts)
        running_total += week["total_observed_rides"] * base_rate
        running_total += week["num_rides_new_pp"] * pp_share * (
            pp_rate - base_rate
        ) + week["num_rides_new_np"] * np_share * (1 - base_rate)
        assert row["cum_total_incre_rides"] == pytest.approx(running_total)
    assert running_total % 1


def test_reported_total_is_within_incrementality_range(
    spark, sample_dir, with_sample_fact
):
    totals = {}
    for row in rows(
        report.incrementality_range(spark, sample_dir, with_sample_fact), WEEK_COLUMN
    ):
        totals.setdefault(row["counterfactual"], []).append(
            row["cum_total_incre_rides"]
        )
    report_rows = rows(
        report.weekly_incrementality_report(spark, sample_dir, with_sample_fact),
        WEEK_COLUMN,
    )
    assert totals["forecast"] == [row["cum_total_incre_rides"] for row in report_rows]
    assert totals["upper_95"][-1] < totals["forecast"][-1] < totals["lower_95"][-1]


def test_run_resumes_after_mid_stage_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    def create_study(**overrides):
        return Study(
            spark, odd_dir, Settings(output_dir=str(tmp_path / "stopped"), **overrides)
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    # The forecast table is written before its CSVs, so this interrupts the run with that table uncommitted.
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Outputs, "forecast_csv", raise_interrupt)
        run_week(create_study())
    assert list((tmp_path / "stopped" / "forecasts").glob("*/*.parquet"))
    assert run_week(create_study()) == ["forecasts", "report"]
    assert run_week(create_study()) == []

    query_outputs = Outputs(spark, str(tmp_path / "planned"))
    stage_summaries = collect_sorted_tuples(
        report.weekly_run_resume(
            spark, odd_dir, Settings(output_dir=query_outputs.root)
        )
    )
    for stage in STAGES:
        stored = stage.table(query_outputs).read().toArrow()
        assert_results_equal(stage.table(create_study().outputs).read(), stored)
        days = stored[stage.date_column].drop_null().to_pylist()
        assert (stage.name, stored.num_rows, min(days), max(days)) in stage_summaries

    assert run_week(create_study(), redo_from="models", stop_after="models") == [
        "models"
    ]
    assert run_week(create_study()) == ["forecasts", "report"]
    assert (
        run_week(create_study(run_date=date(2026, 1, 14)), stop_after="lift_lookup")
        == STAGE_NAMES[:2]
    )


def test_run_validates_sources_before_writing(spark, tmp_path):
    with pytest.raises(SchemaError):
        run_week(
            Study(spark, str(tmp_path), Settings(output_dir=str(tmp_path / "outputs")))
        )
    assert not (tmp_path / "outputs").exists()
