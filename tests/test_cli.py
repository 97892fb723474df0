"""Test the command-line interface."""

from datetime import date

from ridegain.cli import main
from ridegain.plans.catalog import QUERIES
from tests.made_up import write_tables
from tests.support import assert_results_equal, run_reference_sql, collect_sorted_tuples


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_run_applies_settings_and_publishes_report(spark, odd_dir, outputs, capsys):
    flags = [
        "--run-date",
        "2025-09-03",
        "--target-rides",
        "100",
        "--report-table",
        "launch_report",
    ]
    assert main(["run", "--data", odd_dir, "--output", outputs.root, *flags]) == 0
    assert outputs.report_csv().folder() in capsys.readouterr().out
    weeks = collect_sorted_tuples(
        spark.table("launch_report"),
        "starting_week_date",
        "cum_total_incre_rides",
        "progress_t_target",
    )
    assert weeks[-1][0] == date(2025, 8, 25)
    assert all(total is None or progress == total / 100 for _, total, progress in weeks)


def test_query_saves_result(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "eligible_riders",
                "--data",
                odd_dir,
                "--save",
                str(tmp_path / "riders"),
            ]
        )
        == 0
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "riders")),
        run_reference_sql("eligible_riders", odd_dir),
    )


def test_stream_processes_available_data_and_exits(spark, odd_dir, outputs):
    assert (
        main(
            ["stream", "first_activations", "--data", odd_dir, "--output", outputs.root]
        )
        == 0
    )
    stored = spark.read.parquet(f"{outputs.root}/first_activations/*")
    assert_results_equal(stored, run_reference_sql("stream_first_activation", odd_dir))


def test_lift_can_be_added_updated_and_deleted(outputs, tmp_path, capsys):
    path_args = ["--data", write_tables(tmp_path / "data"), "--output", outputs.root]
    for week, lift, exit_code in (
        ("2025-12-29", "0.5", 0),
        ("2025-12-29", "0.05", 0),
        ("2025-12-30", "0.1", 1),
    ):
        assert (
            main(
                [
                    "add-lift",
                    *path_args,
                    "--week",
                    week,
                    "--pre-existing",
                    lift,
                    "--new-pp",
                    "1",
                ]
            )
            == exit_code
        )
    assert "Tuesday" in capsys.readouterr().err
    assert main(["query", "lift_lookup_upsert", *path_args]) == 0
    assert collect_sorted_tuples(outputs.lift_lookup().read()) == [
        (date(2025, 12, 29), 1, 2026, 0.05, 1.0, 2)
    ]

    assert main(["query", "lift_lookup_append", *path_args]) == 0
    assert (
        main(["delete-lift", *path_args, "--week-num", "1", "--year-num", "2026"]) == 0
    )
    assert main(["query", "lift_lookup_append", *path_args]) == 0
    assert (
        outputs.lift_log_csv().read().isEmpty()
        and outputs.lift_lookup().read().isEmpty()
    )


def test_backfill_writes_custom_window_counts_to_ledger(
    spark, sample_dir, with_sample_fact, outputs, tmp_path
):
    flags = [
        "--data",
        sample_dir,
        "--output",
        outputs.root,
        "--save",
        str(tmp_path / "window"),
    ]
    flags += [
        "--run-date",
        "2026-01-07",
        "--window-first-day",
        "2025-07-31",
        "--window-last-day",
        "2025-08-12",
    ]
    assert main(["query", "picked_window_backfill", *flags]) == 0
    counts = spark.read.parquet(str(tmp_path / "window")).filter(
        "user_type = 'pre-existing-user'"
    )
    fact_rows = collect_sorted_tuples(
        run_reference_sql("ride_fact_build", sample_dir), "ds", "sub_user_type"
    )
    days = [
        day
        for day, segment in fact_rows
        if day and segment == "pre-existing-user-managed"
    ]
    total = sum(date(2025, 7, 31) <= day <= date(2025, 8, 12) for day in days)
    assert collect_sorted_tuples(counts, "days_covered", "window_rides") == [
        (2, total),
        (4, total),
        (7, total),
    ]
    columns = ("week_starting_date", "user_type", "num_rides")
    assert set(collect_sorted_tuples(counts, *columns)) <= set(
        collect_sorted_tuples(outputs.ledger_csv().read(), *columns)
    )


def test_import_lifts_seeds_entry_log_from_csv(outputs, tmp_path):
    header = (
        "week_num,year_num,starting_week_date,pre_existing_rider_lift,new_rider_pp_lift"
    )
    (tmp_path / "lifts.csv").write_text(
        f"{header}\r\n32,2025,2025-08-04,0.2,1.5\r\n32,2025,2025-08-04,0.02,\r\n"
    )
    path_args = ["--data", str(tmp_path / "data"), "--output", outputs.root]
    assert main(["import-lifts", str(tmp_path / "lifts.csv"), *path_args]) == 0
    assert main(["query", "lift_lookup_upsert", *path_args]) == 0
    assert collect_sorted_tuples(outputs.lift_lookup().read()) == [
        (date(2025, 8, 4), 32, 2025, 0.02, None, 2)
    ]
