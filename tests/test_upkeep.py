"""Tests for the jobs that maintain the ride fact, lift and ledger tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.errors import DuplicateKeyError, MissingTableError, StaleTableError
from ridegain.jobs import ledgers, lifts
from ridegain.jobs.ride_fact import ensure_ride_fact, store_ride_fact
from ridegain.outputs import RAW_LIFTS_SCHEMA
from ridegain.plans.catalog import QUERIES
from ridegain.plans.population import ride_fact_build, ride_fact_refresh
from ridegain.population import Population
from ridegain.sources.warehouse import Warehouse
from ridegain.study import Study
from tests.made_up import RideScenario, parse_utc, append_rows
from tests.support import (
    assert_results_equal,
    run_reference_sql,
    create_df,
    rows,
    collect_sorted_tuples,
)

FIRST = date(2025, 12, 22)
SECOND = date(2025, 12, 29)


def counts(spark, *weekly_counts):
    data = [(week, "new-user-PP", num_rides) for week, num_rides in weekly_counts]
    return create_df(
        spark, "starting_week_date date, user_type string, num_rides bigint", data
    )


def test_refresh_returns_changes_and_matches_full_rebuild(spark, odd_dir, outputs):
    old_rows_by_id = {
        row["ride_id"]: row
        for row in rows(
            run_reference_sql("ride_fact_build", odd_dir, date(2025, 12, 28))
        )
    }
    rebuilt_fact = run_reference_sql("ride_fact_build", odd_dir)
    expected_changes = []
    for row in rows(rebuilt_fact, "ride_id"):
        if row != (old_row := old_rows_by_id.get(row["ride_id"])):
            change = (
                ("update", old_row["sub_user_type"]) if old_row else ("insert", None)
            )
            expected_changes.append(
                (row["ride_id"], row["rider_id"], *change, row["sub_user_type"])
            )
    assert {change[2] for change in expected_changes} == {"insert", "update"}

    settings = Settings(output_dir=outputs.root)
    assert (
        collect_sorted_tuples(ride_fact_refresh(spark, odd_dir, settings))
        == expected_changes
    )
    assert spark.read.parquet(outputs.ride_fact().folder()).count() == len(
        expected_changes
    )
    version = outputs.ride_fact().version()
    assert ride_fact_refresh(spark, odd_dir, settings).isEmpty()
    assert outputs.ride_fact().version() == version
    assert_results_equal(outputs.ride_fact().read().drop("ride_week"), rebuilt_fact)


def test_refresh_handles_late_rides_eligibility_changes_and_deletes(
    spark, tmp_path, outputs, monkeypatch
):
    scenario = RideScenario()
    for rider_id in (1, 2, 3):
        scenario.rider(rider_id)
        scenario.ride(
            rider_id, "2025-09-01T08:00", user=rider_id, kind="autopay", org=rider_id
        )
    data_dir, settings = scenario.write(tmp_path / "data"), Settings(
        output_dir=outputs.root
    )
    ride_fact_build(spark, data_dir, settings)
    original_ride_fact = Population.ride_fact
    ids_per_call = []
    monkeypatch.setattr(
        Population,
        "ride_fact",
        lambda self, ids=None: ids_per_call.append(ids)
        or original_ride_fact(self, ids),
    )

    def refresh_and_verify():
        changes = collect_sorted_tuples(
            ride_fact_refresh(spark, data_dir, settings),
            "ride_id",
            "change_type",
            "new_sub_user_type",
        )
        assert_results_equal(
            outputs.ride_fact().read().drop("ride_week"),
            run_reference_sql("ride_fact_build", data_dir),
        )
        return changes

    late_ride = scenario.tables["rides"][0] | {
        "ride_id": 9,
        "requested_at": parse_utc("2024-05-01"),
        "ds": "2025-12-01",
    }
    append_rows(data_dir, "rides", [late_ride])
    append_rows(data_dir, "orgs", [{"org_id": 2, "bp_rewards_eligible": "Eligible"}])
    assert refresh_and_verify() == [
        (1, "update", "pre-existing-user-organic"),
        (2, "update", "new-user-PP-managed"),
    ]
    assert [collect_sorted_tuples(ids) for ids in ids_per_call] == [[(1,), (2,), (9,)]]

    scenario.tables["rides"].pop()
    data_dir = scenario.write(tmp_path / "erased")
    assert (3, "delete", None) in refresh_and_verify()


def test_stale_fact_is_rejected_by_analyses_and_refreshed_by_report(
    spark, sample_dir, outputs
):
    settings = Settings(output_dir=outputs.root)
    ensure_ride_fact(Study(spark, sample_dir, settings, known_at=date(2025, 12, 7)))
    for name in ("report_window_ride_counts", "launch_difference_in_differences"):
        with pytest.raises(StaleTableError, match="2026-01-04"):
            QUERIES[name](spark, sample_dir, settings)
    earlier_study = Study(
        spark, sample_dir, replace(settings, run_date=date(2025, 12, 3))
    )
    assert earlier_study.stored_fact().count() == len(
        run_reference_sql("ride_fact_build", sample_dir, date(2025, 12, 7))
    )
    assert earlier_study.program_directory().count() == len(
        run_reference_sql("program_first_activation", sample_dir, date(2025, 12, 7))
    )

    assert (
        QUERIES["weekly_incrementality_report"](spark, sample_dir, settings).count()
        == 22
    )
    name = "report_window_ride_counts"
    assert_results_equal(
        QUERIES[name](spark, sample_dir, settings), run_reference_sql(name, sample_dir)
    )


def test_store_ride_fact_rejects_duplicate_rides(
    spark, sample_dir, with_sample_fact, outputs, monkeypatch
):
    table = outputs.ride_fact()
    population = Study(spark, sample_dir).population
    fact_df = table.read()
    fact_stats = store_ride_fact(population, table)
    assert fact_stats == tuple(
        fact_df.agg(F.count("*"), F.min("ds"), F.max("ds")).first()
    )
    monkeypatch.setattr(
        population, "ride_fact", lambda: fact_df.unionByName(fact_df.limit(1))
    )
    with pytest.raises(DuplicateKeyError):
        store_ride_fact(population, table)
    assert table.read().count() == fact_stats.rides


def test_rejects_fact_built_for_different_launch_date(
    spark, sample_dir, with_sample_fact
):
    Study(spark, sample_dir, replace(with_sample_fact, target_rides=5)).rider_rides()
    with pytest.raises(MissingTableError, match="launch_2025-06-02"):
        Study(
            spark, sample_dir, replace(with_sample_fact, launch=date(2025, 6, 2))
        ).rider_rides()


def test_lift_jobs_handle_out_of_order_and_duplicate_entries(spark, odd_dir, outputs):
    entries_df = Warehouse(spark, odd_dir).read("lift_entries")
    for batch_filter in (
        "entry_id >= 50",
        "entry_id < 60",
        "entry_id BETWEEN 10 AND 20",
    ):
        lookup_df = lifts.merge_lifts(entries_df.filter(batch_filter), outputs)
        lift_log_df = lifts.append_lifts(entries_df.filter(batch_filter), outputs)
    assert_results_equal(lookup_df, run_reference_sql("lift_lookup_upsert", odd_dir))
    assert_results_equal(
        lift_log_df,
        run_reference_sql("lift_lookup_append", odd_dir).drop_columns("versions"),
    )
    audit_results = collect_sorted_tuples(
        run_reference_sql("lift_entry_audit", odd_dir), "entry_id", "verdict"
    )
    invalid_entries = [
        entry
        for entry in audit_results
        if entry[1] in ("bad_date", "not_monday", "bad_lift")
    ]
    assert (
        collect_sorted_tuples(outputs.invalid_lifts().read(), "entry_id", "reason")
        == invalid_entries
    )

    for week_and_year in ((1, 2026), (1, 2026), (30, 1999)):
        lifts.delete_lift_week(entries_df, outputs, *week_and_year)
        assert_results_equal(
            outputs.lift_log_csv().read(),
            run_reference_sql("lift_week_delete", odd_dir),
        )


def test_manual_edits_persist_until_week_has_new_entry(spark, outputs):
    def merge_entries(*entries):
        raw_rows = [
            (entry_id, None, None, str(week), lift, None)
            for entry_id, week, lift in entries
        ]
        lookup_df = lifts.merge_lifts(
            create_df(spark, f"entry_id bigint, {RAW_LIFTS_SCHEMA}", raw_rows), outputs
        )
        return collect_sorted_tuples(
            lookup_df, "starting_week_date", "pre_existing_rider_lift"
        )

    def edit_lookup_csv(transform):
        (csv_file,) = Path(outputs.lift_lookup().folder()).glob("*.csv")
        csv_file.write_text(
            "".join(transform(*csv_file.read_text().splitlines(keepends=True)))
        )

    initial_entries = [(1, FIRST, 0.1), (2, SECOND, 0.2)]
    merge_entries(*initial_entries)
    edit_lookup_csv(
        lambda header, first_row, second_row: [
            header,
            second_row.replace("0.2", "0.25"),
        ]
    )
    assert merge_entries(*initial_entries) == [(SECOND, 0.25)]
    assert merge_entries(*initial_entries, (3, FIRST, 0.3), (4, SECOND, 0.4)) == [
        (FIRST, 0.3),
        (SECOND, 0.4),
    ]
    edit_lookup_csv(
        lambda header, first_row, second_row: [header, first_row, first_row]
    )
    with pytest.raises(ValueError, match="2025-12-22.*repeated"):
        merge_entries()


def test_csv_ledger_deduplicates_counts(spark, outputs):
    ledgers.append_counts(counts(spark, (FIRST, 5), (SECOND, 0)), outputs)
    for _ in range(2):
        ledger_df = ledgers.append_counts(
            counts(spark, (FIRST, 6), (SECOND, 2)), outputs
        )
        assert collect_sorted_tuples(
            ledger_df, "year_num", "week_num", "num_rides"
        ) == [(2025, 52, 5), (2025, 52, 6), (2026, 1, 2)]


def test_current_ledger_preserves_initial_count(spark, outputs):
    for _ in range(2):
        ledgers.insert_initial_counts(counts(spark, (FIRST, 5), (SECOND, 0)), outputs)
        ledger_df = ledgers.merge_restated_counts(
            counts(spark, (FIRST, 6), (SECOND, 2)), outputs
        )
        assert collect_sorted_tuples(ledger_df.drop("user_type")) == [
            (FIRST, 6, 5, True),
            (SECOND, 2, None, True),
        ]


def test_count_restated_to_zero_is_deleted_from_ledger(spark, outputs):
    ledgers.insert_initial_counts(counts(spark, (FIRST, 5), (SECOND, 3)), outputs)
    ledger_df = ledgers.merge_restated_counts(counts(spark, (FIRST, 0)), outputs)
    assert collect_sorted_tuples(ledger_df.drop("user_type")) == [(SECOND, 3, 3, False)]
