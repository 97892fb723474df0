"""Tests that streaming queries match batch results regardless of arrival order or restarts."""

import os
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ridegain import Settings
from ridegain.plans.catalog import QUERIES
from ridegain.sources.store import StoredTable
from ridegain.streaming import rides
from ridegain.streaming.sinks import STATE_OPTIONS
from ridegain.study import Study
from tests.made_up import (
    RideScenario,
    append_rows,
    generate_edge_case_tables,
    write_tables,
)
from tests.support import (
    assert_results_equal,
    run_reference_sql,
    session_options,
    collect_sorted_tuples,
)

STREAMED_TABLES = {
    "stream_ride_ingest": ["rides"],
    "stream_enterprise_ride_match": ["rides", "enterprise_rides"],
    "stream_weekly_region_rides": ["rides"],
    "stream_weekly_incremental_rides": ["rides"],
    "stream_first_activation": ["rides"],
    "stream_program_user_state": ["program_user_events"],
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=2, riders=150)


def split_into_overlapping_batches(records):
    """Split records into three out-of-order batches, with some rows duplicated across batches."""
    return [
        records[offset::3] + random.Random(offset).sample(records, 40)
        for offset in range(3)
    ]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_across_restarts(spark, tmp_path, tables, name):
    streaming_sources = STREAMED_TABLES[name]
    data_dir = write_tables(
        tmp_path / "data",
        **{table: tables[table] for table in tables if table not in streaming_sources}
    )
    for batch_index in range(3):
        for table in streaming_sources:
            append_rows(
                data_dir,
                table,
                split_into_overlapping_batches(tables[table])[batch_index],
            )
        result_df = QUERIES[name](
            spark, data_dir, Settings(output_dir=str(tmp_path / "outputs"))
        )
        assert_results_equal(result_df, run_reference_sql(name, data_dir))


def test_resumed_ledger_reflects_later_run_date_and_restated_lift(
    spark, tmp_path, tables
):
    name = "stream_weekly_incremental_rides"
    settings = Settings(output_dir=str(tmp_path / "outputs"))
    data_dir = write_tables(tmp_path / "data", **tables)
    initial_df = QUERIES[name](
        spark, data_dir, replace(settings, run_date=date(2025, 12, 10))
    )
    assert max(collect_sorted_tuples(initial_df, "starting_week_date")) == (
        date(2025, 12, 1),
    )
    restated_lift = {
        "entry_id": 999,
        "starting_week_date": "2025-12-01",
        "pre_existing_rider_lift": 0.77,
    }
    append_rows(data_dir, "lift_entries", [restated_lift])
    assert_results_equal(
        QUERIES[name](spark, data_dir, settings), run_reference_sql(name, data_dir)
    )


# The incremental rides ledger is restated on startup, so it does not write any batch twice.
@pytest.mark.parametrize(
    ("name", "writes"),
    [("stream_weekly_incremental_rides", 3), ("stream_weekly_region_rides", 4)],
)
def test_recovers_from_failure_between_batch_write_and_commit(
    spark, tmp_path, tables, monkeypatch, name, writes
):
    data_dir = tmp_path / "data"
    settings = Settings(output_dir=str(tmp_path / "outputs"))
    for table, records in tables.items():
        for batch in (
            split_into_overlapping_batches(records) if table == "rides" else [records]
        ):
            append_rows(data_dir, table, batch)
    monkeypatch.setattr("ridegain.sources.warehouse.BATCH_BYTES_PER_PARTITION", 1)
    original_upsert = StoredTable.upsert
    upsert_results = []

    def fail_after_second_upsert(table, df):
        upsert_results.append(original_upsert(table, df))
        if len(upsert_results) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(StoredTable, "upsert", fail_after_second_upsert)
    with pytest.raises(StreamingQueryException):
        QUERIES[name](spark, str(data_dir), settings)
    assert_results_equal(
        QUERIES[name](spark, str(data_dir), settings), run_reference_sql(name, data_dir)
    )
    assert len(upsert_results) == writes


def test_ingest_quarantines_incomplete_rides_and_ignores_orphan_files(spark, tmp_path):
    scenario = RideScenario()
    valid_ride_id = scenario.ride(1, "2025-02-03T08:00")
    null_rider_ride_id = scenario.ride(None, "2025-02-03T08:00")
    null_time_ride_id = scenario.ride(1, None, ds="2025-02-03")
    scenario.ride(None, "2025-02-03T08:00", ride_status="canceled")
    study = Study(
        spark,
        scenario.write(tmp_path / "data"),
        Settings(output_dir=str(tmp_path / "outputs")),
    )
    rides.ride_ingest(study).catch_up()

    # Simulate an orphan file left by a task that failed before its batch committed.
    committed_file = next(
        Path(study.outputs.root).glob("ingested_rides/status=stored/*/*.parquet")
    )
    committed_file.with_name("part-lost.parquet").write_bytes(
        committed_file.read_bytes()
    )
    ingested_rows = collect_sorted_tuples(
        rides.ride_ingest(study).catch_up(), "ride_id", "status"
    )
    assert ingested_rows == [
        (valid_ride_id, rides.STORED),
        (null_rider_ride_id, rides.QUARANTINED),
        (null_time_ride_id, rides.QUARANTINED),
    ]
    assert all(spark.conf.get(option, None) is None for option in STATE_OPTIONS)


def test_stream_reads_single_file_table(spark, sample_dir):
    name = "stream_program_user_state"
    assert_results_equal(
        QUERIES[name](spark, sample_dir), run_reference_sql(name, sample_dir)
    )


def test_stream_reads_late_arriving_file_with_old_mtime(spark, tmp_path, tables):
    name = "stream_program_user_state"
    settings = Settings(output_dir=str(tmp_path / "outputs"))
    events = tables["program_user_events"]
    data_dir = write_tables(tmp_path / "data", program_user_events=events[:100])
    QUERIES[name](spark, data_dir, settings)
    os.utime(append_rows(data_dir, "program_user_events", events[100:]), (1e9, 1e9))
    assert_results_equal(
        QUERIES[name](spark, data_dir, settings), run_reference_sql(name, data_dir)
    )
