"""Tests for warehouse reads, staging and crash-safe table writes."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridegain.errors import MissingTableError, RideGainError, SchemaError
from ridegain.outputs import RAW_LIFTS_SCHEMA
from ridegain.plans.catalog import QUERIES
from ridegain.sources import store
from ridegain.sources.files import Location
from ridegain.sources.scratch import CHECKPOINT_DIR, create_scratch_dir, stage
from ridegain.sources.warehouse import SCHEMAS, Warehouse
from tests.support import (
    assert_results_equal,
    run_reference_sql,
    create_df,
    collect_sorted_tuples,
)

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(outputs):
    return outputs.table("numbers", SCHEMA, keys=["key"])


def test_schema_validation_reports_all_errors(spark, odd_dir, tmp_path):
    Warehouse(spark, odd_dir).check_schemas(SCHEMAS)
    create_df(spark, "org_id string", [("1",)]).write.parquet(
        str(tmp_path / "orgs.parquet")
    )
    error_pattern = "org_id should be bigint but is string.*bp_rewards_eligible .* missing.*riders cannot be read"
    with pytest.raises(SchemaError, match=error_pattern):
        Warehouse(spark, str(tmp_path)).check_schemas(["orgs", "riders"])


def test_load_date_partitions_are_pruned(spark, odd_dir, tmp_path, capsys):
    for table_name in ("rides", "enterprise_rides"):
        by_year_df = (
            Warehouse(spark, odd_dir)
            .read(table_name)
            .withColumn("ds", F.trunc("ds", "year").cast("string"))
        )
        by_year_df.write.partitionBy("ds").parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    Warehouse(spark, str(tmp_path)).check_schemas(["rides", "enterprise_rides"])
    result_df = QUERIES["eligible_riders"](spark, str(tmp_path))
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        sum(
            "PartitionFilters" in line and ">= 2025-01-01" in line
            for line in plan.splitlines()
        )
        == 2
    )
    assert "EqualTo(ride_status,finished)" in plan
    assert "ride_request_region" not in plan
    assert_results_equal(result_df, run_reference_sql("eligible_riders", odd_dir))


def test_sources_can_be_catalog_tables_and_views(spark, odd_dir):
    spark.sql("CREATE DATABASE raw")
    for name in ("rides", "riders", "lift_entries"):
        Warehouse(spark, odd_dir).read(name).write.saveAsTable(f"raw.{name}")
    spark.sql(
        f"CREATE VIEW raw.enterprise_rides AS SELECT * FROM parquet.`{odd_dir}/enterprise_rides.parquet`"
    )
    warehouse = Warehouse(spark, "catalog:raw")
    warehouse.check_schemas(["rides", "enterprise_rides"])
    for name in ("eligible_riders", "stream_first_activation"):
        assert_results_equal(
            QUERIES[name](spark, warehouse.root), run_reference_sql(name, odd_dir)
        )
    entry = (1_000, 1, 2026, "2025-12-29", 0.1, 0.2)
    warehouse.append(
        "lift_entries",
        create_df(spark, f"entry_id bigint, {RAW_LIFTS_SCHEMA}", [entry]),
    )
    assert collect_sorted_tuples(warehouse.read("lift_entries"))[-1] == entry


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RideGainError, match=CHECKPOINT_DIR):
        create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=mock_context), "anything"
        )


def test_query_without_staging_does_not_require_checkpoint_dir(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("ridegain.sources.scratch._shared_folder", pytest.fail)
    assert_results_equal(
        QUERIES["ride_program_tags"](spark, odd_dir),
        run_reference_sql("ride_program_tags", odd_dir),
    )


def test_read_fails_without_committed_version(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_failed_write_or_validation_preserves_existing_rows(spark, table):
    table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", F.raise_error("stopped")))
    with pytest.raises(KeyboardInterrupt), table.replacing(
        create_df(spark, SCHEMA, [("b", 2)])
    ):
        raise KeyboardInterrupt
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert collect_sorted_tuples(
        table.replace(table.read().withColumn("value", F.col("value") + 1))
    ) == [("a", 2)]
    assert table.folder() not in table.superseded() and len(table.superseded()) >= 2


def test_upserts_replace_by_key_and_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGE_VERSIONS", 3)
    expected = {}
    for batch in (
        [("a", 1), (None, 1)],
        [(None, 2), ("b", 2)],
        [("b", None)],
        [("a", 4)],
        [],
    ):
        table.upsert(create_df(spark, SCHEMA, batch))
        expected.update(batch)
        assert sorted(collect_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.superseded()) == 4


def test_version_label_is_persisted(spark, table):
    labelled_table = replace(table, label="2026-01-07")
    labelled_table.replace(create_df(spark, SCHEMA, []))
    assert labelled_table.has_own_version()
    assert not replace(table, label="2026-01-14").has_own_version()


def test_published_table_reflects_latest_version(spark, outputs):
    schema = "key string, flag boolean"
    table = outputs.table("flags", schema, keys=["key"], partition_by=["flag"])
    for batch in ([("a", True), ("b", True)], [("b", False), ("c", None)]):
        table.upsert(create_df(spark, schema, batch))
        table.publish("default.published_flags")
    assert collect_sorted_tuples(spark.table("published_flags")) == [
        ("a", True),
        ("b", False),
        ("c", None),
    ]
    assert spark.catalog.getTable("published_flags").tableType == "EXTERNAL"


def test_publish_does_not_overwrite_managed_table(spark, table):
    spark.range(3).write.saveAsTable("someone_elses")
    table.create_if_missing()
    with pytest.raises(ValueError, match="MANAGED"):
        table.publish("someone_elses")
    assert spark.table("someone_elses").count() == 3


def test_csv_round_trip_preserves_strings_and_numbers(spark, outputs):
    # Synthetic edge-case strings that a CSV reader could parse incorrectly.
    texts = [None, "", " ", " a ", "a,b", '"', '""', '"a"', "a\nb", "a\r\nb", "a\r"]
    texts += ["\\", '\\"', "#a", "null", "\t", "é", "\0,"]
    numbers = [None, 0.1, -1e-300, 1e22, float("inf"), float("-inf"), float("nan")]
    schema = "text string, number double"
    input_df = create_df(
        spark, schema, [(text, number) for text in texts for number in numbers]
    )
    table = outputs.csv("odd", schema, order_by="text")
    assert_results_equal(table.replace(input_df), input_df)
    (csv_file,) = Path(table.folder()).glob("*.csv")
    assert csv_file.read_text().startswith("text,number\n")


def test_csv_append_preserves_manually_added_rows(spark, outputs):
    table = outputs.csv("typed", SCHEMA, order_by="key")
    table.append_distinct(create_df(spark, SCHEMA, [("c", 3)]))
    (csv_file,) = Path(table.folder()).glob("*.csv")
    csv_file.write_text(csv_file.read_text() + "a,1\n")
    table.append_distinct(create_df(spark, SCHEMA, [("b", 2), ("c", 3)]))
    (csv_file,) = Path(table.folder()).glob("*.csv")
    assert csv_file.read_text() == "key,value\na,1\nb,2\nc,3\n"


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    source = Location(spark, str(tmp_path)) / "a"
    with pytest.raises(FileExistsError):
        source.rename("b")
    source.rename("c")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "b": "b",
        "c": "a",
    }
