"""Tests that large tables are updated and filtered without shuffling unaffected rows. All data is synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.jobs.ride_fact import ensure_ride_fact
from ridegain.operators import joins, programs
from ridegain.plans.population import ride_fact_refresh
from ridegain.sources import store
from ridegain.study import Study
from tests.made_up import RideScenario
from tests.support import (
    assert_results_equal,
    run_reference_sql,
    create_df,
    collect_sorted_tuples,
    disable_broadcast_joins,
)

NUM_ROWS = 20_000
SCHEMA = "key bigint, part bigint"


@pytest.fixture
def shuffled_rows(spark, capsys):
    """Yield a function that runs a query and returns the row count of its largest shuffle.

    Broadcast joins are disabled to reproduce production-scale plans.
    """

    def get_max_shuffle_rows(df):
        df.collect()
        df.explain("formatted")
        return max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
                ),
            )
        )

    with disable_broadcast_joins(spark):
        yield get_max_shuffle_rows


@pytest.fixture
def searched(monkeypatch):
    """Capture the ride IDs of the enterprise records passed to each first_activations call."""
    ride_ids_per_call = []
    original_first_activations = programs.first_activations

    def spy_first_activations(tags_df, records_df, *args):
        ride_ids_per_call.append(
            [ride_id for (ride_id,) in collect_sorted_tuples(records_df, "ride_id")]
        )
        return original_first_activations(tags_df, records_df, *args)

    monkeypatch.setattr(programs, "first_activations", spy_first_activations)
    return ride_ids_per_call


@pytest.fixture
def late_rows_dir(tmp_path):
    """Write source tables with late-arriving data and return their directory.

    After 2025-12-28, a rider with an old ride becomes eligible, an old ride is tagged and another is loaded.
    """
    scenario = RideScenario()
    for rider_id in (1, 2, 3, 4):
        scenario.rider(rider_id)
        scenario.ride(
            rider_id, "2025-09-01T08:00", user=rider_id, kind="autopay", org=rider_id
        )
    scenario.ride(5, "2022-03-01T08:00", user=1, org=7)
    scenario.ride(5, "2025-12-30T08:00")
    untagged_ride_id = scenario.ride(2, "2023-03-01T08:00", org=8)
    scenario.add(
        "program_rides",
        ride_id=untagged_ride_id,
        business_program_user_id=2,
        ds="2026-01-02",
    )
    scenario.ride(3, "2025-02-01T08:00", user=3, org=9, ds="2026-01-03")
    return scenario.write(tmp_path / "data")


@pytest.mark.parametrize(
    ("words", "most_possible"), [(2**20, 310), (64, NUM_ROWS / 10), (1, NUM_ROWS)]
)
def test_bloom_filter_split_preserves_rows_at_any_saturation(
    spark, monkeypatch, words, most_possible
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(NUM_ROWS).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(300).selectExpr("int(nullif(id, 0)) AS key")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, keys_df)
    assert_results_equal(candidates_df.union(unmatched_df), df)
    assert set(collect_sorted_tuples(keys_df)) <= set(
        collect_sorted_tuples(candidates_df)
    )
    assert candidates_df.count() <= most_possible


@pytest.mark.parametrize(("operator", "wanted"), [("among", 10), ("mostly_among", 90)])
def test_semi_join_shuffles_only_smaller_subset(spark, shuffled_rows, operator, wanted):
    df = spark.range(0, NUM_ROWS, numPartitions=4).selectExpr(
        "nullif(id % 100, 0) AS key", "id"
    )
    keys_df = spark.range(wanted).toDF("key")
    matched_df = getattr(joins, operator)(df, keys_df, spread_by="id")
    assert shuffled_rows(matched_df) < NUM_ROWS / 5
    assert_results_equal(matched_df, df.join(keys_df, "key", "left_semi"))


def test_merge_does_not_shuffle_unchanged_rows(
    spark, outputs, shuffled_rows, monkeypatch
):
    table = outputs.table("numbers", SCHEMA, keys=["key"], partition_by=["part"])
    expected = dict(
        collect_sorted_tuples(
            table.replace(
                spark.range(NUM_ROWS).selectExpr(
                    "nullif(id, 0) AS key", "id % 3 AS part"
                )
            )
        )
    )
    for batch in ([(None, 1), (1, 2), (-1, None)], [(1, 7), (2, 0)]):
        table.upsert(create_df(spark, SCHEMA, batch))
        expected.update(batch)
    assert shuffled_rows(table.read()) < 20

    written_dfs = []
    original_write_folder = store.StoredTable._write_folder
    monkeypatch.setattr(
        store.StoredTable,
        "_write_folder",
        lambda *args: written_dfs.append(args[1]) or original_write_folder(*args),
    )
    table.compact()
    assert shuffled_rows(*written_dfs) < 20
    assert_results_equal(table.read(), create_df(spark, SCHEMA, expected.items()))


def test_repeated_compactions_do_not_accumulate_small_files(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_VERSIONS", 4)
    table = outputs.table("numbers", SCHEMA, keys=["key"], partition_by=["part"])
    for key in range(4):
        table.upsert(create_df(spark, SCHEMA, [(key, 0)]), compact=True)
    assert collect_sorted_tuples(table.read()) == [(key, 0) for key in range(4)]
    assert len(table.read().inputFiles()) == 1


def test_published_fact_refreshes_incrementally_in_single_write(
    spark, late_rows_dir, outputs, searched
):
    settings = Settings(output_dir=outputs.root, fact_table="refreshed_fact")
    ensure_ride_fact(Study(spark, late_rows_dir, settings, known_at=date(2025, 12, 28)))
    with disable_broadcast_joins(spark):
        ensure_ride_fact(Study(spark, late_rows_dir, settings))
    assert outputs.ride_fact().version() == "00000002-whole"
    assert searched == [[1, 2, 3, 4, 5, 7], [5, 6, 7, 8]]
    assert_results_equal(
        outputs.ride_fact().read().drop("ride_week"),
        run_reference_sql("ride_fact_build", late_rows_dir),
    )


def test_initial_refresh_searches_full_history_only_once(
    spark, late_rows_dir, outputs, searched
):
    changes_df = ride_fact_refresh(
        spark, late_rows_dir, Settings(output_dir=outputs.root)
    )
    assert collect_sorted_tuples(changes_df, "ride_id", "change_type") == [
        (1, "update"),
        (2, "update"),
        (3, "update"),
        (8, "insert"),
    ]
    assert searched == [[1, 2, 3, 4, 5, 7], [5, 6, 7, 8]]
    assert_results_equal(
        outputs.ride_fact().read().drop("ride_week"),
        run_reference_sql("ride_fact_build", late_rows_dir),
    )
