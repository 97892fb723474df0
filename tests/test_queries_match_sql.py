"""Test that every query with reference SQL matches that SQL's result in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from ridegain.plans.catalog import QUERIES, has_sql
from tests.made_up import write_tables
from tests.support import (
    assert_results_equal,
    run_reference_sql,
    rows,
    collect_sorted_tuples,
    disable_broadcast_joins,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# One query per access pattern on the stored fact table.
FACT_TABLE_QUERIES = [
    "incrementality_report_linear",
    "incrementality_by_region",
    "org_incremental_rides",
    "segment_ledger_upsert",
    "segment_definition_crosstab",
    "program_switch_flows",
    "matched_rider_effect",
    "launch_event_study",
    "source_freshness",
    "rider_program_history",
    "org_clustered_launch_effect",
]
# Together, these queries cover every lookup join.
LOOKUP_JOIN_QUERIES = [
    "ride_fact_build",
    "program_type_cleaning",
    "business_ride_enrichment",
    "ride_exclusion_audit",
    "matched_rider_effect",
    "stream_weekly_incremental_rides",
    "stream_first_activation",
    "org_rule_change_impact",
]


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    """Run the selected queries on the edge-case dataset concurrently, since each leaves most cores idle."""

    def run_query(name):
        result = QUERIES[name](spark, odd_dir)
        return result, result.toArrow()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "odd_results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(odd_results, odd_dir, name, capsys):
    result, actual = odd_results[name].result()
    assert actual.num_rows > 0
    assert_results_equal(actual, run_reference_sql(name, odd_dir))
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", FACT_TABLE_QUERIES)
def test_query_matches_sql_using_stored_fact_table(
    spark, sample_dir, with_sample_fact, name
):
    assert_results_equal(
        QUERIES[name](spark, sample_dir, with_sample_fact),
        run_reference_sql(name, sample_dir),
    )


def test_sample_fact_table_matches_sql(sample_dir, with_sample_fact, outputs):
    assert_results_equal(
        outputs.ride_fact().read().drop("ride_week"),
        run_reference_sql("ride_fact_build", sample_dir),
    )


@pytest.mark.parametrize("name", LOOKUP_JOIN_QUERIES)
def test_query_matches_sql_without_broadcast_joins(spark, odd_dir, name):
    with disable_broadcast_joins(spark):
        assert_results_equal(
            QUERIES[name](spark, odd_dir), run_reference_sql(name, odd_dir)
        )


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("new_rider_weekly_rides", 44),
        ("seasonal_share_export", 52),
        ("join_key_audit", 7),
        ("source_freshness", 6),
        ("bootstrap_launch_effect", 3),
        ("weekly_incrementality_report", 0),
        ("stream_ride_ingest", 0),
        ("org_clustered_launch_effect", 3),
        ("org_rule_change_impact", 66),
    ],
)
def test_query_row_count_on_empty_tables(spark, tmp_path, name, row_count):
    assert QUERIES[name](spark, write_tables(tmp_path)).count() == row_count


def test_vintages_match_point_in_time_counts(spark, odd_dir):
    expected, previous = [], {}
    for as_of_date in (date(2025, 11, 2), date(2025, 12, 7), date(2026, 1, 4)):
        for row in rows(run_reference_sql("segment_weeks", odd_dir, as_of_date)):
            key = (row["user_type"], row["starting_week_date"])
            count = row["num_rides"]
            if row["starting_week_date"] <= as_of_date:
                expected.append(
                    (
                        as_of_date,
                        *key,
                        count,
                        count - previous[key] if key in previous else None,
                    )
                )
                previous[key] = count
    assert any(revision for *_, revision in expected)
    assert collect_sorted_tuples(QUERIES["report_vintages"](spark, odd_dir)) == sorted(
        expected
    )


def test_history_check_compares_launch_and_current_snapshots(spark, odd_dir):
    def get_snapshot(as_of_date):
        matrix = collect_sorted_tuples(
            run_reference_sql("activation_matrix", odd_dir, as_of_date)
        )
        return {row[:2]: row[2:4] for row in matrix if row[1] < date(2025, 8, 4)}

    def get_status(key):
        if key in old and key in new:
            return "same" if old[key] == new[key] else "changed"
        return "removed" if key in old else "added"

    old = get_snapshot(date(2025, 8, 3))
    new = get_snapshot(None)
    nulls = (None, None)
    expected = [
        (*key, *old.get(key, nulls), *new.get(key, nulls), get_status(key))
        for key in sorted(old | new)
    ]
    assert {row[-1] for row in expected} == {"same", "changed", "removed", "added"}
    assert (
        collect_sorted_tuples(QUERIES["model_history_check"](spark, odd_dir))
        == expected
    )
