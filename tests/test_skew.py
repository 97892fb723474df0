"""Tests that skew-aware operators match standard Spark results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.operators import joins
from ridegain.operators.joins import (
    _salts,
    salt_with_input_split,
    fits_broadcast,
    lookup_join,
    build_skew_probes,
)
from ridegain.operators.ordering import get_first_per_group, with_previous, with_rank
from ridegain.operators.programs import first_activations
from ridegain.sources.scratch import stage
from ridegain.study import Study
from tests.support import (
    assert_results_equal,
    create_df,
    session_options,
    collect_sorted_tuples,
    disable_broadcast_joins,
)

NUM_ROWS = 60_000


@pytest.fixture
def full_size_plans(spark):
    """Disable broadcast joins and AQE partition coalescing."""
    with disable_broadcast_joins(spark), session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 1_000
    )
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(500).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(full_size_plans, skewed, lookup, how):
    assert_results_equal(
        lookup_join(skewed, lookup, "key", how, spread_by="id"),
        skewed.join(lookup, "key", how),
    )


def get_max_partition_fraction(df):
    partition_counts_df = (
        df.withColumn("partition", F.spark_partition_id()).groupBy("partition").count()
    )
    return partition_counts_df.agg(F.max("count")).first()[0] / NUM_ROWS


def test_salted_join_distributes_hot_and_null_keys(full_size_plans, skewed, lookup):
    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(lookup_join(skewed, lookup, "key", spread_by="id"))
        < 1 / 5
    )


def test_salted_join_distributes_and_preserves_duplicate_rows(
    spark, full_size_plans, lookup
):
    skewed_id = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    duplicates_df = spark.range(0, NUM_ROWS, numPartitions=64).select(
        skewed_id.alias("id"), skewed_id.alias("key")
    )
    joined_df = lookup_join(
        duplicates_df, lookup, "key", spread_by=salt_with_input_split("id")
    )
    assert_results_equal(joined_df, duplicates_df.join(lookup, "key", "left"))
    assert get_max_partition_fraction(joined_df) < 1 / 5


@pytest.mark.parametrize(
    ("key", "hot_keys"), [("id", 0), ("if(id % 3 = 0, 7, id)", 1), ("id % 300", 300)]
)
def test_lookup_replication_is_bounded_by_multiple_of_partition_count(
    spark, key, hot_keys
):
    num_partitions = 20_000
    keys_df = spark.range(3_000_000).selectExpr(f"{key} AS key")
    with session_options(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        hot_key_fractions = build_skew_probes(keys_df, "key")["key"]()
    assert len(hot_key_fractions) == hot_keys
    salt_counts = [
        count
        for (count,) in collect_sorted_tuples(
            spark.range(300).select(
                _salts(F.xxhash64("id"), hot_key_fractions, num_partitions)
            )
        )
    ]
    assert sum(salt_counts) < 4 * num_partitions + len(salt_counts)
    assert (
        max(salt_counts) >= max(hot_key_fractions.values(), default=0) * num_partitions
    )


def test_broadcast_requires_known_size_within_threshold(spark, lookup):
    staged_df = stage(lookup, "lookup")
    assert fits_broadcast(staged_df)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "key int")
    assert not fits_broadcast(unknown_size_df)
    assert not fits_broadcast(unknown_size_df.join(staged_df, "key", "left_semi"))
    for threshold in ("1k", "1000b", "-1"):
        with session_options(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert not fits_broadcast(staged_df)


def test_first_per_group_sorts_nulls_last(spark):
    data = [
        (1, None, 1, "a"),
        (1, 5, None, "b"),
        (1, 5, 9, "c"),
        (None, None, None, "d"),
    ]
    result_df = get_first_per_group(
        create_df(spark, "g int, x int, y int, tag string", data),
        ["g"],
        ["x", "y"],
        carry=["tag"],
    )
    assert collect_sorted_tuples(result_df) == [(None, None, None, "d"), (1, 5, 9, "c")]


def test_with_previous_matches_window_lag_across_partitions(full_size_plans, skewed):
    df = skewed.dropna().withColumn("value", F.when(F.col("id") % 7 != 0, F.col("id")))
    expected_df = df.withColumn(
        "previous", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_results_equal(
        with_previous(df, "key", ["id"], "value", "previous"), expected_df
    )


def test_with_rank_matches_window_rank_across_partitions_with_ties(
    full_size_plans, skewed
):
    df = skewed.withColumn("value", F.greatest(F.hash("id") % 5_000, F.lit(0)) / 4)
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_results_equal(with_rank(df, "key", "value", "rank", "id"), expected_df)


def test_first_activations_avoids_join_explosion_on_hot_ride_id(spark, full_size_plans):
    # A many-to-many join on ride_id would produce 3.6 billion rows.
    single_ride_df = spark.range(NUM_ROWS).withColumns(
        {"ride_id": F.lit(1), "ds": F.lit("2025-02-01")}
    )
    tags_df = single_ride_df.withColumn("business_program_user_id", F.col("id"))
    records_df = single_ride_df.withColumns(
        {
            "passenger_key": F.col("id"),
            "org_id": F.col("id"),
            "requested_at": F.timestamp_seconds("id"),
            "status": F.lit("finished"),
        }
    )
    eligible_riders_df = spark.range(5, NUM_ROWS).toDF("rider_id")
    activations_df = first_activations(
        tags_df, records_df, eligible_riders_df, Settings().history_cutoff
    )
    assert collect_sorted_tuples(activations_df.groupBy("org_id").count()) == [
        (5, NUM_ROWS)
    ]


def test_fact_probes_skew_once_per_table_on_recent_loads_only(
    spark, odd_dir, monkeypatch
):
    plans, original_hot_shares = [], joins._hot_shares

    def spy_hot_shares(df, hashes):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_hot_shares(df, hashes)

    monkeypatch.setattr(joins, "_hot_shares", spy_hot_shares)
    with disable_broadcast_joins(spark):
        Study(spark, odd_dir).population.ride_fact()
    plans_with_ds = [plan for plan in plans if "ds#" in plan]
    assert (len(plans), len(plans_with_ds)) == (4, 2)
    assert all(">= 2021-05-01" in plan for plan in plans_with_ds)
