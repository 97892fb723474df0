"""Tests that sketch-based estimates are within tolerance of the exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.operators import sketches
from ridegain.plans import behaviour
from tests.made_up import parse_utc
from tests.support import run_reference_sql, connect_duckdb, rows, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result_df, values_by_group, quantiles):
    """Check each group's key and count, and that each estimate is an observed value within 1% rank error."""
    stats_by_group = {row[:-4]: row[-4:] for row in collect_sorted_tuples(result_df)}
    assert stats_by_group.keys() == values_by_group.keys()
    for key, (count, *estimates) in stats_by_group.items():
        values = np.array(values_by_group[key])
        assert count == len(values)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert (
                np.mean(values < estimate) <= quantile + 0.01
                and np.mean(values <= estimate) >= quantile - 0.01
            )


def test_approx_active_riders(spark, data_dir):
    riders_by_region_week = defaultdict(lambda: defaultdict(set))
    for ride in rows(run_reference_sql("valid_rides", data_dir)):
        if (
            ride["is_business_ride"]
            and ride["rider_id"] is not None
            and ride["requested_at"]
        ):
            ride_date = ride["requested_at"].date()
            riders_by_region_week[ride["ride_request_region"]][
                ride_date - timedelta(days=ride_date.weekday())
            ].add(ride["rider_id"])
    result = collect_sorted_tuples(behaviour.approx_active_riders(spark, data_dir))
    assert len(result) == sum(map(len, riders_by_region_week.values()))
    for region, week, *estimates in result:
        for lookback_days, estimate in zip((0, 21, 99_999), estimates, strict=True):
            exact_count = len(
                set().union(
                    *(
                        ids
                        for ride_week, ids in riders_by_region_week[region].items()
                        if 0 <= (week - ride_week).days <= lookback_days
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(0.03 * exact_count, 1)


def test_approx_payment_quantiles(spark, data_dir):
    payments_by_group = defaultdict(list)
    for ride in rows(run_reference_sql("valid_rides", data_dir)):
        if (
            ride["ds"] >= "2025-01-01"
            and ride["requested_at"]
            and ride["is_business_ride"] is not None
        ):
            key = (
                ride["ride_request_region"],
                ride["is_business_ride"],
                ride["requested_at"] >= parse_utc("2025-08-04"),
            )
            payments_by_group[key].append(ride["rider_payment_usd"])
    assert_quantiles(
        behaviour.approx_payment_quantiles(spark, data_dir),
        payments_by_group,
        (0.5, 0.9, 0.99),
    )


def test_approx_activation_delay(spark, data_dir):
    signup_by_rider = dict(
        collect_sorted_tuples(
            connect_duckdb(data_dir)
            .sql("SELECT rider_id, signup_at FROM riders")
            .to_arrow_table()
        )
    )
    delays_by_month = defaultdict(list)
    for rider_id, activated_at in collect_sorted_tuples(
        run_reference_sql("rider_first_activation", data_dir)
    ):
        if activated_at and signup_by_rider.get(rider_id):
            delays_by_month[activated_at.date().replace(day=1),].append(
                int((activated_at - signup_by_rider[rider_id]) / timedelta(hours=1))
            )
    assert_quantiles(
        behaviour.approx_activation_delay(spark, data_dir),
        delays_by_month,
        (0.25, 0.5, 0.9),
    )


def test_estimates_stay_accurate_for_groups_exceeding_sketch_size(spark):
    # Five synthetic weeks of 100,000 riders each, with 50% overlap between consecutive weeks.
    week_index = F.floor(F.col("id") / 100_000)
    rides_df = spark.range(500_000).select(
        F.col("id").alias("ride_id"),
        (F.col("id") - 50_000 * week_index).alias("rider_id"),
        F.timestamp_seconds(
            parse_utc("2025-09-01").timestamp() + week_index * 7 * 86_400
        ).alias("requested_at"),
        F.col("id").cast("double").alias("rider_payment_usd"),
    )
    constant_columns = {
        "ride_request_region": "north",
        "ride_status": "finished",
        "is_business_ride": True,
        "is_concierge_ride": False,
        "ds": "2025-10-01",
    }
    rides_df = rides_df.withColumns(
        {name: F.lit(value) for name, value in constant_columns.items()}
    )
    assert collect_sorted_tuples(sketches.estimate_active_riders(rides_df))[-1][
        2:
    ] == pytest.approx((100_000, 250_000, 300_000), rel=0.03)
    payments_by_group = {("north", True, True): range(500_000)}
    assert_quantiles(
        sketches.estimate_payment_quantiles(rides_df, Settings()),
        payments_by_group,
        (0.5, 0.9, 0.99),
    )
