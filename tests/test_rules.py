"""Edge-case tests for the business rules, using hand-written expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.functions import calendar, rules, uplift
from ridegain.operators.incrementality import weekly_report, with_lifts_and_shares
from ridegain.operators.series import fill_weeks, running_total, with_lags
from ridegain.study import Study
from tests.made_up import RideScenario, parse_utc
from tests.support import create_df, rows, collect_sorted_tuples

LAUNCH_DATE = date(2025, 8, 4)


def assert_expression_cases(spark, schema, expression, cases):
    """Check an expression against cases of the form (*inputs, expected)."""
    result_df = create_df(spark, schema, [case[:-1] for case in cases]).select(
        expression.alias("value")
    )
    assert [row["value"] for row in rows(result_df)] == [case[-1] for case in cases]


@pytest.mark.parametrize(
    "run_date", [date(2026, 1, 5), date(2026, 1, 7), date(2026, 1, 11)]
)
def test_report_covers_last_complete_week(run_date):
    settings = Settings(run_date=run_date)
    assert (settings.report_start, settings.report_end) == (
        date(2025, 12, 29),
        date(2026, 1, 4),
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"launch": date(2025, 8, 5)},
        {"run_date": date(2025, 8, 10)},
        {"target_rides": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_weeks_use_utc_and_span_year_boundary(spark):
    week = calendar.utc_week("time")
    label = F.concat_ws(" ", week, *calendar.iso_labels(week).values())
    cases = [
        (parse_utc("2025-12-28T23:59:59.999999"), "2025-12-22 52 2025"),
        (parse_utc("2025-12-29"), "2025-12-29 1 2026"),
        (parse_utc("2026-01-01T12:00"), "2025-12-29 1 2026"),
        (parse_utc("1969-12-28T23:59:59.500000"), "1969-12-22 52 1969"),
    ]
    assert_expression_cases(spark, "time timestamp", label, cases)


def test_program_type_cleaning(spark):
    cleaned_type = rules.clean_program_type(
        "raw", "activated", "eligibility", date(2021, 8, 12)
    )
    cases = [
        (None, parse_utc("2021-08-11T23:59:59"), "Eligible", "pre-btp"),
        (None, parse_utc("2021-08-12"), "Eligible", "organic"),
        (None, None, "Eligible", None),
        ("autopay", None, "Eligible", "managed"),
        ("manual expense", parse_utc("2021-06-01"), "Eligible", "managed"),
        ("autopay", None, "eligible", "organic"),
        ("autopay", None, None, "organic"),
        ("organic", parse_utc("2021-06-01"), "Eligible", "organic"),
        ("Autopay", None, "Eligible", "Autopay"),
    ]
    assert_expression_cases(
        spark,
        "raw string, activated timestamp, eligibility string",
        cleaned_type,
        cases,
    )


def test_user_type(spark):
    cases = [
        (
            parse_utc("2025-08-03T23:59:59"),
            parse_utc("2025-09-01"),
            "pre-existing-user",
        ),
        (parse_utc("2025-08-04"), parse_utc("2025-08-04"), "new-user-NP"),
        (parse_utc("2025-08-04"), parse_utc("2025-08-03T23:59:59"), "new-user-PP"),
        (parse_utc("2025-08-04"), None, "new-user-PP"),
        (None, parse_utc("2025-09-01"), "missing_data_to_identify"),
    ]
    assert_expression_cases(
        spark,
        "first timestamp, signup timestamp",
        rules.user_type("first", "signup", LAUNCH_DATE),
        cases,
    )


def test_activation_type_uses_elapsed_time(spark):
    first_ride_at = parse_utc("2025-03-01T23:00")
    cases = [
        (first_ride_at, parse_utc("2025-03-02T01:00"), "NP"),
        (first_ride_at, parse_utc("2025-03-02T22:59:59.999999"), "NP"),
        (first_ride_at, parse_utc("2025-03-02T23:00"), "PP"),
        (first_ride_at, None, "NP"),
        (None, first_ride_at, "NP"),
    ]
    assert_expression_cases(
        spark,
        "first timestamp, activated timestamp",
        rules.activation_type("first", "activated"),
        cases,
    )


def test_rounding_is_half_to_even(spark):
    cases = [
        (2.5, 2),
        (3.5, 4),
        (-0.5, 0),
        (-1.5, -2),
        (2.5000000000000004, 3),
        (1e30, None),
        (None, None),
    ]
    assert_expression_cases(
        spark, "x double", uplift.round_to_bigint(F.col("x")), cases
    )


def test_running_total_returns_null_for_null_input_then_resumes(spark):
    cases = [
        (date(2025, 12, 22), 5, 5),
        (date(2025, 12, 29), None, None),
        (date(2026, 1, 5), 2, 7),
    ]
    assert_expression_cases(
        spark, "starting_week_date date, n bigint", running_total("n"), cases
    )


def test_lags_are_backfilled_only_when_series_is_long_enough(spark):
    mondays = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 3, 3), date(2025, 3, 10)]
    data = [(length, mondays[i], 10 + i) for length in (1, 2, 4) for i in range(length)]
    lagged_df = with_lags(
        create_df(spark, "length int, week date, n bigint", data),
        ["length"],
        "n",
        lags=2,
    )
    assert collect_sorted_tuples(lagged_df, "length", "n", "n_lag1", "n_lag2") == [
        (1, 10, None, None),
        (2, 10, 10, None),
        (2, 11, 10, None),
        (4, 10, 10, 10),
        (4, 11, 10, 10),
        (4, 12, 11, 10),
        (4, 13, 12, 11),
    ]


def test_missing_weeks_are_zero_filled_through_last_week(spark):
    series_df = create_df(
        spark,
        "kind string, week date, n bigint",
        [("a", date(2025, 1, 6), 1), ("a", date(2025, 1, 20), 2)],
    )
    filled_df = fill_weeks(series_df, ["kind"], last=date(2025, 2, 3))
    assert [row["n"] for row in rows(filled_df, "week")] == [1, 0, 2, 0, 0]


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Build a Study from a few synthetic riders, each exercising one business rule."""
    scenario = RideScenario()
    scenario.add("orgs", org_id=1, bp_rewards_eligible="Eligible")
    for rider_id in (1, 2, 3, 5, 6):
        scenario.rider(rider_id)

    # Rider 1 has one valid business ride and one personal ride; the remaining rides are invalid.
    scenario.ride(1, "2025-02-03T08:00", user=10)
    scenario.ride(
        1,
        "2025-02-04T08:00",
        confirmed=False,
        is_business_ride=False,
        rider_payment_usd=0.0,
    )
    scenario.ride(1, "2025-02-05T08:00", confirmed=False)
    for null_column in (
        "ride_status",
        "is_concierge_ride",
        "rider_payment_usd",
        "is_business_ride",
    ):
        scenario.ride(1, "2025-02-06T08:00", **{null_column: None})
    scenario.ride(1, "2021-04-30T08:00", ds="2021-05-01")
    # Rider 2 has only personal rides, and rider 4 is missing from the riders table.
    scenario.ride(2, "2025-02-03T08:00", is_business_ride=False)
    scenario.ride(4, "2025-02-03T08:00", user=40)
    # Rider 3's ride counts are tied across two programs and no program.
    for program_user_id in (31, None, 30):
        scenario.ride(3, "2025-02-03T08:00", user=program_user_id)
    # Riders 5 and 6 activate a managed program on the Sunday of launch week, at 00:00 and 10:00 respectively.
    for rider_id, hour in ((5, "00"), (6, "10")):
        scenario.ride(
            rider_id, f"2025-08-10T{hour}:00", user=10 * rider_id, kind="autopay", org=1
        )
        scenario.ride(
            rider_id, "2025-08-11T09:00", user=10 * rider_id, kind="autopay", org=1
        )
    return Study(spark, scenario.write(tmp_path_factory.mktemp("story")))


def test_fact_contains_only_valid_rides_of_known_business_riders(story):
    fact_rows = rows(story.population.ride_fact(), "ride_id")
    assert [row["rider_id"] for row in fact_rows] == [1, 1, 3, 3, 3, 5, 5, 6, 6]
    assert fact_rows[0]["user_first_bp_activated_at"] == parse_utc("2021-04-30T08:00")
    assert fact_rows[2]["most_used_business_program_user_id"] == 30
    assert [fact_rows[0]["sub_user_type"], fact_rows[-1]["sub_user_type"]] == [
        "pre-existing-user-organic",
        "new-user-PP-managed",
    ]


def test_activation_during_sunday_counts_from_next_week(story):
    launch_week = date(2025, 8, 4)
    next_week = date(2025, 8, 11)
    assert collect_sorted_tuples(
        story.counted_rides(), "rider_id", "starting_week_date"
    ) == [(5, launch_week), (5, next_week), (6, next_week)]


def test_weeks_without_pre_existing_rides_require_report_every_week(story):
    weeks_df = with_lifts_and_shares(
        story.report_weeks(), story.lifts(), story.linear_excess()
    )
    assert weekly_report(weeks_df, Settings()).isEmpty()
    report_rows = rows(
        weekly_report(weeks_df, Settings(report_every_week=True)), "starting_week_date"
    )
    assert [row["cum_total_observed_rides"] for row in report_rows] == [1] + [3] * 21
