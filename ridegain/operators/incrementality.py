"""Build the incremental rides report from weekly rides, experiment lifts and excess activations."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, iso_labels, weeks_between
from ridegain.functions.rules import NEW_NP, NEW_PP, NP, PP, PRE_EXISTING
from ridegain.functions.uplift import (
    incremental_fraction,
    incremental_weight,
    round_to_bigint,
)
from ridegain.operators.joins import union_all
from ridegain.operators.lifts import LIFTS
from ridegain.operators.series import running_total
from ridegain.settings import Settings

SEGMENT_SUFFIXES = {PRE_EXISTING: "pre_existing", NEW_PP: "new_pp", NEW_NP: "new_np"}

WEEK_COLUMNS = ["week_num", "year_num", WEEK, "post_reward_week_num"]
PRE_EXISTING_COUNTS = ["num_rides_pre_existing", "cum_rides_pre_existing"]
PRE_EXISTING_COMPONENTS = ["pre_existing_rider_lift", "pre_existing_incr_rides"]
PP_COUNTS = ["num_rides_new_pp", "cum_rides_new_pp"]
NP_COUNTS = ["num_rides_new_np", "cum_rides_new_np"]
COMPONENTS = [
    "counterfactual_rides",
    "addl_rides",
    "incre_rides_from_counterfactual",
    "incre_rides_from_addl",
]
PP_COMPONENTS = [f"pp_{component}" for component in COMPONENTS]
NP_COMPONENTS = [f"np_{component}" for component in COMPONENTS]
REPORT_COLUMNS = [
    *WEEK_COLUMNS,
    *PRE_EXISTING_COUNTS,
    *PRE_EXISTING_COMPONENTS,
    *PP_COUNTS,
    "new_rider_pp_lift",
    *PP_COMPONENTS,
    *NP_COUNTS,
    *NP_COMPONENTS,
    "total_incre_rides",
    "total_observed_rides",
    "cum_total_incre_rides",
    "cum_total_observed_rides",
    "cum_baseline_rides",
    "progress_t_target",
]


def compute_excess_activations(
    predictions: DataFrame, by: Sequence[str], launch: date, *, rounded: bool = True
) -> DataFrame:
    """Compute the integer count and share of managed activations above the counterfactual, from launch onwards.

    If `rounded` is set, the prediction is first rounded half to even. Floating-point noise is removed
    beforehand, so exact halves round consistently regardless of the model's summation order.
    """
    managed = F.col("managed")
    predicted = F.col("predicted_managed")
    if rounded:
        predicted = round_to_bigint(F.round(predicted, 9))
    excess = (
        F.when(managed <= predicted, 0).otherwise(managed - predicted).try_cast("long")
    )
    return predictions.filter(F.col("week") >= launch).select(
        *by,
        "week",
        "managed",
        predicted.alias("predicted_managed"),
        excess.alias("addl_activations"),
        F.try_divide(excess, managed).alias("perc_addl_activations"),
    )


def pivot_weekly_shares(excess: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot weekly excess shares into `pp_share` and `np_share` columns."""

    def get_share(activation_type: str) -> Column:
        return F.max(
            F.when(
                F.col("activation_type") == activation_type,
                F.col("perc_addl_activations"),
            )
        )

    grouped = excess.groupBy(*by, F.col("week").alias(WEEK))
    return grouped.agg(get_share(PP).alias("pp_share"), get_share(NP).alias("np_share"))


def with_lifts(df: DataFrame, lifts: DataFrame) -> DataFrame:
    """Add each row's weekly lifts. The lookup has one row per week, so it is safe to broadcast."""
    return df.join(F.broadcast(lifts.select(WEEK, *LIFTS)), WEEK, "left")


def with_lifts_and_shares(
    df: DataFrame, lifts: DataFrame, excess: DataFrame
) -> DataFrame:
    """Add each row's weekly lifts and excess shares. Both have one row per week, so they are safe to broadcast."""
    return with_lifts(df, lifts).join(
        F.broadcast(pivot_weekly_shares(excess)), WEEK, "left"
    )


def with_week_labels(weeks: DataFrame, launch: date) -> DataFrame:
    """Add the ISO week, ISO year and number of full weeks since launch."""
    return weeks.withColumns(
        {**iso_labels(WEEK), "post_reward_week_num": weeks_between(launch, WEEK)}
    )


def pivot_segments(weekly_counts: DataFrame, launch: date) -> DataFrame:
    """Pivot to one labelled row per week, with weekly and cumulative ride columns for each segment."""
    agg_exprs = [
        F.max(F.when(F.col("user_type") == segment, F.col(metric))).alias(
            f"{metric}_{suffix}"
        )
        for segment, suffix in SEGMENT_SUFFIXES.items()
        for metric in ("num_rides", "cum_rides")
    ]
    return with_week_labels(weekly_counts.groupBy(WEEK).agg(*agg_exprs), launch)


def is_reported(settings: Settings) -> Column:
    """Return a predicate matching weeks with rides by pre-existing riders, or all weeks if `report_every_week` is set."""
    return F.lit(settings.report_every_week) | (F.col("num_rides_pre_existing") > 0)


def filter_reported_weeks(weeks: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the weeks included in the report."""
    return weeks.filter(is_reported(settings))


def with_pre_existing_increment(weeks: DataFrame) -> DataFrame:
    """Add incremental rides for pre-existing riders, based on their weekly lift."""
    incremental_rides = incremental_fraction("pre_existing_rider_lift") * F.col(
        "num_rides_pre_existing"
    )
    return weeks.withColumn(
        "pre_existing_incr_rides", round_to_bigint(incremental_rides)
    )


def _decompose_new_rides(
    rides_col: str, share_col: str, excess_fraction: Column
) -> list[Column]:
    """Decompose a new-rider segment's weekly rides into the four `COMPONENTS`."""
    counterfactual = round_to_bigint(F.col(rides_col) * (1 - F.col(share_col)))
    additional = F.col(rides_col) - counterfactual
    return [
        counterfactual,
        additional,
        round_to_bigint(
            incremental_fraction("pre_existing_rider_lift") * counterfactual
        ),
        round_to_bigint(excess_fraction * additional),
    ]


def with_new_rider_components(weeks: DataFrame) -> DataFrame:
    """Split new riders' rides between counterfactual and excess activations, and add the incremental rides of each.

    Rides by excess PP riders use the new-rider PP lift; rides by excess NP riders are fully incremental.
    """
    pp_exprs = _decompose_new_rides(
        "num_rides_new_pp", "pp_share", incremental_fraction("new_rider_pp_lift")
    )
    np_exprs = _decompose_new_rides("num_rides_new_np", "np_share", F.lit(1.0))
    return weeks.withColumns(
        dict(zip(PP_COMPONENTS + NP_COMPONENTS, pp_exprs + np_exprs, strict=True))
    )


def _sum_columns(columns: Sequence[str]) -> Column:
    return reduce(add, map(F.col, columns))


def _with_totals(
    weeks: DataFrame, increment_cols: Sequence[str], settings: Settings
) -> DataFrame:
    observed_cols = [f"num_rides_{suffix}" for suffix in SEGMENT_SUFFIXES.values()]
    totals = {
        "total_incre_rides": _sum_columns(increment_cols),
        "total_observed_rides": _sum_columns(observed_cols),
    }
    return (
        filter_reported_weeks(weeks, settings)
        .withColumns(totals)
        .withColumns({f"cum_{total}": running_total(total) for total in totals})
        .withColumn(
            "cum_baseline_rides",
            F.col("cum_total_observed_rides") - F.col("cum_total_incre_rides"),
        )
        .withColumn(
            "progress_t_target", F.col("cum_total_incre_rides") / settings.target_rides
        )
    )


def with_increments(weeks: DataFrame) -> DataFrame:
    """Add all components as integer ride counts, and sum the incremental ones into `total_incre_rides`."""
    increment_cols = [
        "pre_existing_incr_rides",
        *(name for name in PP_COMPONENTS + NP_COMPONENTS if "_incre_" in name),
    ]
    return with_new_rider_components(with_pre_existing_increment(weeks)).withColumn(
        "total_incre_rides", _sum_columns(increment_cols)
    )


def weekly_report(weeks: DataFrame, settings: Settings) -> DataFrame:
    """Build the report with integer ride counts from weekly segment rides, lifts and shares.

    A week with a missing lift or share has a null total, which the running total skips.
    """
    return _with_totals(with_increments(weeks), ["total_incre_rides"], settings).select(
        *REPORT_COLUMNS
    )


def unrounded_report(weeks: DataFrame, settings: Settings) -> DataFrame:
    """Build the report with fractional ride counts, so small weekly effects are not lost to rounding."""
    segments = {
        "pre_existing_incr_rides": PRE_EXISTING,
        "pp_incre_rides": NEW_PP,
        "np_incre_rides": NEW_NP,
    }
    increments = {
        name: F.col(f"num_rides_{SEGMENT_SUFFIXES[segment]}")
        * incremental_weight(F.lit(segment))
        for name, segment in segments.items()
    }
    return _with_totals(
        weeks.withColumns(increments), list(increments), settings
    ).select(
        WEEK,
        "total_observed_rides",
        "pp_share",
        "np_share",
        *increments,
        "total_incre_rides",
        "cum_total_incre_rides",
        "progress_t_target",
    )


def compute_report_range(
    weeks: DataFrame, lifts: DataFrame, intervals: DataFrame, settings: Settings
) -> DataFrame:
    """Compute report totals for each `counterfactual` scenario: the forecast and its lower and upper bounds.

    The same bound is applied to every week, so the cumulative range is a stress test, not a 95% interval.
    """

    def compute_totals(scenario: str, prediction_col: str) -> DataFrame:
        predictions = intervals.withColumn("predicted_managed", F.col(prediction_col))
        excess = compute_excess_activations(
            predictions, ["activation_type"], settings.launch
        )
        report = weekly_report(with_lifts_and_shares(weeks, lifts, excess), settings)
        output_cols = [
            WEEK,
            "total_incre_rides",
            "cum_total_incre_rides",
            "progress_t_target",
        ]
        return report.select(F.lit(scenario).alias("counterfactual"), *output_cols)

    scenarios = {
        "lower_95": "lower_95",
        "forecast": "predicted_managed",
        "upper_95": "upper_95",
    }
    return union_all(
        compute_totals(scenario, prediction_col)
        for scenario, prediction_col in scenarios.items()
    )


def find_missing_inputs(
    counts: DataFrame, lifts: DataFrame, excess: DataFrame
) -> DataFrame:
    """Return one row per week, segment and missing required lift or share, with the number of rides affected."""
    required_by = {
        "pre_existing_rider_lift": list(SEGMENT_SUFFIXES),
        "new_rider_pp_lift": [NEW_PP],
        "pp_share": [NEW_PP],
        "np_share": [NEW_NP],
    }
    null_checks = [
        F.when(F.col("user_type").isin(segments) & F.isnull(name), name)
        for name, segments in required_by.items()
    ]
    missing_input = F.explode(F.array_compact(F.array(*null_checks))).alias(
        "missing_input"
    )
    return with_lifts_and_shares(counts, lifts, excess).select(
        WEEK, "user_type", missing_input, "num_rides"
    )
