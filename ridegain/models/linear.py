"""Least-squares regression (managed = intercept + slope * organic), with backtests and placebo tests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridegain.operators.series import fill_weeks, split_at_launch


def _linear_coefficients(
    is_training: Column, window: WindowSpec | None = None
) -> dict[str, Column]:
    """Compute the slope and intercept over a group's or window's training rows. Constant `organic` gives slope 0."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    y = F.when(is_training, F.col("managed"))
    x = F.when(is_training, F.col("organic"))
    slope = F.when(apply_window(F.min(x)) == apply_window(F.max(x)), 0.0).otherwise(
        apply_window(F.regr_slope(y, x))
    )
    return {
        "slope": slope,
        "intercept": apply_window(F.avg(y)) - slope * apply_window(F.avg(x)),
    }


def _linear_prediction(organic_col: str) -> Column:
    return F.col("intercept") + F.col("slope") * F.col(organic_col)


def fit(series: DataFrame, by: Sequence[str], launch: date) -> DataFrame:
    """Fit one linear model per series on the weeks up to and including the launch week."""
    coefficients = [
        column.alias(name) for name, column in _linear_coefficients(F.lit(True)).items()
    ]
    training = series.filter(F.col("week") <= launch).groupBy(*by)
    return training.agg(
        *coefficients,
        F.count("*").alias("train_weeks"),
        F.max("week").alias("last_train_week"),
    )


def apply(series: DataFrame, models: DataFrame, by: Sequence[str]) -> DataFrame:
    """Predict each week using previously fitted models. Predictions are null for series without a model."""
    prediction = _linear_prediction("organic").alias("predicted_managed")
    return series.join(models, list(by), "left").select(
        *by, "week", "managed", "organic", prediction
    )


def predict(series: DataFrame, by: Sequence[str], launch: date) -> DataFrame:
    """Return each week's prediction and error under the same model as `fit`, or nulls if there is no training data.

    The coefficients are window aggregates, which avoids a self-join and evaluates the series only once.
    """
    return (
        split_at_launch(series, launch, inclusive=True)
        .withColumns(
            _linear_coefficients(F.col("phase") == "train", Window.partitionBy(*by))
        )
        .select(
            *by,
            "week",
            "phase",
            "managed",
            "organic",
            _linear_prediction("organic").alias("predicted_managed"),
        )
        .withColumn("error", F.col("managed") - F.col("predicted_managed"))
    )


def _compute_rolling_origin_errors(
    series: DataFrame, by: Sequence[str], min_horizon: int, max_horizon: int
) -> DataFrame:
    """Refit at every row of gap-free series and compute errors from `min_horizon` to `max_horizon` weeks ahead.

    The fits are an expanding-window aggregate, so they take a single pass over each series.
    """
    series_window = Window.partitionBy(*by).orderBy("week")
    future_rows = F.collect_list(F.struct("managed", "organic")).over(
        series_window.rowsBetween(min_horizon, max_horizon)
    )
    origins = series.withColumns(
        {
            **_linear_coefficients(F.lit(True), series_window),
            "train_weeks": F.count("managed").over(series_window),
            "ahead": future_rows,
        }
    )
    return origins.select(
        "*", F.posexplode("ahead").alias("position", "scored")
    ).select(
        *by,
        F.col("week").alias("origin"),
        "train_weeks",
        (F.col("position") + min_horizon).alias("horizon"),
        "scored.managed",
        (F.col("scored.managed") - _linear_prediction("scored.organic")).alias("error"),
    )


def backtest(
    series: DataFrame,
    by: Sequence[str],
    launch: date,
    min_weeks: int = 20,
    max_horizon: int = 4,
) -> DataFrame:
    """Compute rolling-origin error metrics per horizon using only pre-launch weeks. The series must have no gaps."""
    error = F.col("error")
    return (
        _compute_rolling_origin_errors(
            series.filter(F.col("week") < launch), by, 1, max_horizon
        )
        .filter(F.col("train_weeks") >= min_weeks)
        .groupBy(*by, "horizon")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def placebo_test(
    series: DataFrame,
    by: Sequence[str],
    launch: date,
    first_placebo: date,
    num_weeks: int,
) -> DataFrame:
    """Compute excess managed activations over `num_weeks` weeks from the actual launch and each placebo launch.

    Placebo launches are the Mondays from `first_placebo` onward whose evaluation window ends before the launch.
    """
    origin, error = F.col("origin"), F.col("error")
    is_placebo = (origin >= first_placebo) & (
        F.datediff(F.lit(launch), origin) >= 7 * num_weeks
    )
    return (
        _compute_rolling_origin_errors(
            fill_weeks(series, by, fill=None), by, 0, num_weeks - 1
        )
        .filter((is_placebo | (origin == launch)) & error.isNotNull())
        .groupBy(*by, origin.alias("launch_week"), is_placebo.alias("is_placebo"))
        .agg(
            F.count("*").alias("weeks"),
            F.sum("managed").alias("managed"),
            F.sum(error).alias("net_excess"),
            F.sum(F.greatest(error, F.lit(0.0))).alias("clipped_excess"),
        )
        .withColumn("excess_share", F.try_divide("clipped_excess", "managed"))
    )
