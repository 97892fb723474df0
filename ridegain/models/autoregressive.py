"""Regression models with autoregressive errors, used for the report's counterfactual.

    managed = intercept + beta * organic + u,  where u is AR(p) after differencing d times

Each model is a table row, fitted on its own group of weeks. Prediction uses only Spark SQL.
Rows are treated as consecutive time steps, even if weeks are missing between them.
"""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegain.functions.algebra import array_sum
from ridegain.models.estimation import Regression
from ridegain.operators.series import split_at_launch
from ridegain.settings import ArOrder

MAX_P = 4
MAX_D = 1
MIN_TRAIN_WEEKS = 20
Z_95 = 1.96

AR_TERMS = [f"ar{lag}" for lag in range(1, MAX_P + 1)]
COEFFICIENTS = ["intercept", "beta", *AR_TERMS]

# `fitted_values` holds the one-step-ahead predictions after the first p + d training weeks. `last_residuals` holds
# the last p + d values of u, most recent first, and is the initial state for forecasting.
MODEL_FIELDS = {
    "p": "int",
    "d": "int",
    "train_weeks": "bigint",
    "last_train_week": "date",
    **dict.fromkeys([*COEFFICIENTS, "sigma2"], "double"),
    "converged": "boolean",
    "training_weeks": "array<date>",
    "fitted_values": "array<double>",
    "last_residuals": "array<double>",
}
MODEL_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MODEL_FIELDS.items())
STATE_COLUMNS = ["converged", "training_weeks", "fitted_values", "last_residuals"]


def with_orders(series: DataFrame, orders: Sequence[ArOrder]) -> DataFrame:
    """Filter to the activation types in `orders` and add each type's `p` and `d` columns."""
    for order in orders:
        if not (1 <= order.p <= MAX_P and 0 <= order.d <= MAX_D):
            raise ValueError(
                f"{order} needs p from 1 to {MAX_P} and d from 0 to {MAX_D}"
            )
    order_exprs = [
        F.when(F.col("activation_type") == activation_type, _order_struct(p, d))
        for activation_type, p, d in orders
    ]
    return series.select("*", F.inline(F.array_compact(F.array(*order_exprs))))


def _order_struct(p: int, d: int) -> Column:
    return F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"))


def fit(
    training: DataFrame, by: Sequence[str], must_vary: Sequence[str] = ("organic",)
) -> DataFrame:
    """Fit one model per series and order (the `p` and `d` columns), using all rows in the group.

    A series that is too short, or constant in a `must_vary` column, gets a row with null coefficients. A fit
    that does not converge keeps its best coefficients, with `converged` set to false.
    """
    keys = [*by, "p", "d"]

    def fit_series(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        weeks = list(pdf["week"])
        model = dict.fromkeys(MODEL_FIELDS) | dict(zip(keys, key, strict=True))
        model.update(
            train_weeks=len(weeks), last_train_week=weeks[-1], training_weeks=weeks
        )
        if len(weeks) >= MIN_TRAIN_WEEKS and all(
            pdf[column].nunique() > 1 for column in must_vary
        ):
            managed = pdf["managed"].to_numpy(float)
            organic = pdf["organic"].to_numpy(float)
            regression = Regression(managed, organic, model["p"], model["d"])
            fit_result = regression.fit()
            (intercept, beta), num_lags = fit_result.regression, model["p"] + model["d"]
            model.update(
                zip(COEFFICIENTS, [intercept, beta, *fit_result.ar], strict=False),
                sigma2=regression.sigma2(fit_result),
                converged=fit_result.converged,
                fitted_values=managed[num_lags:] - regression.errors(fit_result),
                last_residuals=(managed - intercept - beta * organic)[::-1][:num_lags],
            )
        return pd.DataFrame([model])

    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in training.select(*by).dtypes),
            MODEL_SCHEMA,
        ]
    )
    series = training.select(*keys, "week", "managed", "organic").groupBy(*keys)
    return series.applyInPandas(fit_series, schema)


def _level_weights() -> Column:
    """Expand the AR and differencing polynomials into weights on the p + d preceding values of u."""
    ar = [F.lit(-1.0), *(F.zeroifnull(term) for term in AR_TERMS), F.lit(0.0)]
    weights = [ar[lag] - F.col("d") * ar[lag - 1] for lag in range(1, len(ar))]
    return F.slice(F.array(*weights), 1, F.col("p") + F.col("d"))


def _forecast_one_step(preceding: Column) -> Column:
    """Forecast the next u from its preceding values, most recent first. Return null if there are fewer than p + d."""
    return array_sum(
        F.transform("weights", lambda weight, lag: weight * F.get(preceding, lag))
    )


def _forecast_n_steps(state: Column, steps: Column) -> Column:
    """Forecast u `steps` ahead of `state` by applying the one-step forecast recursively."""
    path = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        state,
        lambda acc, _: F.array_prepend(acc, _forecast_one_step(acc)),
    )
    return F.get(path, 0)


def _with_predictions(
    series_with_phase: DataFrame, models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its model and add its `horizon` within the test phase, prediction and error."""
    series_window = Window.partitionBy(*by).orderBy("week")
    is_test = F.col("phase") == "test"
    linear_term = F.col("intercept") + F.col("beta") * F.col("organic")
    lagged_residuals = [
        F.lag(F.col("managed") - linear_term, lag).over(series_window)
        for lag in range(1, MAX_P + MAX_D + 1)
    ]
    forecast = _forecast_n_steps(F.col("last_residuals"), F.col("horizon"))
    expected_residual = F.when(is_test, forecast).otherwise(
        _forecast_one_step(F.col("preceding"))
    )
    forecast_inputs = {
        "weights": _level_weights(),
        "preceding": F.array(*lagged_residuals),
        "horizon": F.count_if(is_test).over(series_window).cast("int"),
    }
    return (
        series_with_phase.join(models, list(by), "left")
        .withColumns(forecast_inputs)
        .withColumn("predicted_managed", linear_term + expected_residual)
        .withColumn("error", F.col("managed") - F.col("predicted_managed"))
    )


def predict(
    series: DataFrame, models: DataFrame, by: Sequence[str], launch: date
) -> DataFrame:
    """Return one-step-ahead predictions before launch and the multi-step counterfactual from launch onward.

    The counterfactual starts from the model's saved state and never uses post-launch managed counts.
    """
    predictions = _with_predictions(
        split_at_launch(series, launch, inclusive=False), models, by
    )
    return predictions.select(
        *by, "week", "phase", "managed", "organic", "predicted_managed", "error"
    )


def intervals(
    series: DataFrame, models: DataFrame, by: Sequence[str], launch: date
) -> DataFrame:
    """Return the counterfactual with its 95% prediction interval, treating coefficients and organic counts as known."""
    post_launch = series.where(F.col("week") >= launch).withColumn(
        "phase", F.lit("test")
    )
    # The forecast variance is sigma2 times the cumulative sum of squared impulse responses.
    unit_impulse = F.lit([1.0] + [0.0] * (MAX_P + MAX_D - 1))
    impulse_response = _forecast_n_steps(unit_impulse, F.col("horizon") - 1)
    variance = F.col("sigma2") * F.sum(F.pow("echo", 2)).over(
        Window.partitionBy(*by).orderBy("week")
    )
    margin = Z_95 * F.col("std_error")
    return (
        _with_predictions(post_launch, models, by)
        .withColumn("echo", impulse_response)
        .select(
            *by,
            "week",
            "horizon",
            "managed",
            "predicted_managed",
            F.sqrt(variance).alias("std_error"),
        )
        .withColumn("lower_95", F.col("predicted_managed") - margin)
        .withColumn("upper_95", F.col("predicted_managed") + margin)
        .withColumn("is_above", F.col("managed") > F.col("upper_95"))
    )


def find_stale_models(
    series: DataFrame, models: DataFrame, by: Sequence[str], launch: date
) -> DataFrame:
    """Return the keys of series whose pre-launch weeks differ from their model's training weeks."""
    weeks = F.array_sort(F.collect_list("week")).alias("weeks")
    current_weeks = series.where(F.col("week") < launch).groupBy(*by).agg(weeks)
    joined = current_weeks.join(models, list(by), "full")
    return joined.where(~F.col("weeks").eqNullSafe(F.col("training_weeks"))).select(*by)


def find_unreproducible_models(
    predictions: DataFrame, models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the keys of series whose training predictions differ from their model's stored fitted values."""
    training = predictions.where(
        (F.col("phase") == "train") & F.col("predicted_managed").isNotNull()
    )
    sorted_predictions = F.array_sort(
        F.collect_list(F.struct("week", "predicted_managed"))
    )["predicted_managed"]
    within_tolerance = F.zip_with(
        "fitted_values",
        "values",
        lambda old, new: F.abs(new - old) <= 1e-6 * (1 + F.abs(old)),
    )
    return (
        models.where(F.col("fitted_values").isNotNull())
        .join(
            training.groupBy(*by).agg(sorted_predictions.alias("values")),
            list(by),
            "left",
        )
        .where(~F.forall(within_tolerance, lambda is_close: is_close).eqNullSafe(True))
        .select(*by)
    )


def compare_orders(
    series: DataFrame, by: Sequence[str], launch: date, holdout: int = 12
) -> DataFrame:
    """Fit every (p, d) order, holding out the last pre-launch weeks, and flag the one with the lowest holdout RMSE."""
    keys = [*by, "p", "d"]
    recency_rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("week")))
    orders = [
        _order_struct(p, d) for d in range(MAX_D + 1) for p in range(1, MAX_P + 1)
    ]
    candidates = (
        series.where(F.col("week") < launch)
        .withColumn("phase", F.when(recency_rank <= holdout, "test").otherwise("train"))
        .select("*", F.inline(F.array(*orders)))
    )
    models = fit(candidates.where(F.col("phase") == "train"), by)
    rmse_rank = F.row_number().over(
        Window.partitionBy(*by).orderBy("holdout_rmse", "d", "p")
    )
    return (
        _with_predictions(candidates.where(F.col("phase") == "test"), models, keys)
        .where(F.col("beta").isNotNull())
        .groupBy(*keys, "train_weeks", *COEFFICIENTS)
        .agg(F.sqrt(F.avg(F.pow("error", 2))).alias("holdout_rmse"))
        .withColumn("is_best", rmse_rank == 1)
    )
