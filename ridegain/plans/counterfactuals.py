"""Training, forecasting and validation for the no-launch counterfactual models of managed activations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.jobs.forecasts import (
    load_or_fit_models,
    load_or_fit_regional_models,
    ensure_models,
    export_forecasts,
)
from ridegain.jobs.ride_fact import ensure_ride_fact
from ridegain.jobs.training import fit_models, fit_regional_models, train_and_score
from ridegain.models import autoregressive, linear
from ridegain.models.metrics import score
from ridegain.models.summary import summarise
from ridegain.operators.activations import BY_REGION_AND_TYPE, BY_TYPE
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.scratch import stage
from ridegain.study import Study


def linear_model_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression of managed activations on organic activations for each activation type."""
    return linear.fit(
        Study(spark, data_dir, settings).activation_matrix(), BY_TYPE, settings.launch
    )


def linear_model_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the linear model's fitted and forecast weekly managed activations, with residuals."""
    return Study(spark, data_dir, settings).linear_predictions()


def linear_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the linear model's MAE, MSE, RMSE and R-squared for the training and test periods."""
    return score(Study(spark, data_dir, settings).linear_predictions(), BY_TYPE)


def excess_activation_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly share of managed activations in excess of the linear counterfactual."""
    return Study(spark, data_dir, settings).linear_excess()


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each region's linear model with weekly pre-launch refits and a four-week forecast horizon."""
    return linear.backtest(
        Study(spark, data_dir, settings).regional_series(),
        BY_REGION_AND_TYPE,
        settings.launch,
    )


def placebo_launch_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate excess activations with the linear model at the actual launch and at earlier placebo dates."""
    series = Study(spark, data_dir, settings).activation_matrix()
    return linear.placebo_test(
        series, BY_TYPE, settings.launch, settings.first_placebo, settings.panel_weeks
    )


def ar_model_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save a regression with autoregressive errors for each activation type."""
    study = Study(spark, data_dir, settings)
    return fit_models(study.activation_matrix(), study.outputs, settings).drop(
        *autoregressive.STATE_COLUMNS
    )


def ar_model_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the autoregressive models' pre-launch one-step-ahead predictions and post-launch counterfactual."""
    study = Study(spark, data_dir, settings)
    return autoregressive.predict(
        study.activation_series, load_or_fit_models(study), BY_TYPE, settings.launch
    )


def counterfactual_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the counterfactual's 95% prediction intervals and flag weeks whose activations exceed them."""
    study = Study(spark, data_dir, settings)
    return autoregressive.intervals(
        study.activation_series, load_or_fit_models(study), BY_TYPE, settings.launch
    )


def ar_model_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each fitted model's coefficients, standard errors, information criteria and residual diagnostics."""
    study = Study(spark, data_dir, settings)
    return summarise(
        study.activation_series, load_or_fit_models(study), BY_TYPE, settings.launch
    )


def ar_order_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each candidate autoregressive order on the last twelve weeks before the launch."""
    return autoregressive.compare_orders(
        Study(spark, data_dir, settings).activation_series, BY_TYPE, settings.launch
    )


def regional_ar_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save an autoregressive model for every region and activation type."""
    study = Study(spark, data_dir, settings)
    models = fit_regional_models(study.regional_series(), study.outputs, settings)
    is_fitted = F.col("sigma2").isNotNull().alias("is_fitted")
    return models.select(
        *BY_REGION_AND_TYPE,
        "train_weeks",
        is_fitted,
        *autoregressive.COEFFICIENTS,
        "sigma2"
    )


def regional_ar_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each region's counterfactual from its saved model, with 95% intervals to identify significant excess."""
    study = Study(spark, data_dir, settings)
    series = stage(study.regional_series(), "regional-series")
    models = load_or_fit_regional_models(series, study.outputs, settings)
    return autoregressive.intervals(series, models, BY_REGION_AND_TYPE, settings.launch)


def activation_model_training(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and evaluate the linear and autoregressive (AR) models on the ride fact table, and save the AR models.

    Returns one row per activation type, model and phase. The launch week is training data for the linear model but
    test data for the AR model. Test errors include the launch effect, so they are expected to be larger.
    """
    study = Study(spark, data_dir, settings)
    ensure_ride_fact(study)
    return train_and_score(study.activation_series, study.outputs, settings)


def activation_forecast_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast managed activations from the saved models, and export the forecasts and excess activations.

    Models are fitted only if none are saved, which keeps the counterfactual stable across weekly runs. Saved models
    are rejected if the series' pre-launch weeks differ from those they were trained on.
    """
    study = Study(spark, data_dir, settings)
    ensure_models(study)
    return export_forecasts(study.activation_series, study.outputs, settings)
