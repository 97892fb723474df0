"""Program activations per rider, week and region."""

from pyspark.sql import DataFrame, SparkSession

from ridegain.operators import activations
from ridegain.operators.activations import BY_TYPE
from ridegain.operators.series import split_at_launch, with_lags
from ridegain.settings import DEFAULTS, Settings
from ridegain.study import Study


def rider_latest_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each rider's latest program activation, labelled PP if they had a prior ride and NP otherwise."""
    return Study(spark, data_dir, settings).latest_activations()


def weekly_activations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count activated riders per week, cleaned program type and activation type."""
    return activations.count_weekly_activations(
        Study(spark, data_dir, settings).latest_activations()
    )


def activation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly managed and organic activations in wide format, as input to the counterfactual models."""
    return Study(spark, data_dir, settings).activation_matrix()


def activation_lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the activation series with two backfilled lags of organic activations and a pre/post-launch label."""
    series = (
        Study(spark, data_dir, settings)
        .activation_matrix()
        .select(*BY_TYPE, "week", "managed", "organic")
    )
    lagged = with_lags(series, BY_TYPE, "organic", lags=2)
    return split_at_launch(
        lagged, settings.launch, inclusive=False, labels=("pre", "post")
    )


def regional_activation_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled weekly activations per home region and activation type."""
    return Study(spark, data_dir, settings).regional_series()
