"""Generate forecasts from the saved models and export them."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.errors import ModelMismatchError
from ridegain.jobs.training import fit_models, fit_regional_models
from ridegain.models import autoregressive
from ridegain.operators.activations import BY_REGION_AND_TYPE, BY_TYPE
from ridegain.operators.incrementality import compute_excess_activations
from ridegain.outputs import Outputs
from ridegain.session import run_concurrently
from ridegain.settings import Settings
from ridegain.study import Study

log = logging.getLogger(__name__)


def _validate_models(
    models: DataFrame, series: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Return the models, or raise if their training weeks differ from the series' pre-launch weeks."""
    stale = autoregressive.find_stale_models(
        series, models, by, settings.launch
    ).first()
    if stale is not None:
        raise ModelMismatchError(
            f"the {', '.join(stale)} series has other weeks before the launch than its saved model "
            "was trained on; train the models again"
        )
    return models


def load_models(series: DataFrame, outputs: Outputs, settings: Settings) -> DataFrame:
    """Load the saved models and validate them against the series."""
    return _validate_models(outputs.ar_models().read(), series, BY_TYPE, settings)


def ensure_models(study: Study, retrain: bool = False) -> None:
    """Fit and save the models if none exist or `retrain` is set."""
    if retrain or not study.outputs.ar_models().exists():
        fit_models(study.activation_series, study.outputs, study.settings)


def load_or_fit_regional_models(
    series: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Load and validate the saved regional models, or fit and save them if none exist."""
    if not outputs.regional_ar_models().exists():
        return fit_regional_models(series, outputs, settings)
    return _validate_models(
        outputs.regional_ar_models().read(), series, BY_REGION_AND_TYPE, settings
    )


def load_or_fit_models(study: Study) -> DataFrame:
    """Load and validate the saved models, or fit and save them if none exist."""
    get_models = load_models if study.outputs.ar_models().exists() else fit_models
    return get_models(study.activation_series, study.outputs, study.settings)


def export_forecasts(
    series: DataFrame, outputs: Outputs, settings: Settings, rounded: bool = True
) -> DataFrame:
    """Write the counterfactual forecasts and excess activations to a table and one CSV per activation type."""
    models = load_models(series, outputs, settings)
    totals = series.agg(
        *(F.zeroifnull(F.sum(column)) for column in ("managed", "organic"))
    ).first()
    log.info("forecasting a series of %d managed and %d organic activations", *totals)

    predictions = autoregressive.predict(series, models, BY_TYPE, settings.launch)
    excess = compute_excess_activations(
        predictions, BY_TYPE, settings.launch, rounded=rounded
    )
    with outputs.forecasts(rounded).replacing(excess) as forecasts:

        def write_csv(activation_type: str) -> None:
            outputs.forecast_csv(activation_type, rounded).replace(
                forecasts.filter(F.col("activation_type") == activation_type)
            )

        run_concurrently(
            outputs.spark,
            *(
                partial(write_csv, order.activation_type)
                for order in settings.ar_orders
            ),
        )
    return forecasts
