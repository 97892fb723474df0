"""Train the counterfactual models and save them as tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridegain.errors import ModelMismatchError
from ridegain.models import autoregressive, linear
from ridegain.models.metrics import score
from ridegain.operators.activations import BY_REGION_AND_TYPE, BY_TYPE
from ridegain.operators.joins import union_all
from ridegain.outputs import Outputs
from ridegain.settings import Settings
from ridegain.sources.store import StoredTable

log = logging.getLogger(__name__)


def _training_rows(series: DataFrame, settings: Settings) -> DataFrame:
    return autoregressive.with_orders(
        series.filter(F.col("week") < settings.launch), settings.ar_orders
    )


@contextmanager
def _saving_models(
    models: DataFrame, by: Sequence[str], table: StoredTable
) -> Iterator[DataFrame]:
    """Save models via `table.replacing` and warn about unconverged fits, using metrics observed during the write."""
    unconverged_key = F.when(~F.col("converged"), F.concat_ws(", ", *by))
    observation = Observation()
    observed = models.observe(
        observation,
        F.count(unconverged_key).alias("fits"),
        F.min(unconverged_key).alias("example"),
    )
    with table.replacing(observed) as saved:
        if observation.get["fits"]:
            log.warning(
                "%(fits)d fits did not converge, such as %(example)s; see the column `converged`",
                observation.get,
            )
        yield saved


def fit_models(series: DataFrame, outputs: Outputs, settings: Settings) -> DataFrame:
    """Fit one model per activation type, overwrite the saved models, and return them as read back from storage."""
    with _saving_models(
        autoregressive.fit(_training_rows(series, settings), BY_TYPE),
        BY_TYPE,
        outputs.ar_models(),
    ) as saved:
        return saved


def fit_regional_models(
    series: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Fit one model per region and type, overwriting the saved models. Degenerate series are left unfitted."""
    models = autoregressive.fit(
        _training_rows(series, settings), BY_REGION_AND_TYPE, ("managed", "organic")
    )
    with _saving_models(
        models, BY_REGION_AND_TYPE, outputs.regional_ar_models()
    ) as saved:
        return saved


def train_and_score(
    series: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Train the linear and autoregressive models and return their accuracy before and after the launch.

    The saved autoregressive models are overwritten only if the new ones reproduce their training predictions on reload.
    """
    fitted = autoregressive.fit(_training_rows(series, settings), BY_TYPE)
    with _saving_models(fitted, BY_TYPE, outputs.ar_models()) as reloaded:
        ar_predictions = autoregressive.predict(
            series, reloaded, BY_TYPE, settings.launch
        )
        if mismatch := autoregressive.find_unreproducible_models(
            ar_predictions, reloaded, BY_TYPE
        ).first():
            raise ModelMismatchError(
                f"the reloaded {mismatch.activation_type} model makes other training predictions"
            )
    predictions = {
        "linear": linear.predict(series, BY_TYPE, settings.launch),
        "ar": ar_predictions,
    }
    all_predictions = union_all(
        df.withColumn("model", F.lit(model)) for model, df in predictions.items()
    )
    return score(all_predictions, [*BY_TYPE, "model"])
