"""Model-agnostic prediction accuracy metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared per series and phase. R-squared is null if `managed` is constant."""
    error = F.col("error")
    mse = F.avg(error * error)
    has_variance = F.min("managed") != F.max("managed")
    return (
        predictions.filter(error.isNotNull())
        .groupBy(*by, "phase")
        .agg(
            F.count("*").alias("weeks"),
            F.avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.when(has_variance, 1 - F.try_divide(mse, F.var_pop("managed"))).alias(
                "r2"
            ),
        )
    )
