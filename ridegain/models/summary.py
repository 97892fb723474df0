"""Coefficient statistics, information criteria and residual diagnostics for the autoregressive models."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.models.autoregressive import AR_TERMS, COEFFICIENTS, Z_95
from ridegain.models.estimation import ZERO_TOLERANCE, FitResult, Regression
from ridegain.session import register_module_by_value

register_module_by_value(__name__)

TERM_STATISTICS = ["estimate", "std_error", "z_value", "p_value", "ci_low", "ci_high"]
CRITERIA = ["log_likelihood", "aic", "bic", "hqic"]
RESIDUAL_TESTS = [
    "ljung_box_q",
    "ljung_box_p",
    "jarque_bera",
    "jarque_bera_p",
    "skewness",
    "kurtosis",
    "variance_ratio",
    "variance_ratio_p",
]


def _normal_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _equal_variance_p_value(ratio: float, dof: int) -> float:
    """Return the two-sided p-value of an F(dof, dof) variance ratio.

    Numerically integrates the density of a = atan(sqrt(F)), which is proportional to sin(2a)**(dof-1).
    """
    midpoints = (np.arange(10_000) + 0.5) / 10_000

    def integrate_density(angle: float) -> float:
        return angle * np.mean(np.sin(2 * angle * midpoints) ** (dof - 1))

    return integrate_density(
        math.atan(math.sqrt(min(ratio, 1 / ratio)))
    ) / integrate_density(math.pi / 4)


def _compute_information_criteria(errors: np.ndarray, num_params: int) -> list[float]:
    n = len(errors)
    log_likelihood = -n / 2 * (math.log(2 * math.pi * np.mean(errors**2)) + 1)
    penalties = (2, math.log(n), 2 * math.log(math.log(n)))
    return [
        log_likelihood,
        *(penalty * num_params - 2 * log_likelihood for penalty in penalties),
    ]


def _run_residual_tests(errors: np.ndarray) -> list[float]:
    """Run the Ljung-Box (lag 1), Jarque-Bera and heteroskedasticity (last vs. first third variance) tests."""
    n = len(errors)
    subset_size = round(len(errors) / 3)
    z_scores = (errors - errors.mean()) / errors.std()
    ljung_box = n * (n + 2) / (n - 1) * (z_scores[1:] @ z_scores[:-1] / n) ** 2
    skewness = np.mean(z_scores**3)
    kurtosis = np.mean(z_scores**4)
    jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    first_sse = np.sum(errors[:subset_size] ** 2)
    last_sse = np.sum(errors[-subset_size:] ** 2)
    ratio = (
        last_sse / first_sse if min(first_sse, last_sse) > ZERO_TOLERANCE else math.nan
    )
    return [
        *(ljung_box, _normal_p_value(math.sqrt(ljung_box))),
        *(jarque_bera, math.exp(-jarque_bera / 2), skewness, kurtosis),
        *(ratio, _equal_variance_p_value(ratio, subset_size)),
    ]


def _summarise_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("week")
    model = pdf.iloc[0]
    p, d = int(model["p"]), int(model["d"])
    regression = Regression(
        pdf["managed"].to_numpy(float), pdf["organic"].to_numpy(float), p, d
    )
    fit = FitResult(
        model[["intercept", "beta"]].to_numpy(float),
        model[AR_TERMS[:p]].to_numpy(float),
    )
    # A differenced model has no intercept to report.
    errors = regression.errors(fit)
    gradients = regression.gradients(fit)[:, d:]
    terms = [*COEFFICIENTS[d : 2 + p], "sigma2"]

    summary = pd.DataFrame(
        np.nan, range(len(terms)), [*TERM_STATISTICS, *CRITERIA, *RESIDUAL_TESTS]
    )
    summary["estimate"] = model[terms].to_numpy(float)
    if errors.var() > ZERO_TOLERANCE:
        summary[CRITERIA + RESIDUAL_TESTS] = _compute_information_criteria(
            errors, len(terms)
        ) + _run_residual_tests(errors)
        if np.linalg.matrix_rank(gradients) == gradients.shape[1]:
            variance_factors = [
                *np.sum(np.linalg.pinv(gradients) ** 2, axis=1),
                2 * model["sigma2"] / len(errors),
            ]
            summary["std_error"] = np.sqrt(model["sigma2"] * np.array(variance_factors))
    summary["z_value"] = summary["estimate"] / summary["std_error"]
    summary["p_value"] = summary["z_value"].map(_normal_p_value)
    summary["ci_low"] = summary["estimate"] - Z_95 * summary["std_error"]
    summary["ci_high"] = summary["estimate"] + Z_95 * summary["std_error"]
    return summary.assign(term=terms, p=p, d=d, observations=len(errors))


def summarise(
    series: DataFrame, models: DataFrame, by: Sequence[str], launch: date
) -> DataFrame:
    """Return one row per fitted model and term, with coefficient statistics, information criteria and residual tests.

    Standard errors are based on conditional least squares. Statistics that are undefined for a perfect fit are null.
    """

    def summarise_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _summarise_series(pdf).assign(**dict(zip(by, key, strict=True)))

    fitted_models = models.where(F.col("beta").isNotNull()).select(
        *by, "p", "d", *COEFFICIENTS, "sigma2"
    )
    schema_fields = [
        *(
            f"{name} {dtype}"
            for name, dtype in fitted_models.select(*by, "p", "d").dtypes
        ),
        "observations bigint",
        "term string",
        *(f"{name} double" for name in TERM_STATISTICS + CRITERIA + RESIDUAL_TESTS),
    ]
    training = series.where(F.col("week") < launch).join(fitted_models, list(by))
    return training.groupBy(*by).applyInPandas(
        summarise_group, ", ".join(schema_fields)
    )
