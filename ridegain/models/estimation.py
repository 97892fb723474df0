"""What one task does with one weekly series: fit a regression whose errors are autoregressive.

The fit is conditional Gaussian maximum likelihood, reached by alternating least squares
(Cochrane and Orcutt, 1949).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ridegain.session import register_module_by_value

register_module_by_value(__name__)

MAX_SWEEPS = 5_000
CONVERGENCE_TOLERANCE = 1e-10
ZERO_TOLERANCE = 1e-12


class FitResult(NamedTuple):
    """`regression` holds the intercept and beta, `ar` the lag coefficients from lag 1 on."""

    regression: np.ndarray
    ar: np.ndarray
    converged: bool = False


class Regression:
    """managed = intercept + beta * organic + u, where u is AR(p) after d differences.

    Differencing turns the constant into zeros, so the intercept comes out as 0 when d is 1.
    """

    def __init__(
        self, managed: np.ndarray, organic: np.ndarray, p: int, d: int
    ) -> None:
        columns = np.diff(
            np.column_stack([managed, np.ones(len(managed)), organic]), d, axis=0
        )
        # Indexed by week, column and lag, from the first week that has p lags.
        lagged = sliding_window_view(columns, p + 1, axis=0)[:, :, ::-1]
        self._outcome = lagged[:, 0]
        self._design = lagged[:, 1:]
        self._p = p

    def errors(self, fit: FitResult) -> np.ndarray:
        """The one-step errors after the first p + d weeks."""
        return self._residuals(fit.regression) @ np.append(1, -fit.ar)

    def sigma2(self, fit: FitResult) -> float:
        """The mean squared one-step error."""
        return float(np.mean(self.errors(fit) ** 2))

    def gradients(self, fit: FitResult) -> np.ndarray:
        """How each week's prediction moves with the intercept, beta and each lag coefficient."""
        return np.column_stack(
            [
                self._design @ np.append(1, -fit.ar),
                self._residuals(fit.regression)[:, 1:],
            ]
        )

    def fit(self) -> FitResult:
        """Re-estimate the lag and the regression coefficients in turn, until neither lowers the error.

        After `MAX_SWEEPS` the best fit so far is returned as not `converged`.
        """
        best = self._refit_regression(FitResult(np.zeros(2), np.zeros(self._p)))
        least = self.sigma2(best)
        for _ in range(MAX_SWEEPS):
            before = least
            for refit in (self._refit_ar, self._refit_regression):
                candidate = refit(best)
                error = self.sigma2(candidate)
                if error < least * (1 - CONVERGENCE_TOLERANCE) - ZERO_TOLERANCE:
                    best, least = candidate, error
            if least == before:
                return best._replace(converged=True)
        return best

    def _residuals(self, regression: np.ndarray) -> np.ndarray:
        return self._outcome - regression @ self._design

    def _refit_regression(self, fit: FitResult) -> FitResult:
        whitening = np.append(1, -fit.ar)
        return FitResult(
            _solve_least_squares(self._design @ whitening, self._outcome @ whitening),
            fit.ar,
        )

    def _refit_ar(self, fit: FitResult) -> FitResult:
        residuals = self._residuals(fit.regression)
        return FitResult(
            fit.regression, _solve_least_squares(residuals[:, 1:], residuals[:, 0])
        )


def _solve_least_squares(design: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """The shortest solution, cleared of rounding noise that the next step would take for a signal."""
    solution = np.linalg.lstsq(_zero_small_values(design), outcome, rcond=None)[0]
    return _zero_small_values(solution)


def _zero_small_values(values: np.ndarray) -> np.ndarray:
    return np.where(np.abs(values) < ZERO_TOLERANCE, 0.0, values)
