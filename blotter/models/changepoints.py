"""Additive demand model with a piecewise linear trend, yearly seasonality and prediction intervals.

Based on Taylor and Letham, "Forecasting at Scale" (2018). The trend slope can change at evenly
spaced candidate changepoints, and a Laplace prior keeps only the changes that the data support.
The model is fitted by maximum a posteriori (MAP) estimation, and the intervals use a normal
approximation of the posterior.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from blotter.operators.series import with_future_months

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FITTED_SCHEMA = "trend double, seasonal double, predicted double, lower double, upper double, slope_change double"
# These values are in normalised units: counts are scaled to at most 1 and the history to length 1.
_WEAK_PRIOR_VARIANCE = 25.0
_MIN_NOISE_VARIANCE = 1e-6
_NEGLIGIBLE_CHANGE = 1e-2
_REWEIGHTING_ITERATIONS = 200


@dataclass(frozen=True)
class ChangepointModel:
    """Piecewise linear trend model with Fourier seasonality.

    `flexibility` is the prior scale of a slope change, and `coverage` is the prediction interval's coverage.
    `seasonality` is the prior scale of each Fourier term. This prior strongly regularises short or noisy
    series but has little effect on long ones, so the same model works for any series length.
    """

    candidates: int = 25
    candidate_range: float = 0.8
    flexibility: float = 0.05
    harmonics: int = 5
    seasonality: float = 0.05
    coverage: float = 0.8

    def fit(self, pdf: pd.DataFrame) -> pd.DataFrame:
        """Fit one series and add the fitted columns. `y` is null for future and incomplete months."""
        pdf = pdf.sort_values("month", ignore_index=True)
        is_observed = pdf["y"].notna().to_numpy()
        y = pdf["y"][is_observed].to_numpy(float)
        months = pdf["month"].to_numpy()
        span = max(np.ptp(months[is_observed]), 1)
        scale = max(np.abs(y).max(), 1.0)
        t = (months - months[is_observed][0]) / span

        knots = np.flatnonzero(is_observed)[self._candidate_rows(len(y))]
        trend_basis = np.column_stack(
            [np.maximum(t[:, None] - t[knots], 0), t, np.ones_like(t)]
        )
        angles = np.outer(months % 12, np.arange(1, self.harmonics + 1)) * np.pi / 6
        design = np.column_stack([trend_basis, np.sin(angles), np.cos(angles)])
        weights, noise_variance, covariance = self._posterior_mode(
            design[is_observed], y / scale, len(knots)
        )

        slope_changes = weights[: len(knots)]
        # Assume future slope changes have the same frequency and magnitude as historical ones.
        drift_variance = (slope_changes**2).sum() * np.maximum(t - 1, 0) ** 3 / 3
        variance = (
            noise_variance
            + ((design @ covariance) * design).sum(axis=1)
            + drift_variance
        )
        margin = (
            NormalDist().inv_cdf(0.5 + self.coverage / 2) * np.sqrt(variance) * scale
        )
        y_hat = design @ weights * scale
        fitted = (
            trend_basis @ weights[: trend_basis.shape[1]] * scale,
            y_hat,
            y_hat - margin,
            y_hat + margin,
        )
        trend, predicted, lower, upper = np.maximum(fitted, 0)
        return pdf.assign(
            trend=trend,
            seasonal=predicted - trend,
            predicted=predicted,
            lower=lower,
            upper=upper,
            slope_change=pd.Series(slope_changes * scale / span, knots).reindex(
                pdf.index, fill_value=0.0
            ),
        )

    def _candidate_rows(self, num_observed: int) -> np.ndarray:
        last_index = int((num_observed - 1) * self.candidate_range)
        return (
            np.linspace(0, last_index, min(self.candidates, last_index) + 1)
            .round()
            .astype(int)[1:]
        )

    def _posterior_mode(
        self, design: np.ndarray, y: np.ndarray, num_knots: int
    ) -> tuple[np.ndarray, float, np.ndarray]:
        """Return the MAP weights, the noise variance and the covariance of the weights.

        The first `num_knots` weights have a Laplace prior, which acts as a ridge penalty of
        1 / (flexibility |w|), so the fit uses iteratively reweighted ridge regression. Negligible
        slope changes are then set to zero and the remaining weights are refitted.
        """
        gram, moments = design.T @ design, design.T @ y
        prior_variance = np.full(len(gram), _WEAK_PRIOR_VARIANCE)
        # The seasonal weights come after the slope and intercept.
        prior_variance[num_knots + 2 :] = self.seasonality**2
        noise_variance = max(y.var(), _MIN_NOISE_VARIANCE)
        for remaining in range(_REWEIGHTING_ITERATIONS, -1, -1):
            covariance = np.linalg.inv(
                gram / noise_variance + np.diag(1 / prior_variance)
            )
            weights = covariance @ moments / noise_variance
            slope_changes = weights[:num_knots]
            if remaining <= 1:
                slope_changes[np.abs(slope_changes) < _NEGLIGIBLE_CHANGE] = 0.0
            residual_dof = max(len(y) - (covariance * gram).sum() / noise_variance, 1.0)
            noise_variance = max(
                ((y - design @ weights) ** 2).sum() / residual_dof, _MIN_NOISE_VARIANCE
            )
            prior_variance[:num_knots] = (
                self.flexibility * np.abs(slope_changes) + np.finfo(float).eps
            )
        return weights, noise_variance, covariance


def forecast_changepoints(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    model: ChangepointModel | None = None,
) -> DataFrame:
    """Return the fitted history and a `horizon`-month forecast for each key.

    `slope_change` is the change in the trend's monthly slope, and is zero except at changepoints.
    The values are counts, so predictions and intervals are clipped at zero. Months with a null `y` are
    predicted but excluded from the fit. Keys with a single month or no non-null `y` are dropped.
    """
    model = model or ChangepointModel()

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        has_enough_data = len(pdf) - horizon >= 2 and pdf["y"].count()
        return model.fit(pdf) if has_enough_data else pd.DataFrame()

    extended = with_future_months(series, keys, horizon)
    return extended.groupBy(*keys).applyInPandas(
        fit_group, f"{extended.schema.toDDL()}, {_FITTED_SCHEMA}"
    )
