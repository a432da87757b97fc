"""ARIMA order search for a single preprocessed series.

The differencing order is selected first, using KPSS tests, because likelihoods are not comparable across
differencing orders (Hyndman and Khandakar, 2008). All (p, q) candidates are then estimated with a vectorized
version of the three-stage method of Hannan and Rissanen (1982), and scored on the same days.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.functions.calendar import DAYS_PER_YEAR
from shelfcast.operators.stationarity import KPSS_CRITICAL, NORMAL_CRITICAL

MAX_DIFFERENCES = 2
# Maximum root modulus. Staying inside the unit circle keeps forecasts and errors from diverging.
MAX_ROOT = 0.995
# A small ridge penalty, relative to the series' sum of squares, keeps every regression nonsingular.
RIDGE = 1e-6


def candidate_orders(max_order: int) -> list[tuple[int, int]]:
    """Return every (p, q) with p + q <= max_order, simplest first so that ties favor the simpler model."""
    return [(p, size - p) for size in range(max_order + 1) for p in range(size + 1)]


def _is_nonstationary(values: np.ndarray) -> bool:
    """Return whether the KPSS test, as in ``detect_drift``, rejects level stationarity."""
    n = len(values)
    partial_sums = np.cumsum(values - values.mean())
    pad = np.zeros(int(3 * np.sqrt(n) / 13) + 1)
    window_sums = np.r_[partial_sums, pad] - np.r_[pad, partial_sums]
    long_run_variance = window_sums @ window_sums / (n * len(pad))
    return partial_sums @ partial_sums > KPSS_CRITICAL * n * n * long_run_variance


def _lag_matrix(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Return lags 1 to ``n_lags`` of each series as rows, zero-padded at the start."""
    padded = np.concatenate(
        [np.zeros((*values.shape[:-1], n_lags)), values[..., :-1]], axis=-1
    )
    return sliding_window_view(padded, values.shape[-1], axis=-1)[..., ::-1, :]


def _shrink_to_unit_circle(coefficients: np.ndarray) -> np.ndarray:
    """Shrink each row of [AR, MA] coefficients just enough to be stationary and invertible."""
    order = coefficients.shape[1] // 2
    polynomials = coefficients.reshape(-1, 2, order)
    # By Cauchy's bound, small coefficients keep every root within MAX_ROOT, so only compute roots for the rest.
    needs_root_check = np.abs(polynomials) @ MAX_ROOT ** -np.arange(1.0, order + 1) >= 1
    companions = np.zeros((needs_root_check.sum(), order, order)) + np.eye(order, k=-1)
    companions[:, 0] = (polynomials * [[1], [-1]])[needs_root_check]
    largest_root = np.zeros((len(polynomials), 2, 1))
    largest_root[needs_root_check] = np.abs(np.linalg.eigvals(companions)).max(
        axis=-1, keepdims=True
    )
    shrinkage = MAX_ROOT / np.maximum(largest_root, MAX_ROOT)
    return (polynomials * shrinkage ** np.arange(1, order + 1)).reshape(
        coefficients.shape
    )


@lru_cache(maxsize=64)
def _damping_and_lag_responses(size: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-day damping and per-lag frequency responses (real and imaginary parts interleaved) for an FFT size."""
    decay_rate = 1e-8 ** (1 / size)
    lag_responses = np.cumprod(
        [decay_rate * np.exp(-2j * np.pi * np.fft.rfftfreq(size))] * order, axis=0
    )
    return decay_rate ** np.arange(size), lag_responses.view(float)


class _LagFilter:
    """Applies ratios of lag polynomials to one series, for all candidates at once.

    Computing one-step errors divides by the MA polynomial. In the time domain that is a loop over days; in
    the frequency domain it is one division. Damping the series first makes the FFT's wrap-around negligible.
    """

    def __init__(self, values: np.ndarray, order: int):
        n = len(values)
        # The smallest fast FFT length greater than n.
        self._size = min(base << (n // base).bit_length() for base in (4, 5, 6))
        damping, self._delays = _damping_and_lag_responses(self._size, order)
        self._damping = damping[:n]
        self._spectrum = np.fft.rfft(values * self._damping, self._size)

    def responses(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's frequency responses for 1 / MA and for the whitening filter AR / MA."""
        ar, ma = np.split(coefficients, 2, axis=1)
        inverse_ma = 1 / (1 + (ma @ self._delays).view(complex))
        return inverse_ma, inverse_ma * (1 - (ar @ self._delays).view(complex))

    def apply(self, responses: np.ndarray) -> np.ndarray:
        """Filter the series with each of the given frequency responses."""
        return (
            np.fft.irfft(self._spectrum * responses, self._size)[
                :, : len(self._damping)
            ]
            / self._damping
        )


def _estimate_innovations(centred: np.ndarray, ridge: float) -> np.ndarray:
    """Return the residuals of a long autoregression, as a proxy for the unobserved innovations in the MA terms."""
    n = len(centred)
    lags = np.ascontiguousarray(_lag_matrix(centred, min(int(np.log(n) ** 2), n // 4)))
    return (
        centred
        - np.linalg.solve(lags @ lags.T + ridge * np.eye(len(lags)), lags @ centred)
        @ lags
    )


def fit_candidates(centred: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's [AR, MA] coefficients, zero-padded to ``order`` each, and its one-step errors."""
    is_free = (np.arange(order) < np.array(candidate_orders(order))[..., None]).reshape(
        -1, 2 * order
    )
    ridge = RIDGE * (centred @ centred)
    lag_filter = _LagFilter(centred, order)

    def solve_ridge(regressors: np.ndarray, target: np.ndarray) -> np.ndarray:
        gram = (
            (regressors @ np.swapaxes(regressors, -1, -2))
            * is_free[:, :, None]
            * is_free[:, None, :]
        )
        moments = (regressors @ target[..., None]) * is_free[..., None]
        return np.linalg.solve(gram + ridge * np.eye(2 * order), moments)[..., 0]

    # Stages one and two: regress the series on its own lags and on lagged innovation estimates.
    lags = np.vstack(
        [
            _lag_matrix(centred, order),
            _lag_matrix(_estimate_innovations(centred, ridge), order),
        ]
    )
    initial = _shrink_to_unit_circle(solve_ridge(lags, centred))
    inverse_ma, whitening = lag_filter.responses(initial)
    initial_errors = lag_filter.apply(whitening)

    # Stage three: one Gauss-Newton step, accepted only where it lowers the sum of squared errors.
    jacobian = _lag_matrix(
        np.stack(
            [lag_filter.apply(inverse_ma), lag_filter.apply(whitening * inverse_ma)],
            axis=1,
        ),
        order,
    )
    refined = _shrink_to_unit_circle(
        initial
        + solve_ridge(jacobian.reshape(-1, 2 * order, len(centred)), initial_errors)
    )
    refined_errors = lag_filter.apply(lag_filter.responses(refined)[1])
    improved = (refined_errors[:, order:] ** 2 - initial_errors[:, order:] ** 2).sum(
        axis=1, keepdims=True
    ) < 0
    return np.where(improved, refined, initial), np.where(
        improved, refined_errors, initial_errors
    )


def _score_candidates(
    errors: np.ndarray, max_order: int, noise_floor: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each candidate's error variance and log-likelihood over the same days, and the lowest-AIC index."""
    scored_errors = errors[:, max_order:]
    variances = np.maximum((scored_errors**2).mean(axis=1), noise_floor**2)
    log_likelihoods = -scored_errors.shape[1] * (np.log(2 * np.pi * variances) + 1) / 2
    return (
        variances,
        log_likelihoods,
        int((np.sum(candidate_orders(max_order), axis=1) - log_likelihoods).argmin()),
    )


def _estimate_significant_drift(
    initial_drift: float, errors: np.ndarray, regressor: np.ndarray
) -> float:
    """Estimate the daily drift by generalized least squares, returning 0 if it is not statistically significant.

    ``errors`` are the model's residuals under ``initial_drift``, and ``regressor`` is their decrease per extra unit
    of drift. The plain mean of the differences depends only on the first and last day, and misses weak trends.
    """
    correction = regressor @ errors / (regressor @ regressor)
    standard_error = (errors - correction * regressor).std() / np.sqrt(
        regressor @ regressor
    )
    drift = initial_drift + correction
    # Seasonality resembles a trend in a short series, so the critical value starts doubled and decays over two years.
    critical_value = NORMAL_CRITICAL * (
        1 + np.exp(-((len(errors) / DAYS_PER_YEAR) ** 2))
    )
    return drift if abs(drift) > critical_value * standard_error else 0.0


def search(values: np.ndarray, max_order: int) -> dict | None:
    """Return the lowest-AIC model and every candidate's log-likelihood, or None if there is no variance to model.

    The model is expressed in terms of the undifferenced series, with the newest value first:
    ``next = intercept + ar . last_values + ma . last_errors``.
    """
    noise_floor = 1e-9 * max(np.abs(values).max(), 1.0)
    d, differenced = 0, values
    while (
        d < MAX_DIFFERENCES
        and differenced.std() > noise_floor
        and _is_nonstationary(differenced)
    ):
        d, differenced = d + 1, np.diff(differenced)
    if differenced[max_order:].std() <= noise_floor:
        return None

    constant = initial_constant = differenced.mean() if d < MAX_DIFFERENCES else 0.0
    coefficients, errors = fit_candidates(differenced - initial_constant, max_order)
    if d == 1:
        drift_filter = _LagFilter(np.ones(len(differenced)), max_order)
        drift_regressors = drift_filter.apply(drift_filter.responses(coefficients)[1])
        *_, initial_best = _score_candidates(errors, max_order, noise_floor)
        constant = _estimate_significant_drift(
            initial_constant,
            errors[initial_best, max_order:],
            drift_regressors[initial_best, max_order:],
        )
        errors = errors + (initial_constant - constant) * drift_regressors
    has_drift = bool(d == 1 and constant)
    variances, log_likelihoods, best = _score_candidates(errors, max_order, noise_floor)

    ar, ma = np.split(coefficients[best], 2)
    # Multiply the differencing operator into the AR polynomial so that forecasts need no inverse differencing.
    polynomial = np.r_[1, -ar]
    for _ in range(d):
        polynomial = np.convolve(polynomial, [1, -1])
    p, q = candidate_orders(max_order)[best]
    n_parameters = p + q + 1 + (d == 0 or has_drift)
    # Copy, because a view would keep every candidate's errors in memory for the lifetime of the model.
    reversed_errors = errors[best, ::-1].copy()
    return {
        "p": p,
        "d": d,
        "q": q,
        "has_drift": has_drift,
        "aic": 2 * n_parameters - 2 * log_likelihoods[best],
        "variance": variances[best],
        "log_likelihoods": log_likelihoods,
        "intercept": constant * (1 - ar.sum()),
        "ar": -polynomial[1 : p + d + 1],
        "ma": ma[:q],
        "last_values": values[::-1][: p + d].copy(),
        "last_errors": reversed_errors[:q],
        "errors": reversed_errors,
    }
