"""Seasonal ARIMA by exact Gaussian likelihood (Box and Jenkins 1970; Brockwell and Davis 1991).

After differencing, a series w follows (1 - ar(B))(1 - sar(B^s)) w = (1 + ma(B))(1 + sma(B^s)) e.
Each polynomial is parameterized by its partial autocorrelations (PACF), which guarantee stability
when they lie between -1 and 1 (Monahan 1984); at order 1 the PACF equals the coefficient. They are
stored in the order ar, ma, sar, sma on the last axis. `terms` holds the four orders. A polynomial
of order 0 has one placeholder parameter, fixed at zero.
"""

from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd

from tallycast.solvers.batching import iter_padded_batches

Terms = tuple[int, int, int, int]
Polynomial = dict[int, np.ndarray]

FACTORS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
FIRST_ORDER = (1, 1, 1, 1)
PACF_BOUND = 0.99
MAX_ITERATIONS = 100
# Relative to a series' largest absolute difference. Smaller errors round away once squared.
NEGLIGIBLE = 1e-7

# The likelihood often has local maxima at both positive and negative autocorrelation; try each.
INITIAL_GUESSES = ((0.9, -0.7, 0.0, -0.5), (-0.8, 0.7, 0.0, -0.5))


def _parameter_layout(terms: Terms) -> list[tuple[int, int]]:
    """Return the (polynomial index, power) of each parameter on the last axis."""
    return [
        (i, power)
        for i, order in enumerate(terms)
        for power in range(1, max(order, 1) + 1)
    ]


def coefficient_names(terms: Terms) -> list[str]:
    """Return the names ar, ar2, ..., followed by those for ma, seasonal_ar and seasonal_ma."""
    return [
        f"{FACTORS[i]}{power if power > 1 else ''}"
        for i, power in _parameter_layout(terms)
    ]


def _partials_to_coefficients(
    partials: np.ndarray, terms: Terms
) -> list[list[np.ndarray]]:
    """Compute the coefficients of the four polynomials using the Durbin-Levinson recursion."""
    factors = [[] for _ in FACTORS]
    for (i, _), partial in zip(
        _parameter_layout(terms), np.moveaxis(partials, -1, 0).copy()
    ):
        reflection = partial if FACTORS[i].endswith("ma") else -partial
        factors[i] = [
            a + reflection * b for a, b in zip(factors[i], factors[i][::-1])
        ] + [partial]
    return factors


def _expand_polynomials(
    partials: np.ndarray, cycle: int, terms: Terms
) -> tuple[Polynomial, Polynomial]:
    """Multiply the seasonal and non-seasonal polynomials into AR and MA coefficients by lag."""

    def multiply(nonseasonal, seasonal, sign):
        weights = defaultdict(float, enumerate(nonseasonal, 1))
        for seasonal_power, seasonal_coef in enumerate(seasonal, 1):
            for lag, coef in enumerate([sign, *nonseasonal], seasonal_power * cycle):
                weights[lag] = weights[lag] + sign * coef * seasonal_coef
        return dict(weights)

    ar, ma, sar, sma = _partials_to_coefficients(partials, terms)
    return multiply(ar, sar, -1), multiply(ma, sma, 1)


def autocovariances(ar: Polynomial, ma: Polynomial, max_lag: int) -> np.ndarray:
    """Compute the ARMA autocovariances at lags 0 to `max_lag` for unit innovation variance."""
    weights = np.array([ar.get(lag, 0 * ar[1]) for lag in range(1, max(ar) + 1)])
    predictors, gamma = [], [1.0]
    while len(weights):
        predictors.append(weights)
        rest = weights[:-1]
        unexplained = 1 - weights[-1] ** 2
        gamma[0] = gamma[0] / unexplained
        weights = (rest + weights[-1] * rest[::-1]) / unexplained
    for weights in reversed(predictors):
        gamma.append((weights * gamma[::-1]).sum(axis=0))
    while len(gamma) <= max_lag + max(ma):
        gamma.append(sum(weight * gamma[-lag] for lag, weight in ar.items()))
    ma_autocov = defaultdict(float)
    for (i, theta_i), (j, theta_j) in product({0: 1.0, **ma}.items(), repeat=2):
        ma_autocov[i - j] = ma_autocov[i - j] + theta_i * theta_j
    gamma, lags = np.array(gamma), np.arange(max_lag + 1)
    return sum(cov * gamma[abs(lags + shift)] for shift, cov in ma_autocov.items())


def predict_one_step_ahead(
    partials: np.ndarray, diffs: np.ndarray, cycle: int, terms: Terms = FIRST_ORDER
):
    """Return the optimal one-step-ahead predictions and their relative variances.

    Uses the fast Kalman filter of Morf, Sidhu and Kailath (1974): each innovation updates the next
    `max_lag` predictions. Trailing NaNs have no innovation, so their predictions are forecasts.
    Once the gain and predictions converge within a run of zeros, the rest of the run is skipped.
    """
    ar, ma = _expand_polynomials(partials, cycle, terms)
    max_lag = max(*ar, *ma)
    gamma = autocovariances(ar, ma, max_lag)
    n_steps = diffs.shape[-1]
    diffs = np.moveaxis(diffs, -1, 0)
    state = np.zeros((2, n_steps + max_lag, *gamma.shape[1:]))
    predicted, correction = state
    gain = correction[:max_lag] = gamma[1:]
    variances = np.empty((n_steps + 1, *gamma.shape[1:]))
    variances[0] = gamma[0]
    nonzero_steps = np.append(
        np.flatnonzero(diffs.reshape(n_steps, -1).any(axis=1)), n_steps
    )
    next_nonzero = nonzero_steps[np.searchsorted(nonzero_steps, np.arange(n_steps + 1))]
    scale = np.abs(np.nan_to_num(diffs)).max(axis=0)
    t = 0
    while t < n_steps:
        state[:, t + max_lag] = sum(
            coef * state[:, t + max_lag - lag] for lag, coef in ar.items()
        )
        window = slice(t + 1, t + 1 + max_lag)
        diff, variance = diffs[t], variances[t]
        predicted[window] += gain * (
            np.where(np.isnan(diff), 0, diff - predicted[t]) / variance
        )
        partial = correction[t] / variance
        gain, previous_gain = gain - partial * correction[window], gain
        correction[window] -= partial * previous_gain
        t += 1
        variances[t] = variance * (1 - partial**2)
        if t % 128 == 0 and next_nonzero[t] > t:
            is_negligible = np.abs(predicted[window]) <= NEGLIGIBLE * scale
            if is_negligible.all() and np.abs(correction[window]).max() <= NEGLIGIBLE:
                variances[t : next_nonzero[t] + 1] = variances[t]
                t = next_nonzero[t]
    return (
        np.moveaxis(predicted[:n_steps], 0, -1).copy(),
        np.moveaxis(variances[:-1], 0, -1).copy(),
    )


def _standardized_errors(partials, diffs, cycle, terms):
    """Return standardized errors and the factor that makes least squares equivalent to MLE."""
    predicted, variance = predict_one_step_ahead(partials, diffs, cycle, terms)
    observed = ~np.isnan(diffs)
    mean_log = (np.log(variance) * observed).sum(axis=-1) / observed.sum(axis=-1)
    return np.where(observed, diffs - predicted, 0) / np.sqrt(variance), np.exp(
        mean_log / 2
    )


def fit(diffs: np.ndarray, terms: Terms, cycle: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximize each row's likelihood by damped Gauss-Newton steps.

    Returns the partial autocorrelations and a convergence flag for each row.
    """
    factor_idx, power = np.array(_parameter_layout(terms)).T
    free = power <= np.array(terms)[factor_idx]
    initial_partials = np.array(INITIAL_GUESSES)[:, factor_idx] * (power == 1)
    identity = np.eye(len(free))
    deltas = np.vstack([np.zeros(len(free)), 1e-6 * identity])

    def linearize(partials, rows):
        errors, factor = _standardized_errors(
            partials[:, None] + deltas, rows[:, None], cycle, terms
        )
        errors *= factor[..., None]
        return errors[:, 0], (errors[:, 1:] - errors[:, :1]) / 1e-6

    n_series = len(diffs)
    diffs = diffs.repeat(len(INITIAL_GUESSES), axis=0)
    norm = np.sqrt(np.nansum(diffs**2, axis=1, keepdims=True))
    diffs = diffs / np.where(norm > 0, norm, 1)
    best = np.where(free & (norm > 0), np.tile(initial_partials, (n_series, 1)), 0.0)
    damping = np.full(len(diffs), 0.1)
    errors, derivatives = linearize(best, diffs)
    active = np.flatnonzero(norm > 0)
    for _ in range(MAX_ITERATIONS):
        if not len(active):
            break
        gradient = (derivatives[active] * errors[active, None]).sum(axis=-1)
        update_mask = free & ~(
            (np.abs(best[active]) >= PACF_BOUND) & (gradient * best[active] < 0)
        )
        jacobian = derivatives[active] * update_mask[..., None]
        hessian = (
            jacobian @ jacobian.swapaxes(1, 2) + damping[active, None, None] * identity
        )
        step = np.linalg.solve(hessian, (gradient * update_mask)[..., None])[..., 0]
        trial = np.clip(best[active] - step, -PACF_BOUND, PACF_BOUND)
        trial_errors, trial_derivatives = linearize(trial, diffs[active])
        loss_reduction = (errors[active] ** 2).sum(axis=1) - (trial_errors**2).sum(
            axis=1
        )
        improved = loss_reduction > 0
        accepted = active[improved]
        best[accepted] = trial[improved]
        errors[accepted] = trial_errors[improved]
        derivatives[accepted] = trial_derivatives[improved]
        damping[active] = np.maximum(damping[active] * np.where(improved, 0.4, 5), 1e-6)
        active = active[np.abs(loss_reduction) > 1e-7]
    best_start = (errors**2).sum(axis=1).reshape(n_series, -1).argmin(axis=1)
    best_idx = np.arange(n_series) * len(INITIAL_GUESSES) + best_start
    return best[best_idx], ~np.isin(best_idx, active)


def _forecast_std_factors(ar: Polynomial, ma: Polynomial, differencing, horizon):
    """Return the forecast standard error at each step, relative to the first step."""
    response = np.ones((horizon, len(ar[1])))
    for step in range(1, horizon):
        ar_terms = (
            weight * response[step - lag] for lag, weight in ar.items() if lag <= step
        )
        response[step] = ma.get(step, 0) + sum(ar_terms)
    for diff_lag in differencing:
        for step in range(diff_lag, horizon):
            response[step] += response[step - diff_lag]
    return np.sqrt(np.cumsum(response**2, axis=0)).T


def forecast_batch(
    histories: pd.Series,
    *,
    horizon: int,
    terms: Terms,
    differencing: tuple[int, ...],
    cycle: int,
) -> pd.DataFrame:
    """Fit a seasonal ARIMA model to each series and forecast `horizon` steps ahead.

    Returns each series' coefficients, error variance, log-likelihood, forecasts and standard errors
    (`spread`). `differencing` lists the lag of each difference to apply, such as (12,) or (1, 12).
    """
    results = []
    for positions, lengths, matrix in iter_padded_batches(
        histories.to_numpy(), cells=12_288
    ):
        levels = [np.pad(matrix, ((0, 0), (0, horizon)), constant_values=np.nan)]
        for diff_lag in differencing:
            levels.append(levels[-1] - np.roll(levels[-1], diff_lag, axis=1))
        diffs = levels[-1][:, sum(differencing) :]
        n_obs = lengths - sum(differencing)
        partials, converged = fit(diffs[:, :-horizon], terms, cycle)
        errors, factor = _standardized_errors(partials, diffs, cycle, terms)
        variance = (errors**2).sum(axis=1) / n_obs
        log_variance = np.log(np.where(variance > 0, variance * factor**2, np.nan))

        predicted, relative_variance = predict_one_step_ahead(
            partials, diffs, cycle, terms
        )
        np.copyto(diffs, predicted, where=np.isnan(diffs))
        series = np.arange(len(positions))
        forecast_idx = lengths + np.arange(horizon)[:, None]
        for level, diff, diff_lag in reversed(
            list(zip(levels, levels[1:], differencing))
        ):
            for t in forecast_idx:
                level[series, t] = level[series, t - diff_lag] + diff[series, t]
        one_step_std = np.sqrt(variance * relative_variance[series, n_obs])[:, None]
        ar, ma = _expand_polynomials(partials, cycle, terms)
        forecast_std = one_step_std * _forecast_std_factors(
            ar, ma, differencing, horizon
        )
        coefficients = np.concatenate(_partials_to_coefficients(partials, terms)).T
        results.append(
            pd.DataFrame(coefficients, positions, coefficient_names(terms)).assign(
                error_variance=variance,
                log_likelihood=-n_obs / 2 * (np.log(2 * np.pi) + log_variance + 1),
                at_bound=(np.abs(partials) >= PACF_BOUND).any(axis=1),
                converged=converged,
                forecast=list(levels[0][series, forecast_idx].T),
                spread=list(forecast_std),
            )
        )
    return pd.concat(results).sort_index()
