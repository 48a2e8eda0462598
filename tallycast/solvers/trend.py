"""Piecewise-linear trend model with yearly Fourier seasonality (Taylor and Letham 2018)."""

import warnings

import numpy as np
import pandas as pd

COMPONENTS = ("trend", "yearly", "spread")
LINEAR_PRIOR_SCALE = 5.0
MAX_ITERATIONS = 100


def fit_components(
    history: np.ndarray,
    days: np.ndarray,
    bends: int,
    bend_range: float,
    bend_scale: float,
    harmonics: int,
    season_scale: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a monthly series and return its trend, seasonality and error standard deviation.

    Components are evaluated at `days`, which may extend past the history. The fit is the MAP
    estimate on max-abs scaled values, found by iteratively reweighted ridge regression. Slope
    changes at the changepoints (`bends`) have a Laplace prior, which shrinks most of them to zero.
    """
    n_obs = len(history)
    scale = np.abs(history).max() or 1.0
    y = history / scale
    time = (days - days[0]) / (days[n_obs - 1] - days[0])
    cutoff = int(n_obs * bend_range)
    knots = time[
        np.linspace(0, cutoff - 1, min(bends, cutoff - 1) + 1).round().astype(int)[1:]
    ]
    # Index seasonality by month. With a daily index, leap years would let it fit noise.
    angles = (
        2
        * np.pi
        * np.outer(np.arange(len(days)) % 12 / 12, np.arange(1, harmonics + 1))
    )
    hinges = np.maximum(time[:, None] - knots, 0)
    design = np.column_stack(
        [np.ones_like(time), time, hinges, np.sin(angles), np.cos(angles)]
    )
    hinge_cols = slice(2, 2 + len(knots))
    seasonal_cols = slice(2 + len(knots), None)
    x_train = design[:n_obs]
    gram = x_train.T @ x_train
    moment = x_train.T @ y

    prior_variance = np.full(design.shape[1], LINEAR_PRIOR_SCALE**2)
    prior_variance[hinge_cols] = bend_scale**2
    prior_variance[seasonal_cols] = season_scale**2
    noise_var = max(y.var(), 1e-10)
    fitted = np.zeros(n_obs)
    for _ in range(MAX_ITERATIONS):
        precision = gram + np.diag(noise_var / prior_variance)
        weights = np.linalg.solve(precision, moment)
        previous = fitted
        fitted = x_train @ weights
        noise_var = max(np.mean((y - fitted) ** 2), 1e-10)
        prior_variance[hinge_cols] = bend_scale * np.maximum(
            np.abs(weights[hinge_cols]), 1e-8
        )
        if np.abs(fitted - previous).max() < 1e-5:
            break
    else:
        warnings.warn(
            f"A trend still moved after {MAX_ITERATIONS} iterations", stacklevel=1
        )

    # Parameter uncertainty and future changepoints add variance over the forecast horizon.
    x_future = design[n_obs:]
    covariance = np.linalg.inv(precision)
    residual_dof = max(n_obs - (covariance * gram).sum(), 1.0)
    prediction_var = (
        noise_var
        * n_obs
        / residual_dof
        * (1 + (x_future @ covariance * x_future).sum(axis=1))
    )
    changepoint_var = 2 * np.abs(weights[hinge_cols]).sum() ** 2 / max(len(knots), 1)
    trend_var = changepoint_var * (time[n_obs:] - 1) ** 3 / 3
    error_std = np.sqrt(
        np.concatenate([np.full(n_obs, noise_var), prediction_var + trend_var])
    )
    yearly = design[:, seasonal_cols] @ weights[seasonal_cols]
    trend = design[:, : hinge_cols.stop] @ weights[: hinge_cols.stop]
    return scale * trend, scale * yearly, scale * error_std


def components_batch(
    histories: pd.Series, days: pd.Series, **settings: float
) -> pd.DataFrame:
    """Run `fit_components` on each series in a batch and add `predicted` (trend + seasonality)."""
    fits = [
        fit_components(history, series_days, **settings)
        for history, series_days in zip(histories, days)
    ]
    components = pd.DataFrame(fits, columns=COMPONENTS)
    return components.assign(predicted=components["trend"] + components["yearly"])
