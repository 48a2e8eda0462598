"""The augmented Dickey-Fuller (ADF) test with a constant term (Dickey and Fuller 1979)."""

import math

import numpy as np
import pandas as pd

# MacKinnon's (1994) p-value approximation for one series with a constant: the statistic's range,
# the cutoff between the two polynomials, and their coefficients in order of increasing degree.
TAU_MIN = -18.83
TAU_STAR = -1.61
TAU_MAX = 2.74
SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)

UNDEFINED_RESULT = (None, None, None, None)


def p_value(statistic: float) -> float:
    """Return the approximate left-tail p-value under the null hypothesis of a unit root."""
    if not TAU_MIN <= statistic <= TAU_MAX:
        return float(statistic > TAU_MAX)
    coefficients = (
        SMALL_P_COEFFICIENTS if statistic <= TAU_STAR else LARGE_P_COEFFICIENTS
    )
    z_score = sum(coef * statistic**power for power, coef in enumerate(coefficients))
    return math.erfc(-z_score / math.sqrt(2)) / 2


def _build_regression_columns(values: np.ndarray, lags: int) -> tuple[np.ndarray, ...]:
    """Return (constant, lagged level, lagged differences, difference) for rows with all lags."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]


def dickey_fuller(values: np.ndarray, lags: int | None = None) -> tuple:
    """Run the ADF test and return (n_lags, n_obs, statistic, p_value).

    All four are None if the series is too short, or a regression is singular or fits perfectly.

    If `lags` is None, the lag order is selected by minimum AIC on the rows all candidates share.
    The candidate models are nested, so one QR factorization gives every residual sum of squares.
    """
    n_values = len(values)
    max_lags = (
        min(math.ceil(12 * (n_values / 100) ** 0.25), n_values // 2 - 2)
        if lags is None
        else lags
    )
    if max_lags < 0 or n_values < 2 * max_lags + 4:
        return UNDEFINED_RESULT
    matrix = np.column_stack(_build_regression_columns(values, max_lags))
    r_factor = np.linalg.qr(matrix, mode="r")
    if (np.abs(r_factor.diagonal()) <= 1e-11 * np.linalg.norm(matrix, axis=0)).any():
        return UNDEFINED_RESULT
    if lags is None:
        rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
        lags = int(np.argmin(len(matrix) * np.log(rss) + 2 * np.arange(max_lags + 1)))
    constant, lagged_level, lagged_diffs, diff = _build_regression_columns(values, lags)
    r_factor = np.linalg.qr(
        np.column_stack([constant, lagged_diffs, lagged_level, diff]), mode="r"
    )
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(diff) - lags - 2)
    statistic = float(np.sign(r_factor[-2, -2]) * r_factor[-2, -1] / residual_std)
    return lags, len(diff), statistic, p_value(statistic)


def dickey_fuller_batch(histories: pd.Series, *, lags: int | None) -> pd.DataFrame:
    """Run `dickey_fuller` on each series in a batch."""
    results = [dickey_fuller(history, lags) for history in histories]
    return pd.DataFrame(results, columns=["n_lags", "n_obs", "statistic", "p_value"])
