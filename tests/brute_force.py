"""Naive reference implementations of the numerical methods, written from their definitions."""

import csv
import io
import math
import random
import re
from datetime import date

import numpy as np
import pandas as pd


def parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text or "", re.ASCII)
    try:
        return date(*map(int, reversed(match.groups()))) if match else None
    except ValueError:
        return None


def parse_csv_rows(content: bytes, encoding: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.decode(encoding), newline=""))
        if row
    ]


def standardize(values: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(values, axis=0) > 0
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )


def impute_and_encode(df: pd.DataFrame, fill_text: bool) -> pd.DataFrame:
    """Drop all-null columns, impute missing values and one-hot encode, dropping the first level."""
    df = df.dropna(axis="columns", how="all")
    df = df.fillna(df.mean(numeric_only=True))
    if fill_text:
        df = df.fillna(df.mode().iloc[0])
    return pd.get_dummies(df, drop_first=True).astype(float)


def predict_least_squares(
    features: np.ndarray, target: np.ndarray, train_rows: np.ndarray
) -> np.ndarray:
    design = np.column_stack([np.ones(len(target)), standardize(features)])
    return (
        design @ np.linalg.lstsq(design[train_rows], target[train_rows], rcond=1e-10)[0]
    )


def r_squared(actual, predicted) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def fit_balanced_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit class-balanced L2 logistic regression by Newton's method; return intercept and coefficients."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (weights * (probs - labels)) + penalty @ coefs
        hessian = (design.T * weights * probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs


def roc_area(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def kmeans_inertia(points: np.ndarray, n_clusters: int, n_init: int = 10) -> float:
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < n_clusters:
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=sq_dists / sq_dists.sum())],
                ]
            )
        for _ in range(50):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_dists.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        best_inertia = min(best_inertia, sq_dists.min(axis=1).sum())
    return best_inertia


def dickey_fuller(values: np.ndarray) -> tuple[int, int, float] | None:
    """Return (lag order by AIC, sample size, t-statistic), or None if any fit is singular or perfect."""
    diffs = np.diff(values)

    def fit_ols(lags: int, start: int):
        rows = range(start, len(diffs))
        design = np.array([[1, values[t], *diffs[t - lags : t]] for t in rows])
        coefs, _, rank, _ = np.linalg.lstsq(design, diffs[start:])
        rss = ((diffs[start:] - design @ coefs) ** 2).sum()
        is_degenerate = rank < lags + 2 or rss <= 1e-20 * (diffs**2).sum()
        return None if is_degenerate else (design, coefs, rss)

    max_lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    fits = [fit_ols(lags, max_lags) for lags in range(max_lags + 1)]
    if None in fits:
        return None
    lags = int(
        np.argmin([len(x) * math.log(rss) + 2 * x.shape[1] for x, _, rss in fits])
    )
    design, coefs, final_rss = fit_ols(lags, lags)
    variance = (
        final_rss / (len(design) - lags - 2) * (np.linalg.pinv(design)[1] ** 2).sum()
    )
    return lags, len(design), coefs[1] / math.sqrt(variance)


def arma_covariance(
    ar: float, ma: float, sar: float, sma: float, size: int
) -> np.ndarray:
    """Compute the covariance matrix of a monthly seasonal ARMA process from a long impulse response.

    Each lag polynomial is given as a single coefficient or a list of coefficients.
    """

    def multiply_polynomials(nonseasonal, seasonal, sign: int) -> np.ndarray:
        seasonal_by_lag = np.kron(seasonal, np.arange(1, 13) == 12)
        return np.convolve(
            np.append(1, sign * np.array(nonseasonal)),
            np.append(1, sign * seasonal_by_lag),
        )

    ar_weights = -multiply_polynomials(ar, sar, -1)[:0:-1]
    ma_weights = multiply_polynomials(ma, sma, 1)
    response = np.concatenate([np.zeros(len(ar_weights)), ma_weights, np.zeros(40_000)])
    for t in range(len(ar_weights), len(response)):
        response[t] += ar_weights @ response[t - len(ar_weights) : t]
    autocovariance = np.array(
        [response[: len(response) - lag] @ response[lag:] for lag in range(size)]
    )
    return autocovariance[np.abs(np.arange(size)[:, None] - np.arange(size))]


def arma_log_likelihood(diffs: np.ndarray, coefs) -> float:
    covariance = arma_covariance(*coefs, len(diffs))
    n_obs = len(diffs)
    variance = diffs @ np.linalg.solve(covariance, diffs) / n_obs
    return (
        -(
            n_obs * (math.log(2 * math.pi * variance) + 1)
            + np.linalg.slogdet(covariance)[1]
        )
        / 2
    )


def fit_predict_boosted_trees(
    features: np.ndarray,
    target: np.ndarray,
    trees: int,
    max_depth: int,
    learning_rate: float,
):
    """Fit gradient-boosted trees with an L2 leaf penalty of 1 and return the fitted values."""
    fitted = np.full(len(target), target.mean())

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, remaining_depth: int
    ) -> None:
        def score_leaf(leaf_rows: np.ndarray) -> float:
            return residuals[leaf_rows].sum() ** 2 / (len(leaf_rows) + 1)

        candidate_splits = [
            (rows[column[rows] <= threshold], rows[column[rows] > threshold])
            for column in features.T
            for threshold in np.unique(column[rows])[:-1]
        ]
        best_split = max(
            candidate_splits,
            key=lambda split: sum(map(score_leaf, split)),
            default=None,
        )
        if (
            remaining_depth
            and best_split
            and sum(map(score_leaf, best_split)) > score_leaf(rows)
        ):
            for child_rows in best_split:
                grow_tree(child_rows, residuals, remaining_depth - 1)
        else:
            fitted[rows] += learning_rate * residuals[rows].sum() / (len(rows) + 1)

    for _ in range(trees):
        grow_tree(np.arange(len(target)), target - fitted, max_depth)
    return fitted


def isolation_scores(values: np.ndarray, trees: int = 400) -> np.ndarray:
    rng = random.Random(0)
    sample_size = min(256, len(values))
    path_lengths = np.zeros(len(values))

    def average_path_length(n: int) -> float:
        return (
            n - 1
            if n <= 2
            else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        )

    def grow_tree(sample: np.ndarray, rows: np.ndarray, depth: int) -> None:
        if depth == math.ceil(math.log2(sample_size)) or sample.min() == sample.max():
            path_lengths[rows] += depth + average_path_length(len(sample))
            return
        threshold = rng.uniform(sample.min(), sample.max())
        grow_tree(
            sample[sample <= threshold], rows[values[rows] <= threshold], depth + 1
        )
        grow_tree(sample[sample > threshold], rows[values[rows] > threshold], depth + 1)

    for _ in range(trees):
        grow_tree(
            np.array(rng.sample(list(values), sample_size)), np.arange(len(values)), 0
        )
    return 2 ** (-path_lengths / trees / average_path_length(sample_size))
