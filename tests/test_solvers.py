"""Tests that the per-series solvers preserve their invariants on degenerate time series."""

from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from tallycast.operators.forecasting import BoostedTrees, TrendSeasonalityModel
from tallycast.solvers import arima, boosting, isolation, trend, unit_root
from tests import brute_force

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")


@pytest.fixture(scope="module")
def histories() -> pd.Series:
    """Generate edge-case series (spike, step, linear, periodic, sparse, etc.) at extreme scales."""
    rng = np.random.default_rng(0)
    series = []
    for months in (36, 37, 39, 45, 48, 61):
        time = np.arange(months)
        patterns = [
            time * 0,
            time * 0 + 1,
            time,
            time**2,
            1.5**time / 1.5**months,
            (-1) ** time,
            time % 12,
            time % 12 + time // 12,
            time > months // 2,
            time == 0,
            time == months - 1,
            rng.random(months) < 0.1,
            rng.lognormal(size=months) * (rng.random(months) < 0.2),
            rng.standard_cauchy(months),
            rng.normal(size=months).cumsum(),
            1000 + rng.normal(size=months),
        ]
        series += [
            np.round(pattern * scale, 4)
            for pattern in patterns
            for scale in (0.01, -7.3, 1e10)
        ]
    return pd.Series(series)


def test_arima_forecasts_are_finite_with_non_decreasing_interval_widths(histories):
    params = {"terms": (1, 1, 1, 1), "differencing": (12,), "cycle": 12}
    fits = arima.forecast_batch(histories, horizon=15, **params)
    assert np.isfinite(np.stack(fits.forecast)).all()
    assert (np.diff(np.stack(fits.spread)) >= 0).all()
    assert fits.log_likelihood.isna().equals(fits.error_variance == 0)


def test_trend_model_fits_no_worse_than_linear_regression(histories):
    for values in [*histories, *(values[:24] for values in histories)]:
        days = 30.4 * np.arange(len(values) + 3)
        level, seasonal, spread = trend.fit_components(
            values, days, **asdict(TrendSeasonalityModel())
        )
        linear_fit = np.polynomial.Polynomial.fit(days[:-3], values, 1)(days[:-3])
        rmse = np.sqrt(np.mean((values - (level + seasonal)[:-3]) ** 2))
        assert rmse <= (values - linear_fit).std() + 1e-4 * np.abs(values).max()
        assert np.isfinite(spread).all()


def test_boosting_forecasts_stay_near_historical_range(histories):
    months = pd.Series(histories.index % 12 + 1)
    params = asdict(BoostedTrees())
    forecasts = boosting.forecast_batch(
        months, histories, horizon=3, held_out=0, **params
    )
    for values, forecast in zip(histories, forecasts):
        margin = np.ptp(values) / 2
        assert (
            values.min() - margin <= forecast.min()
            and forecast.max() <= values.max() + margin
        )


def test_dickey_fuller_matches_reference_including_undefined_cases(histories):
    for values in histories:
        actual = unit_root.dickey_fuller(values)
        expected = brute_force.dickey_fuller(values / (np.abs(values).max() or 1))
        assert actual[:3] == (
            pytest.approx(expected, abs=1e-6) if expected else (None,) * 3
        )


def test_isolation_scores_lie_strictly_between_zero_and_one(histories):
    for scores in isolation.scores_batch(
        histories, trees=100, sample_size=256, seed=42
    ):
        assert 0 < scores.min() and scores.max() < 1


def test_boosting_finds_best_splits_without_redundant_searches(monkeypatch):
    rng = np.random.default_rng(1)
    searched_layouts = []
    original_best_cuts = boosting._best_cuts

    def spy_best_cuts(residuals, layout):
        searched_layouts.append(layout)
        return original_best_cuts(residuals, layout)

    monkeypatch.setattr(boosting, "_best_cuts", spy_best_cuts)
    month = np.arange(40)[None] % 12 + 1
    x = boosting.build_features(rng.normal(size=(3, 1, 40)), month, with_season=True)
    target = x[0] + 3 * x[5] - 2 * x[6] + rng.normal(size=40)
    model = boosting.fit(x, target, trees=10, depth=3, rate=0.3)
    fitted = [boosting.predict(model, x[:, :, row])[0] for row in range(40)]
    np.testing.assert_allclose(
        fitted, brute_force.fit_predict_boosted_trees(x[:, 0].T, target[0], 10, 3, 0.3)
    )
    assert len({id(layout) for layout in searched_layouts}) == 1 + 10 * 2
    # Every split on quarter is equivalent to a split on month, which does not hold for season.
    assert {len(layout.cells) for layout in searched_layouts} == {len(x) - 1}
