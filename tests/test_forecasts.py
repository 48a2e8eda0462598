import numpy as np
import pandas as pd
import pytest

from tallycast.functions.dates import SEASON_CODES
from tallycast.operators import forecasting
from tallycast.operators.forecasting import (
    BoostedTrees,
    SeasonalArima,
    TrendSeasonalityModel,
)
from tallycast.operators.series import build_lag_features, pack_series
from tallycast.plans.retail import dashboard, forecasts, sql
from tallycast.solvers import arima, boosting
from tallycast.sources.store import TableStore
from tests import brute_force
from tests.datasets import YEARLY_PATTERN, make_line, month, assign_ids, write_tables
from tests.helpers import (
    assert_matches_sql,
    to_sorted_pandas,
    make_monthly_series,
    query_sales_histories,
)

KEY = ["key"]
MODELS = [
    SeasonalArima(),
    TrendSeasonalityModel(),
    BoostedTrees(trees=100, with_season=True),
]


def build_packed_series(spark, **histories):
    return pack_series(make_monthly_series(spark, histories), KEY)


def generate_noisy_seasonal_series(n_months: int, seed: int = 0) -> np.ndarray:
    return np.resize(YEARLY_PATTERN, n_months) + np.random.default_rng(seed).normal(
        0, 10, n_months
    )


def predictions(spark, model, horizon=3, **histories) -> dict[str, list[float]]:
    forecast_pdf = to_sorted_pandas(
        forecasting.forecast(
            build_packed_series(spark, **histories), model, KEY, horizon
        ),
        "step",
    )
    return forecast_pdf.groupby("key").forecast.agg(list).to_dict()


def load_store_histories(data_dir: str, min_months: int) -> dict[int, np.ndarray]:
    histories = query_sales_histories(data_dir, "store_id", sql.ORDER_MONTH_START)
    return {
        store_id: values
        for store_id, values in histories.items()
        if len(values) >= min_months
    }


@pytest.mark.parametrize("model", MODELS)
def test_models_forecast_constant_and_periodic_series(spark, model):
    predicted = predictions(
        spark,
        model,
        zero=[0] * 40,
        constant=[7.5] * 41,
        yearly=YEARLY_PATTERN * 4,
        short=[1] * 3,
    )
    assert predicted.keys() == {"zero", "constant", "yearly"}
    assert predicted["zero"] == [0, 0, 0]
    assert predicted["constant"] == pytest.approx([7.5] * 3)
    assert predicted["yearly"][0] == pytest.approx(YEARLY_PATTERN[0], abs=20)


@pytest.mark.parametrize("model", MODELS)
def test_forecast_is_independent_of_other_series(spark, model):
    other_series = {
        f"other {n}": generate_noisy_seasonal_series(36 + n % 20, n) * 10.0 ** (n % 7)
        for n in range(60)
    }
    expected = predictions(spark, model, own=generate_noisy_seasonal_series(41, 99))
    assert (
        predictions(
            spark, model, own=generate_noisy_seasonal_series(41, 99), **other_series
        )["own"]
        == expected["own"]
    )


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_boosting_matches_recursive_reference_implementation(depth):
    rng = np.random.default_rng(depth)
    features = np.column_stack([rng.normal(size=(30, 3)), rng.integers(1, 5, 30)])
    target = features[:, 0] * features[:, 3] + rng.normal(size=30)
    model = boosting.fit(
        features.T[:, None], target[None], trees=15, depth=depth, rate=0.3
    )
    fitted = [boosting.predict(model, row[:, None])[0] for row in features]
    np.testing.assert_allclose(
        fitted, brute_force.fit_predict_boosted_trees(features, target, 15, depth, 0.3)
    )


def test_boosting_trains_on_lag_features_and_forecasts_recursively(spark):
    values = generate_noisy_seasonal_series(30)
    model = BoostedTrees(trees=20, with_season=True)
    predicted = predictions(spark, model, a=values)["a"]
    extended_df = make_monthly_series(spark, {"a": [*values, *predicted]})
    lags_pdf = to_sorted_pandas(
        build_lag_features(extended_df, KEY, season_labels=SEASON_CODES), "period"
    )
    features = lags_pdf.drop(columns=["key", "period", "value"]).to_numpy()
    train_features = features[:-3].T[:, None]
    future_features = features[-3:, :, None]
    trees = boosting.fit(
        train_features, values[None, 3:], model.trees, model.depth, model.rate
    )
    assert predicted == pytest.approx(
        [boosting.predict(trees, row)[0] for row in future_features]
    )


@pytest.mark.parametrize("model", [BoostedTrees(), forecasts.OUTLOOK_MODEL])
def test_boosting_learns_seasonality_from_three_identical_years(spark, model):
    patterns = np.random.default_rng(5).lognormal(size=(150, 12))
    predicted = predictions(
        spark, model, **{str(n): np.tile(p, 3) for n, p in enumerate(patterns)}
    )
    for index, pattern in enumerate(patterns):
        assert predicted[str(index)][0] == pytest.approx(
            pattern[0], abs=0.15 * np.ptp(pattern)
        )


def test_backtests_do_not_leak_holdout_data(spark):
    values = generate_noisy_seasonal_series(48)
    perturbed = np.concatenate([values[:-2], [9000, -9000]])
    series_df = build_packed_series(spark, a=values, b=perturbed)
    one_step_pdf = to_sorted_pandas(
        forecasting.one_step_backtest(series_df, BoostedTrees(), KEY), "period", "key"
    )
    assert one_step_pdf.predicted[0] == one_step_pdf.predicted[1]
    assert one_step_pdf.predicted[2] == one_step_pdf.predicted[3]
    comparison_pdf = to_sorted_pandas(
        forecasting.compare_forecasters(series_df, KEY), "key", "model"
    )
    backtest_values = comparison_pdf.filter(like="backtest").to_numpy()
    forecast_values = comparison_pdf.filter(like="forecast").to_numpy()
    assert (backtest_values[:3] == backtest_values[3:]).all() and (
        forecast_values[:3] != forecast_values[3:]
    ).all()


def test_arima_recovers_known_coefficients(spark):
    true_coefficients = (0.6, 0.3, 0.4, -0.7)
    innovations = np.random.default_rng(3).normal(0, 2, 900)
    differences = (
        np.linalg.cholesky(brute_force.arma_covariance(*true_coefficients, 900))
        @ innovations
    )
    values = differences.reshape(-1, 12).cumsum(axis=0).ravel()
    fit = forecasting.arima_summary(build_packed_series(spark, a=values), KEY).first()
    assert (fit.ar, fit.ma, fit.seasonal_ar, fit.seasonal_ma) == pytest.approx(
        true_coefficients, abs=0.15
    )
    assert fit.error_variance == pytest.approx(4, rel=0.15)


def test_arima_likelihood_and_forecast_match_dense_gaussian_reference(spark):
    values = (
        generate_noisy_seasonal_series(48)
        + np.random.default_rng(4).normal(0, 5, 48).cumsum()
    )
    fit = forecasting.arima_summary(build_packed_series(spark, a=values), KEY).first()
    coefficients = np.array([fit.ar, fit.ma, fit.seasonal_ar, fit.seasonal_ma])
    differences = values[12:] - values[:-12]
    assert fit.log_likelihood == pytest.approx(
        brute_force.arma_log_likelihood(differences, coefficients)
    )
    assert (fit.aic, fit.bic) == pytest.approx(
        -2 * fit.log_likelihood + 5 * np.log([np.e**2, 36])
    )
    for perturbed in np.clip(
        coefficients + 0.03 * np.vstack([np.eye(4), -np.eye(4)]), -0.99, 0.99
    ):
        assert (
            brute_force.arma_log_likelihood(differences, perturbed)
            < fit.log_likelihood + 1e-3
        )
    covariance = brute_force.arma_covariance(*coefficients, 39)
    expected_differences = covariance[36:, :36] @ np.linalg.solve(
        covariance[:36, :36], differences
    )
    predicted = predictions(spark, SeasonalArima(), a=values)
    assert predicted["a"] == pytest.approx(values[36:39] + expected_differences)


def test_arima_recovers_coefficients_of_oscillating_process(spark):
    true_coefficients = ([1.3, -0.7], 0.4, 0, 0)
    innovations = np.random.default_rng(5).normal(size=(40, 600))
    series = (
        innovations
        @ np.linalg.cholesky(brute_force.arma_covariance(*true_coefficients, 600)).T
    )
    series_df = build_packed_series(
        spark, **{f"s{index:02}": values for index, values in enumerate(series)}
    )
    model = SeasonalArima((2, 0, 1), (0, 0, 0, 12))
    fits_pdf = to_sorted_pandas(forecasting.arima_summary(series_df, KEY, model), *KEY)
    np.testing.assert_allclose(
        fits_pdf[["ar", "ar2", "ma"]].mean(), [1.3, -0.7, 0.4], atol=0.025
    )
    assert fits_pdf.log_likelihood[0] >= brute_force.arma_log_likelihood(
        series[0], true_coefficients
    )
    assert fits_pdf.converged.all() and not fits_pdf.at_bound.any()
    assert (fits_pdf[["seasonal_ar", "seasonal_ma"]] == 0).all(None)


@pytest.mark.parametrize(
    "p, q, seasonal_p, seasonal_q", [(2, 2, 1, 1), (0, 3, 2, 0), (3, 0, 0, 2)]
)
def test_higher_order_arima_matches_dense_gaussian_reference(
    spark, p, q, seasonal_p, seasonal_q
):
    values = (
        generate_noisy_seasonal_series(96)
        + np.random.default_rng(6).normal(0, 5, 96).cumsum()
    )
    model = SeasonalArima((p, 0, q), (seasonal_p, 1, seasonal_q, 12))
    fit = to_sorted_pandas(
        forecasting.arima_summary(build_packed_series(spark, a=values), KEY, model)
    ).iloc[0]
    factors = [
        fit.filter(regex=rf"^{name}\d*$").to_numpy(float) for name in arima.FACTORS
    ]
    differences = values[12:] - values[:-12]
    assert fit.log_likelihood == pytest.approx(
        brute_force.arma_log_likelihood(differences, factors)
    )
    covariance = brute_force.arma_covariance(*factors, 87)
    expected_differences = covariance[84:, :84] @ np.linalg.solve(
        covariance[:84, :84], differences
    )
    assert predictions(spark, model, a=values)["a"] == pytest.approx(
        values[84:87] + expected_differences
    )


def test_store_arima_summaries_report_likelihood_and_flag_coefficients_at_bounds(
    spark, sample_dir
):
    summary_pdf = to_sorted_pandas(
        forecasts.store_seasonal_arima_summary(spark, sample_dir), "store_id"
    )
    histories = query_sales_histories(sample_dir, "store_id", sql.ORDER_MONTH_START)
    assert set(summary_pdf.store_id) == {
        store_id for store_id, values in histories.items() if len(values) >= 36
    }
    coefficients = summary_pdf[["ar", "ma", "seasonal_ar", "seasonal_ma"]]
    assert summary_pdf.at_bound.equals((coefficients.abs() >= 0.99).any(axis=1))
    assert summary_pdf.converged.mean() > 0.9
    for row, store_coefficients in zip(
        summary_pdf[:8].itertuples(), coefficients.to_numpy()
    ):
        differences = histories[row.store_id][12:] - histories[row.store_id][:-12]
        assert row.log_likelihood == pytest.approx(
            brute_force.arma_log_likelihood(differences, store_coefficients)
        )


def test_skipping_zero_runs_does_not_change_filter_output(monkeypatch):
    differences = np.zeros((1, 4000))
    differences[0, :40], differences[0, 2500], differences[0, -1] = (
        np.sin(np.arange(40)),
        3,
        -2,
    )
    coefficients = np.array([[0.8, -0.3, 0.4, -0.6]])
    with_skipping = arima.predict_one_step_ahead(coefficients, differences, 12)
    monkeypatch.setattr(arima, "NEGLIGIBLE", -1)
    without_skipping = arima.predict_one_step_ahead(coefficients, differences, 12)
    np.testing.assert_allclose(with_skipping, without_skipping, atol=1e-6)


def test_arima_reports_non_convergence_at_max_iterations(monkeypatch):
    monkeypatch.setattr(arima, "MAX_ITERATIONS", 1)
    assert not arima.fit(np.sin(np.arange(36.0) ** 2)[None], (1, 1, 1, 1), 12)[1].any()


def test_arima_without_coefficients_reduces_to_naive_forecast(spark):
    values = generate_noisy_seasonal_series(40)
    seasonal_naive = predictions(
        spark, SeasonalArima((0, 0, 0), (0, 1, 0, 12)), horizon=14, a=values
    )
    assert seasonal_naive["a"] == pytest.approx(np.resize(values[-12:], 14))
    random_walk = SeasonalArima((0, 1, 0), (0, 0, 0, 12))
    intervals_df = forecasting.arima_forecast(
        build_packed_series(spark, a=values), KEY, random_walk
    )
    future_df = intervals_df.where("phase = 'future'")
    margins = 1.959964 * np.sqrt(np.mean(np.diff(values) ** 2) * np.arange(1, 4))
    np.testing.assert_allclose(
        to_sorted_pandas(future_df, "step").upper_bound, values[-1] + margins, rtol=1e-6
    )
    with pytest.raises(ValueError, match="0 or more"):
        SeasonalArima((-1, 0, 0))


def test_trend_model_recovers_changepoint_and_seasonality(spark):
    time = np.arange(123)
    trend = 1000 + 8.0 * time - 12.0 * np.maximum(time - 60, 0)
    values = trend + generate_noisy_seasonal_series(123)
    forecast_df = forecasting.trend_season_forecast(
        build_packed_series(spark, a=values[:120]), KEY
    )
    components_pdf = to_sorted_pandas(forecast_df, "period")
    np.testing.assert_allclose(
        components_pdf.trend, trend + np.mean(YEARLY_PATTERN), atol=20
    )
    np.testing.assert_allclose(
        components_pdf.yearly[:12], YEARLY_PATTERN - np.mean(YEARLY_PATTERN), atol=12
    )


def test_store_arima_intervals(spark, full_dir):
    histories = load_store_histories(full_dir, 39)
    forecast_pdf = to_sorted_pandas(
        forecasts.store_seasonal_arima_forecast(spark, full_dir),
        "store_id",
        "month_end",
    )
    assert forecast_pdf.store_id.value_counts().to_dict() == dict.fromkeys(histories, 6)
    margins = (forecast_pdf.upper_bound - forecast_pdf.forecast).to_numpy()
    np.testing.assert_allclose(
        forecast_pdf.forecast - forecast_pdf.lower_bound, margins, atol=1e-6
    )
    assert (np.diff(margins.reshape(-1, 3)) >= -1e-9).all()
    assert forecast_pdf.actual.isna().equals(forecast_pdf.phase == "future")
    assert forecast_pdf.actual.dropna().tolist() == [
        v for s in sorted(histories) for v in histories[s][-3:]
    ]


def test_store_arima_beats_seasonal_naive_baseline(spark, sample_dir):
    backtest_pdf = to_sorted_pandas(
        forecasts.store_seasonal_arima_forecast(spark, sample_dir)
    ).dropna()
    arima_maes = (
        (backtest_pdf.actual - backtest_pdf.forecast)
        .abs()
        .groupby(backtest_pdf.store_id)
        .mean()
    )
    naive_maes = [
        np.abs(v[-3:] - v[-15:-12]).mean()
        for v in load_store_histories(sample_dir, 39).values()
    ]
    assert arima_maes.sum() < sum(naive_maes)
    assert (
        backtest_pdf.actual.between(
            backtest_pdf.lower_bound, backtest_pdf.upper_bound
        ).mean()
        > 0.5
    )


def test_store_trend_models_match_or_beat_linear_fit_and_extrapolate_linearly(
    spark, full_dir
):
    histories = load_store_histories(full_dir, 24)
    forecast_pdf = to_sorted_pandas(
        forecasts.store_trend_season_forecast(spark, full_dir), "month_end"
    )
    np.testing.assert_allclose(
        forecast_pdf.trend + forecast_pdf.yearly, forecast_pdf.predicted
    )
    assert forecast_pdf.predicted.between(
        forecast_pdf.lower_bound, forecast_pdf.upper_bound
    ).all()
    assert set(forecast_pdf.store_id) == set(histories)
    for store_id, rows in forecast_pdf.groupby("store_id"):
        values = histories[store_id]
        days = np.array([day.toordinal() for day in rows.month_end])
        assert (
            rows.actual.dropna().tolist() == values.tolist()
            and len(rows) == len(values) + 3
        )
        linear_fit = np.polynomial.Polynomial.fit(days[:-3], values, 1)(days[:-3])
        rmse = np.sqrt(((rows.actual - rows.predicted) ** 2).mean())
        assert rmse <= (values - linear_fit).std() + 0.01 * np.abs(values).max()
        slopes = np.diff(rows.trend[-4:]) / np.diff(days[-4:])
        np.testing.assert_allclose(slopes, slopes[0], atol=1e-9)
    in_sample_pdf = forecast_pdf.dropna()
    assert (
        0.65
        < in_sample_pdf.actual.between(
            in_sample_pdf.lower_bound, in_sample_pdf.upper_bound
        ).mean()
        < 0.97
    )


def test_store_backtest_errors(spark, sample_dir):
    histories = load_store_histories(sample_dir, 15)
    backtest_pdf = to_sorted_pandas(
        forecasts.store_boosted_backtest(spark, sample_dir), "store_id", "month_start"
    )
    assert backtest_pdf.actual.tolist() == [
        value for s in sorted(histories) for value in histories[s][-3:]
    ]
    errors = (backtest_pdf.actual - backtest_pdf.predicted).to_numpy().reshape(-1, 3)
    np.testing.assert_allclose(backtest_pdf.mae, np.abs(errors).mean(axis=1).repeat(3))
    np.testing.assert_allclose(
        backtest_pdf.rmse, np.sqrt((errors**2).mean(axis=1)).repeat(3)
    )
    assert np.abs(errors).sum() < sum(
        np.abs(v[-3:] - v[:-3].mean()).sum() for v in histories.values()
    )


def test_every_product_is_forecast_or_reported_as_skipped(spark, full_dir, tmp_path):
    histories = query_sales_histories(full_dir, "product_id", sql.ORDER_MONTH_START)
    forecast_pdf = to_sorted_pandas(
        forecasts.product_boosted_forecast(spark, full_dir, tmp_path), "step"
    )
    skipped_pdf = to_sorted_pandas(TableStore(spark, tmp_path).read("skipped_series"))
    assert set(skipped_pdf.product_id) == {
        key for key, values in histories.items() if len(values) < 15
    }
    assert set(forecast_pdf.product_id) == set(histories) - set(skipped_pdf.product_id)
    for product_id, rows in forecast_pdf.groupby("product_id"):
        values = histories[product_id]
        assert rows.step.tolist() == [1, 2, 3] and set(rows.n_months) == {len(values)}
        tolerance = np.ptp(values) / 2
        assert rows.forecast.between(
            values.min() - tolerance, values.max() + tolerance
        ).all()


def assert_consistent_comparison(rows: pd.DataFrame, values: np.ndarray) -> None:
    assert rows.model.tolist() == ["boosted", "sarima", "trend_season"]
    assert set(rows.n_months) == {len(values)}
    assert np.isfinite(rows.filter(like="forecast")).all(None)
    abs_errors = (rows.filter(like="backtest") - values[-3:]).abs()
    np.testing.assert_allclose(rows.mae, abs_errors.mean(axis=1))
    np.testing.assert_allclose(rows.rmse, (abs_errors**2).mean(axis=1) ** 0.5)
    abs_actuals = np.where(values[-3:] == 0, np.nan, np.abs(values[-3:]))
    np.testing.assert_allclose(rows.mape, 100 * (abs_errors / abs_actuals).mean(axis=1))
    assert rows.index[rows.is_best].tolist() == [rows.rmse.idxmin()]


def test_total_sales_comparison(spark, full_dir):
    (values,) = query_sales_histories(
        full_dir, "everything", sql.ORDER_MONTH_START
    ).values()
    comparison_pdf = to_sorted_pandas(
        forecasts.forecaster_comparison(spark, full_dir), "model"
    )
    assert_consistent_comparison(comparison_pdf, values)
    assert comparison_pdf.mae.min() < np.abs(values[-3:] - values[:-3].mean()).mean()


def test_best_store_forecasters_beat_mean_baseline(spark, full_dir):
    histories = load_store_histories(full_dir, 39)
    comparison_pdf = to_sorted_pandas(
        forecasts.store_best_forecaster(spark, full_dir), "model"
    )
    assert set(comparison_pdf.store_id) == set(histories)
    for store_id, rows in comparison_pdf.groupby("store_id"):
        assert_consistent_comparison(rows, histories[store_id])
    baseline_error = sum(
        np.abs(v[-3:] - v[:-3].mean()).mean() for v in histories.values()
    )
    assert comparison_pdf[comparison_pdf.is_best].mae.sum() < baseline_error


def test_outlook_aligns_segments_by_month_and_breaks_ties_by_segment_order(
    spark, tmp_path
):
    months_by_category = {
        "Technology": 6,
        "Office Supplies": 7,
        "Furniture": 3,
        "West": 9,
    }
    lines = [
        make_line(month(index), 25, category=name, sales_region="Furniture")
        for name, n_months in months_by_category.items()
        for index in range(n_months)
    ]
    data_dir = write_tables(tmp_path / "in", retail_lines=assign_ids(lines))
    outlook_pdf = to_sorted_pandas(
        forecasts.segment_outlook(spark, data_dir, tmp_path / "out")
    )
    assert set(outlook_pdf.segment) == {"Technology", "Office Supplies"}
    assert set(outlook_pdf.forecast) == {25} and set(outlook_pdf.growth) == {0}
    assert outlook_pdf[outlook_pdf.is_strongest].segment.tolist() == ["Technology"] * 3
    wide_pdf = to_sorted_pandas(
        TableStore(spark, tmp_path / "out").read("segment_forecast_table"), "month_end"
    )
    assert [f"{day:%m-%d}" for day in wide_pdf.month_end] == [
        "07-31",
        "08-31",
        "09-30",
        "10-31",
    ]
    assert wide_pdf["Technology"].notna().tolist() == [True, True, True, False]
    assert wide_pdf["Office Supplies"].notna().tolist() == [False, True, True, True]


def test_outlook_flags_segment_with_highest_growth(spark, sample_dir):
    outlook_pdf = to_sorted_pandas(
        forecasts.segment_outlook(spark, sample_dir), "segment", "step"
    )
    segment_forecasts = outlook_pdf.forecast.to_numpy().reshape(5, 3)
    np.testing.assert_allclose(
        outlook_pdf.growth,
        (segment_forecasts[:, 2] - segment_forecasts[:, 0]).repeat(3),
    )
    assert outlook_pdf.is_strongest.equals(
        outlook_pdf.growth == outlook_pdf.growth.max()
    )


def test_explorer_shows_history_backtest_and_forecast(spark, any_dir):
    explorer_df = dashboard.dashboard_forecast_explorer(spark, any_dir)
    actuals_df = explorer_df.where("kind = 'Actual'").withColumnRenamed(
        "actual", "total_sales"
    )
    actuals_df = actuals_df.select("dimension", "segment", "month_start", "total_sales")
    assert_matches_sql(actuals_df, sql.SEGMENT_MONTHLY_SERIES, any_dir)
    for _, rows in to_sorted_pandas(explorer_df, "month_start").groupby(
        ["dimension", "segment"]
    ):
        n_months = rows.actual.count()
        if n_months < 15:
            assert rows.status.tolist() == ["short"] * n_months
            assert rows[["predicted", "mae", "rmse"]].isna().all(None)
        else:
            assert rows.status.tolist() == ["ok"] * (n_months + 3)
            assert (
                rows.predicted.notna().tolist() == [False] * (n_months - 3) + [True] * 6
            )
            np.testing.assert_allclose(
                rows.mae, (rows.actual - rows.predicted).abs().mean()
            )


def test_explorer_predictions_stay_in_range_and_beat_mean_baseline(spark, sample_dir):
    explorer_pdf = to_sorted_pandas(
        dashboard.dashboard_forecast_explorer(spark, sample_dir), "month_start"
    )
    model_error, baseline_error = 0, 0
    for _, rows in explorer_pdf[explorer_pdf.status == "ok"].groupby(
        ["dimension", "segment"]
    ):
        values = rows.actual.dropna().to_numpy()
        tolerance = np.ptp(values) / 2
        assert (
            rows.predicted.dropna()
            .between(values.min() - tolerance, values.max() + tolerance)
            .all()
        )
        model_error += rows.mae.iloc[0]
        baseline_error += np.abs(values[-3:] - values[:-3].mean()).mean()
    assert model_error < baseline_error


def test_explorer_supports_segment_filter_and_shorter_horizon(spark, awkward_dir):
    all_segments_pdf = to_sorted_pandas(
        dashboard.dashboard_forecast_explorer(spark, awkward_dir), "month_start"
    )
    west_pdf = all_segments_pdf.query(
        "dimension == 'sales_region' and segment == 'West'"
    )
    filtered_df = dashboard.dashboard_forecast_explorer(
        spark, awkward_dir, "sales_region", "West", 1
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(filtered_df, "month_start"),
        west_pdf[:-2].reset_index(drop=True),
    )
    for invalid_kwargs in (
        {"horizon": 4},
        {"dimension": "store_id"},
        {"segment": "West"},
    ):
        with pytest.raises(ValueError):
            dashboard.dashboard_forecast_explorer(spark, awkward_dir, **invalid_kwargs)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecaster_comparison,
        forecasts.segment_outlook,
        forecasts.store_best_forecaster,
        forecasts.store_seasonal_arima_forecast,
        forecasts.store_seasonal_arima_summary,
        forecasts.store_trend_season_forecast,
        forecasts.store_boosted_backtest,
        forecasts.product_boosted_forecast,
    ],
)
def test_insufficient_history_returns_no_rows(spark, scant_dir, job):
    assert job(spark, scant_dir).collect() == []
