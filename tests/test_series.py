from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tallycast.functions.dates import MONTH, WEEK
from tallycast.operators import series
from tallycast.operators.stationarity import run_stationarity_tests
from tallycast.plans.retail import history, sql
from tallycast.runtime import create_local_df
from tallycast.solvers.unit_root import p_value
from tallycast.sources.store import TableStore
from tests import brute_force
from tests.datasets import YEARLY_PATTERN
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    make_monthly_series,
    query_sales_histories,
    to_tuples,
)

KEY = ["key"]


@pytest.fixture
def sales(spark):
    rows = [
        ("a", datetime(2020, 1, 5, 13), 1.0),
        ("a", datetime(2020, 3, 2), 2.0),
        ("a", datetime(2020, 3, 31), float("nan")),
        ("a", datetime(2020, 4, 1), 4.0),
        ("a", None, 8.0),
        (None, datetime(2020, 1, 5), 16.0),
    ]
    return create_local_df(
        spark, rows, "key string, `sold at` timestamp_ntz, `net (m.)` double"
    )


def test_resampling_fills_gaps_only_when_fill_is_enabled(sales):
    observed = [
        ("a", date(2020, 1, 1), 1.0, 1, 1),
        ("a", date(2020, 3, 1), 2.0, 2, 1),
        ("a", date(2020, 4, 1), 4.0, 1, 1),
    ]
    unfilled = series.resample(sales, "sold at", "net (m.)", MONTH, KEY, fill=False)
    assert_same_rows(to_tuples(unfilled), observed)
    filled = series.resample(sales, "sold at", "net (m.)", MONTH, KEY)
    assert_same_rows(to_tuples(filled), [*observed, ("a", date(2020, 2, 1), 0.0, 0, 0)])


@pytest.mark.parametrize("grain", [WEEK, MONTH])
def test_partial_sums_roll_up_to_weeks_and_months(sales, grain):
    partial_sums = series.sum_by_week_and_month(sales, "sold at", "net (m.)", KEY)
    expected = series.resample(sales, "sold at", "net (m.)", grain, KEY)
    assert_same_rows(
        to_tuples(series.roll_up(partial_sums, grain, KEY)), to_tuples(expected)
    )


def test_window_functions_match_pandas(spark):
    values = pd.Series(np.random.default_rng(0).normal(size=14))
    cases = [
        (series.lag(KEY, 2), values.shift(2)),
        (series.difference(KEY), values.diff()),
        (series.rolling_mean(KEY, 3), values.rolling(3).mean()),
        (series.rolling_mean(KEY, 3, shift=1), values.shift(1).rolling(3).mean()),
        (series.rolling_std(KEY, 8), values.rolling(8).std()),
    ]
    df = make_monthly_series(spark, {"a": values, "b": [1e9] * 3})
    df = df.withColumns({f"c{i}": column for i, (column, _) in enumerate(cases)})
    actual = to_sorted_pandas(df.where("key = 'a'"), "period")
    for index, (_, expected) in enumerate(cases):
        np.testing.assert_allclose(actual[f"c{index}"], expected)


def test_pack_unpack_round_trip(spark):
    df = make_monthly_series(spark, {"a": [3, 1, 2], "b": [5]}).repartition(3)
    assert_same_rows(
        to_tuples(series.unpack_series(series.pack_series(df, KEY), MONTH, KEY)),
        to_tuples(df),
    )


@pytest.mark.parametrize("cycle", [12, 7])
def test_decomposition_recovers_known_trend_and_seasonality(spark, cycle):
    seasonal = np.resize(YEARLY_PATTERN[:cycle] - np.mean(YEARLY_PATTERN[:cycle]), 40)
    trend = 500 + 3.0 * np.arange(40)
    df = make_monthly_series(
        spark, {"long": trend + seasonal, "short": range(2 * cycle - 1)}
    )
    components = to_sorted_pandas(series.decompose(df, KEY, cycle), "period")
    np.testing.assert_allclose(components.seasonal, seasonal, atol=1e-9)
    np.testing.assert_allclose(
        components.trend.dropna(), trend[cycle // 2 : -(cycle // 2)]
    )
    assert components.residual.abs().max() < 1e-9


def test_white_noise_is_stationary_and_random_walk_requires_differencing(spark):
    noise = np.random.default_rng(1).normal(size=200)
    packed = series.pack_series(
        make_monthly_series(spark, {"noise": noise, "walk": noise.cumsum()}), KEY
    )
    results = to_sorted_pandas(
        run_stationarity_tests(packed, KEY), "key", "series_form"
    )
    assert results.is_stationary.tolist() == [True, True, True, False]


def test_stationarity_with_fixed_lags_and_short_series(spark):
    values = np.random.default_rng(2).normal(size=30)
    packed = series.pack_series(
        make_monthly_series(spark, {"a": values, "single": [1]}), KEY
    )
    results = to_sorted_pandas(
        run_stationarity_tests(packed, KEY, lags=0).where("series_form = 'level'"),
        "key",
    )
    r = np.corrcoef(values[:-1], np.diff(values))[0, 1]
    assert results.statistic[0] == pytest.approx(r * np.sqrt(27 / (1 - r * r)))
    assert results.iloc[1, 3:].isna().all()


def test_p_values_are_consistent_with_critical_values():
    p_values = [
        p_value(statistic) for statistic in (-19, -3.43035, -2.86154, -2.56677, 3)
    ]
    assert p_values == pytest.approx([0, 0.01, 0.05, 0.10, 1], abs=2e-4)
    assert p_value(-1.61) == pytest.approx(p_value(-1.609999), abs=1e-3)


def test_store_unit_root_tests_match_reference(spark, full_dir, tmp_path):
    histories = query_sales_histories(full_dir, "store_id", sql.ORDER_MONTH_START)
    results = history.store_stationarity_tests(spark, full_dir, tmp_path).collect()
    assert len(results) == 2 * sum(len(values) >= 24 for values in histories.values())
    for row in results:
        values = np.diff(
            histories[row.store_id], n=int(row.series_form == "difference")
        )
        expected = brute_force.dickey_fuller(values)
        assert row.n_values == len(values)
        if expected is None:
            assert set(row[3:]) == {None}
        else:
            assert (row.n_lags, row.n_obs, row.statistic) == pytest.approx(expected)
            assert (
                row.critical_1
                < -3.43
                < row.critical_5
                < -2.86
                < row.critical_10
                < -2.56
            )
            assert row.is_stationary == (row.p_value < 0.05)
    skipped = [
        (store, len(values), 24)
        for store, values in histories.items()
        if len(values) < 24
    ]
    assert_same_rows(
        to_tuples(TableStore(spark, tmp_path).read("skipped_series")), skipped
    )
