"""Sales forecasts at the overall, segment, store and product levels.

Jobs that take `output` record series with insufficient history in its `skipped_series` table.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import MONTH
from tallycast.operators import forecasting
from tallycast.operators.forecasting import (
    BoostedTrees,
    SeasonalArima,
    TrendSeasonalityModel,
)
from tallycast.operators.ordering import is_first_in_group
from tallycast.operators.reshaping import pivot_wide
from tallycast.operators.series import SEGMENT_KEYS, pack_series
from tallycast.plans.retail.history import aggregate_monthly_by_segment
from tallycast.plans.retail.lines import (
    DIMENSIONS,
    PRODUCT_KEY,
    STORE_KEY,
    month_end,
    month_start,
    read_monthly_histories,
    n_months,
    read_order_lines,
    read_sales_series,
)
from tallycast.runtime import materialize
from tallycast.sources.store import open_store

HORIZON = 3
MIN_BOOSTING_MONTHS = 15
"""Three months of lags and a full year of training rows."""

MIN_ARIMA_BACKTEST_MONTHS = SeasonalArima().min_periods + HORIZON

# Segments included in the outlook, in tie-breaking order.
OUTLOOK_SEGMENTS = {
    "category": ("Furniture", "Technology", "Office Supplies"),
    "sales_region": ("West", "East"),
}
OUTLOOK_MODEL = BoostedTrees(trees=100, depth=6, with_season=True)


def compare_models(packed_series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare the three standard forecasters on monthly series of at least 39 months."""
    comparison = forecasting.compare_forecasters(packed_series, keys, horizon=HORIZON)
    return comparison.withColumnRenamed("n_periods", "n_months")


def forecaster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three forecasters on total monthly sales, forecast with each and flag the best."""
    return compare_models(pack_series(read_sales_series(spark, data_dir, MONTH)))


def store_best_forecaster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the three standard forecasters per store to select each store's best model."""
    histories = read_monthly_histories(
        spark, data_dir, STORE_KEY, MIN_ARIMA_BACKTEST_MONTHS, output
    )
    return compare_models(histories, STORE_KEY)


def build_outlook_tables(
    lines: DataFrame, segments: Mapping[str, Sequence[str]] = OUTLOOK_SEGMENTS
) -> tuple[DataFrame, DataFrame]:
    """Forecast `segments` in long (row per segment and step) and wide (column per segment) form."""
    segment_names = [name for values in segments.values() for name in values]
    line_filter = reduce(
        or_, (F.col(dimension).isin(*values) for dimension, values in segments.items())
    )
    segment_filter = reduce(
        or_,
        (
            (F.col("dimension") == dimension) & F.col("segment").isin(*values)
            for dimension, values in segments.items()
        ),
    )
    monthly = aggregate_monthly_by_segment(
        lines.filter(line_filter), tuple(segments)
    ).filter(segment_filter)
    forecasts = materialize(
        forecasting.forecast(
            pack_series(monthly, SEGMENT_KEYS), OUTLOOK_MODEL, SEGMENT_KEYS, HORIZON
        )
    )
    tiebreaker = F.array_position(F.lit(segment_names), F.col("segment"))
    growth = forecasting.forecast_growth(forecasts, SEGMENT_KEYS, "step", "forecast")
    growth = growth.withColumn(
        "is_strongest", is_first_in_group((), [F.desc("growth"), tiebreaker])
    )
    outlook = forecasts.join(growth, list(SEGMENT_KEYS)).select(
        "segment", "step", month_end(), "forecast", "growth", "is_strongest"
    )
    pivot_input = forecasts.select("segment", month_end(), "forecast")
    return outlook, pivot_wide(
        pivot_input,
        ["month_end"],
        "segment",
        "forecast",
        dict(zip(segment_names, segment_names)),
    )


def segment_outlook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast next quarter for the main categories and regions, and flag the fastest-growing one.

    Writes `segment_forecast_table`, with a row per month and a column per segment.
    """
    outlook, pivoted = build_outlook_tables(
        read_order_lines(spark, data_dir, "sales_amount", *DIMENSIONS)
    )
    open_store(spark, output, "segment-outlook").publish(segment_forecast_table=pivoted)
    return outlook


def _with_month_end(series: DataFrame) -> DataFrame:
    return series.withColumn("period", month_end()).withColumnRenamed(
        "period", "month_end"
    )


def forecast_arima_with_intervals(
    packed_series: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ARIMA backtest and forecast values with 95% intervals, labelled by month end."""
    return _with_month_end(
        forecasting.arima_forecast(packed_series, keys, horizon=HORIZON)
    )


def estimate_arima_parameters(
    packed_series: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return seasonal ARIMA coefficients and fit statistics for each series."""
    return forecasting.arima_summary(packed_series, keys).withColumnRenamed(
        "n_periods", "n_months"
    )


def store_seasonal_arima_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a seasonal ARIMA backtest and three-month forecast with 95% intervals for each store."""
    histories = read_monthly_histories(
        spark, data_dir, STORE_KEY, MIN_ARIMA_BACKTEST_MONTHS, output
    )
    return forecast_arima_with_intervals(histories, STORE_KEY)


def store_seasonal_arima_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return seasonal ARIMA coefficients and fit statistics for stores with 3+ years of history."""
    histories = read_monthly_histories(
        spark, data_dir, STORE_KEY, SeasonalArima().min_periods, output
    )
    return estimate_arima_parameters(histories, STORE_KEY)


def forecast_trend_and_seasonality(
    packed_series: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return fitted and forecast values with their components and 80% intervals, by month end."""
    return _with_month_end(
        forecasting.trend_season_forecast(packed_series, keys, horizon=HORIZON)
    )


def store_trend_season_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a piecewise trend and yearly seasonality for each store.

    The result includes 80% intervals and a three-month forecast.
    """
    histories = read_monthly_histories(
        spark, data_dir, STORE_KEY, TrendSeasonalityModel().min_periods, output
    )
    return forecast_trend_and_seasonality(histories, STORE_KEY)


def store_boosted_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a one-step-ahead boosted trees backtest on each store's last three months."""
    histories = read_monthly_histories(
        spark, data_dir, STORE_KEY, MIN_BOOSTING_MONTHS, output
    )
    backtest = forecasting.one_step_backtest(
        histories, BoostedTrees(), STORE_KEY, HORIZON
    )
    return backtest.withColumnRenamed("period", "month_start")


def product_boosted_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast three months of demand with a separate boosted trees model per product."""
    histories = read_monthly_histories(
        spark, data_dir, PRODUCT_KEY, MIN_BOOSTING_MONTHS, output
    )
    forecasts = forecasting.forecast(histories, BoostedTrees(), PRODUCT_KEY, HORIZON)
    return forecasts.select(*PRODUCT_KEY, "step", month_start(), n_months(), "forecast")
