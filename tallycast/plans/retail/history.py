"""Sales time series, training tables and diagnostics by store, product and segment.

Each series spans its own first to last period, and periods without sales are zero-filled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import MONTH, SEASON_CODES, WEEK
from tallycast.operators import series
from tallycast.operators.stationarity import run_stationarity_tests
from tallycast.plans.retail.lines import (
    DIMENSIONS,
    PRODUCT_KEY,
    STORE_KEY,
    month_end,
    month_start,
    read_monthly_histories,
    read_order_lines,
    read_sales_series,
    total_sales,
    week_end,
)

MIN_DIAGNOSTIC_MONTHS = 24
LAG_COLUMNS = (
    "lag_1",
    "lag_2",
    "lag_3",
    "rolling_mean",
    "month_number",
    "quarter_number",
)


def store_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and line counts per store and week (Monday to Sunday)."""
    weekly = read_sales_series(spark, data_dir, WEEK, STORE_KEY)
    return weekly.select(
        *STORE_KEY, week_end(), total_sales(), F.col("n_rows").alias("n_lines")
    )


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and month-over-month change for each product."""
    sales_change = series.difference(PRODUCT_KEY).cast("double").alias("sales_change")
    monthly = read_sales_series(spark, data_dir, MONTH, PRODUCT_KEY)
    return monthly.select(*PRODUCT_KEY, month_end(), total_sales(), sales_change)


def product_recent_sales(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Return each product's recent monthly sales and prior-year values, for forecast comparison."""
    monthly = series.cast_value_to_double(
        read_sales_series(spark, data_dir, MONTH, PRODUCT_KEY)
    )
    with_prior_year = monthly.withColumn("year_before", series.lag(PRODUCT_KEY, 12))
    recent = series.tail(with_prior_year, months, PRODUCT_KEY)
    return recent.select(*PRODUCT_KEY, month_start(), total_sales(), "year_before")


def aggregate_monthly_by_segment(
    lines: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS
) -> DataFrame:
    """Aggregate monthly sales by segment. Each line counts once per non-null dimension."""
    return series.segment_series(lines, dimensions, "order_date", "sales_amount")


def segment_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for each category and each region in one table, using a single scan."""
    monthly = aggregate_monthly_by_segment(
        read_order_lines(spark, data_dir, "sales_amount", *DIMENSIONS)
    )
    return monthly.select(*series.SEGMENT_KEYS, month_start(), total_sales())


def store_forecast_calendar(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Label each store's months 'train', 'test' or 'future', holding out at most 25% of history."""
    is_test = series.is_held_out(STORE_KEY, horizon, max_share=0.25)
    monthly = read_sales_series(spark, data_dir, MONTH, STORE_KEY)
    monthly = monthly.withColumn("phase", F.when(is_test, "test").otherwise("train"))
    calendar = series.add_future_periods(monthly, horizon, MONTH, STORE_KEY).fillna(
        {"phase": "future"}
    )
    step = (
        F.row_number()
        .over(Window.partitionBy(*STORE_KEY, "phase").orderBy("period"))
        .alias("step")
    )
    return calendar.select(
        *STORE_KEY, month_start(), month_end(), "phase", step, total_sales()
    )


def product_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-product training features with no leakage from the current or future months."""
    features = series.build_lag_features(
        read_sales_series(spark, data_dir, MONTH, PRODUCT_KEY), PRODUCT_KEY
    )
    return features.select(*PRODUCT_KEY, month_start(), total_sales(), *LAG_COLUMNS)


def store_seasonal_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag features, season code and holdout flag per store and month.

    Do not train forecasts on this table: the rolling mean includes the current month, which
    leaks the target.
    """
    monthly = read_sales_series(spark, data_dir, MONTH, STORE_KEY)
    monthly = monthly.withColumn("is_test", series.is_held_out(STORE_KEY))
    features = series.build_lag_features(
        monthly, STORE_KEY, include_current=True, season_labels=SEASON_CODES
    )
    season_code = F.col("season").alias("season_code")
    return features.select(
        *STORE_KEY, month_end(), total_sales(), *LAG_COLUMNS, season_code, "is_test"
    )


def decompose_sales(monthly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Decompose monthly sales into trend, yearly seasonality and residual, by month end."""
    components = series.decompose(monthly, keys)
    return components.select(
        *keys, month_end(), total_sales(), "trend", "seasonal", "residual"
    )


def store_seasonal_decomposition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return trend, yearly seasonality and residual for stores with 2+ years of history."""
    histories = read_monthly_histories(
        spark, data_dir, STORE_KEY, MIN_DIAGNOSTIC_MONTHS, output
    )
    return decompose_sales(series.unpack_series(histories, MONTH, STORE_KEY), STORE_KEY)


def store_stationarity_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run unit root tests on each store's monthly sales and their first differences."""
    histories = read_monthly_histories(
        spark, data_dir, STORE_KEY, MIN_DIAGNOSTIC_MONTHS, output
    )
    return run_stationarity_tests(histories, STORE_KEY)
