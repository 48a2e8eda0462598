"""Operators for regularly spaced time series, grouped by key.

A series table has one row per key and `period`, with a `value`. Input rows are aggregated to this
grain before any window function runs, so the partition size per key is bounded by the number of
periods rather than the input row count. Row-based window frames require a series without gaps;
`resample` fills them by default.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallycast.functions.columns import get_columns_by_category, nan_to_null
from tallycast.functions.dates import MONTH, WEEK, TimeGrain, season
from tallycast.operators.aggregates import drop_null_keys
from tallycast.operators.reshaping import melt

SEGMENT_KEYS = ("dimension", "segment")


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by period."""
    return Window.partitionBy(*keys).orderBy("period")


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window, ordered so that it shares a sort with `time_ordered_window`."""
    return time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def series_length(keys: Sequence[str]) -> Column:
    """Return the number of periods in the current row's series."""
    return F.count("*").over(full_series_window(keys)).cast("int")


def remaining_periods(keys: Sequence[str]) -> Column:
    """Return the number of periods after the current row (0 for the last period)."""
    return series_length(keys) - F.row_number().over(time_ordered_window(keys))


def _to_daily_rows(
    df: DataFrame, date_col: str, value_col: str, keys: Sequence[str]
) -> DataFrame:
    amount = nan_to_null(df, value_col)
    return drop_null_keys(df, [*keys, date_col]).select(
        *keys,
        F.col(date_col).cast("date").alias("period"),
        F.coalesce(amount, F.lit(0)).alias("value"),
        F.lit(1).alias("n_rows"),
        amount.isNotNull().cast("int").alias("n_values"),
    )


def _sum_by_period(series: DataFrame, keys: Sequence[str], period: Column) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("value", "n_rows", "n_values"))
    return series.groupBy(*keys, period.alias("period")).agg(*sum_exprs)


def resample(
    df: DataFrame,
    date_col: str,
    value_col: str,
    grain: TimeGrain,
    keys: Sequence[str] = (),
    fill: bool = True,
) -> DataFrame:
    """Sum `value_col` per key and period.

    Also counts rows (`n_rows`) and non-missing values (`n_values`). Decimals are summed exactly.
    Missing values contribute 0, and rows with a null date or key are dropped. If `fill` is true,
    gaps between the first and last period of each series are filled.
    """
    return roll_up(_to_daily_rows(df, date_col, value_col, keys), grain, keys, fill)


def sum_by_week_and_month(
    df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum by week, splitting weeks at month boundaries.

    This is the coarsest grain that `roll_up` can aggregate to both weeks and months.
    """
    period_end = F.least(WEEK.label(F.col("period")), F.last_day("period"))
    return _sum_by_period(
        _to_daily_rows(df, date_col, value_col, keys), keys, period_end
    )


def roll_up(
    series: DataFrame, grain: TimeGrain, keys: Sequence[str] = (), fill: bool = True
) -> DataFrame:
    """Aggregate a series to a coarser grain or fewer keys, with the same schema as `resample`."""
    aggregated_df = _sum_by_period(series, keys, grain.label(F.col("period")))
    return fill_gaps(aggregated_df, grain, keys) if fill else aggregated_df


def segment_series(
    df: DataFrame,
    dimensions: Sequence[str],
    date_col: str,
    value_col: str,
    grain: TimeGrain = MONTH,
) -> DataFrame:
    """Build a gap-filled series per column (`dimension`) and value (`segment`) in a single scan."""
    segments_df = melt(
        df, dimensions, "string", keep=[date_col, value_col], names=SEGMENT_KEYS
    )
    return resample(segments_df, date_col, value_col, grain, SEGMENT_KEYS)


def _insert_periods(
    series: DataFrame,
    grain: TimeGrain,
    keys: Sequence[str],
    n_periods: Column,
    zeroed: Sequence[str],
) -> DataFrame:
    """Insert `n_periods` periods after each row, with 0 in `zeroed` and null in other value columns."""
    offset = F.col("_offset")
    fill_exprs = {
        name: F.when(offset == 0, F.col(name)).otherwise(0 if name in zeroed else None)
        for name in series.columns
        if name not in (*keys, "period")
    }
    return (
        series.withColumn("_extra", n_periods)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_extra")))
        .withColumns({"period": grain.shift(F.col("period"), offset), **fill_exprs})
        .drop("_extra", "_offset")
    )


def fill_gaps(
    series: DataFrame, grain: TimeGrain, keys: Sequence[str] = ()
) -> DataFrame:
    """Insert missing periods within each series, with 0 in numeric columns and null in the rest."""
    next_period = F.lead("period").over(time_ordered_window(keys))
    gap_size = F.coalesce(grain.distance(F.col("period"), next_period) - 1, F.lit(0))
    return _insert_periods(
        series, grain, keys, gap_size, get_columns_by_category(series, "numeric")
    )


def add_future_periods(
    series: DataFrame, horizon: int, grain: TimeGrain = MONTH, keys: Sequence[str] = ()
) -> DataFrame:
    """Append `horizon` periods to the end of each series, with null in all value columns."""
    is_last = F.lead("period").over(time_ordered_window(keys)).isNull()
    return _insert_periods(
        series, grain, keys, F.when(is_last, horizon).otherwise(0), zeroed=()
    )


def lag(keys: Sequence[str], periods: int = 1) -> Column:
    """Return the value lagged by `periods`, or null at the start of the series."""
    return F.lag("value", periods).over(time_ordered_window(keys))


def difference(keys: Sequence[str], periods: int = 1) -> Column:
    """Return the current value minus the value lagged by `periods`."""
    return F.col("value") - lag(keys, periods)


def _over_full_window(
    agg_expr: Column, keys: Sequence[str], window_size: int, shift: int
) -> Column:
    window = time_ordered_window(keys).rowsBetween(1 - window_size - shift, -shift)
    return F.when(
        F.row_number().over(time_ordered_window(keys)) >= window_size + shift,
        agg_expr.over(window),
    )


def rolling_mean(keys: Sequence[str], window_size: int, shift: int = 0) -> Column:
    """Return the mean of `window_size` values ending `shift` periods before the current row.

    The result is null until the window is full.
    """
    return _over_full_window(
        F.avg(F.col("value").cast("double")), keys, window_size, shift
    )


def rolling_std(keys: Sequence[str], window_size: int, shift: int = 0) -> Column:
    """Return the sample standard deviation over the same window as `rolling_mean`."""
    return _over_full_window(
        F.stddev_samp(F.col("value").cast("double")), keys, window_size, shift
    )


def is_held_out(
    keys: Sequence[str], periods: int = 3, max_share: float = 1.0
) -> Column:
    """Flag the last `periods` rows of each series as holdout, capped at `max_share` of its length."""
    return remaining_periods(keys) < F.least(
        F.lit(periods), F.floor(series_length(keys) * max_share)
    )


def tail(series: DataFrame, periods: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the last `periods` rows of each series."""
    return (
        series.withColumn("_kept", is_held_out(keys, periods))
        .filter("_kept")
        .drop("_kept")
    )


def cast_value_to_double(series: DataFrame) -> DataFrame:
    """Cast `value` to double. Apply after aggregation so that sums stay exact."""
    return series.withColumn("value", F.col("value").cast("double"))


def build_lag_features(
    series: DataFrame,
    keys: Sequence[str] = (),
    lags: int = 3,
    include_current: bool = False,
    season_labels: Sequence[str | int] | None = None,
) -> DataFrame:
    """Build lag, `rolling_mean` and calendar features, dropping rows with incomplete lags.

    `include_current` shifts the rolling window to end at the current period. This leaks the target
    into the mean, so it is suitable for descriptive analysis but not for forecasting.
    """
    month = F.month("period")
    features = {f"lag_{periods}": lag(keys, periods) for periods in range(1, lags + 1)}
    window_values = [F.col("value"), *features.values()]
    window_values = window_values[:-1] if include_current else window_values[1:]
    features |= {
        "rolling_mean": reduce(add, window_values) / lags,
        "month_number": month,
        "quarter_number": F.quarter("period"),
    }
    if season_labels:
        features["season"] = season(month, season_labels)
    return (
        cast_value_to_double(series)
        .withColumns(features)
        .filter(F.col(f"lag_{lags}").isNotNull())
    )


def decompose(
    series: DataFrame, keys: Sequence[str] = (), season_length: int = 12
) -> DataFrame:
    """Decompose each series into additive `trend`, `seasonal` and `residual` components.

    The trend is a centred moving average over one seasonal cycle, null for half a cycle at each
    end. The seasonal component is the mean detrended value at each position in the cycle, centred
    on zero. Series shorter than two cycles are dropped. All steps share the same partitioning.
    """
    half_window = season_length // 2
    value = F.col("value")
    endpoint_sum = lag(keys, half_window) + lag(keys, -half_window)
    # An even season length has no midpoint, so use one extra period and half-weight the endpoints.
    endpoint_correction = endpoint_sum * (0.5 if season_length % 2 == 0 else 0.0)
    trend = (
        F.sum(value).over(
            time_ordered_window(keys).rowsBetween(-half_window, half_window)
        )
        - endpoint_correction
    ) / season_length
    position = F.col("_position")
    seasonal_window = Window.partitionBy(*keys, position % season_length)
    mean_effect = F.avg(F.when(position <= season_length, F.col("_effect"))).over(
        Window.partitionBy(*keys)
    )
    return (
        cast_value_to_double(series)
        .select(
            *keys,
            "period",
            "value",
            trend.alias("trend"),
            F.row_number().over(time_ordered_window(keys)).alias("_position"),
            series_length(keys).alias("_length"),
        )
        .filter(F.col("_length") >= 2 * season_length)
        .withColumn("_effect", F.avg(value - F.col("trend")).over(seasonal_window))
        .withColumn("seasonal", F.col("_effect") - mean_effect)
        .withColumn("residual", value - F.col("trend") - F.col("seasonal"))
        .drop("_position", "_length", "_effect")
    )


def pack_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect each gap-free series into one row with `start`, `n_periods` and a `history` array.

    This is the input format for per-series models. Array size is bounded by the number of periods.
    """
    sorted_points = F.sort_array(F.collect_list(F.struct("period", "value")))
    packed_df = (
        cast_value_to_double(series)
        .groupBy(*keys)
        .agg(
            F.min("period").alias("start"),
            F.count("*").cast("int").alias("n_periods"),
            sorted_points["value"].alias("history"),
        )
    )
    return packed_df.filter(F.col("n_periods") > 0)


def unpack_series(
    packed_df: DataFrame, grain: TimeGrain, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode packed series into one row per key and period. Inverse of `pack_series`."""
    exploded_df = packed_df.select(
        *keys, "start", F.posexplode("history").alias("_index", "value")
    )
    period = grain.shift(F.col("start"), F.col("_index"))
    return exploded_df.select(*keys, period.alias("period"), "value")
