"""Exact and approximate summary statistics for numeric distributions.

Spark's exact `percentile` holds all of a group's distinct values in one task. This module computes
value counts first and then accumulates them across tasks, so groups can be of any size.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import nan_to_null
from tallycast.operators.grouping import aggregate_in_bounded_partitions, is_large_input
from tallycast.operators.ordering import with_running_totals
from tallycast.operators.reshaping import melt, union_by_name
from tallycast.runtime import create_local_df, get_num_partitions

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum number of distinct values, summed over all columns, that a scan task aggregates locally.
VALUES_PER_SCAN = 500_000


def _find_high_cardinality_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> dict[str, int]:
    """The columns that do not fit into `VALUES_PER_SCAN`, with their estimated distinct values."""
    if not is_large_input(df):
        return {}
    hashes = (F.xxhash64(*keys, nan_to_null(df, name)) for name in columns)
    estimates = sorted(
        zip(df.agg(*map(F.approx_count_distinct, hashes)).first(), columns)
    )
    running_totals = accumulate(size for size, _ in estimates)
    return {
        name: size
        for (size, name), total in zip(estimates, running_totals)
        if total > VALUES_PER_SCAN
    }


def compute_value_counts(
    df: DataFrame, columns: Sequence[str], value_type: str, keys: Sequence[str] = ()
) -> tuple[DataFrame, int | None]:
    """Compute exact counts (`copies`) per group, `column_name` and `value`; missing values get 0.

    Low-cardinality columns share a scan. Each high-cardinality column is counted in bounded
    partitions. Also returns the number of partitions the counts need, or None if there are no
    high-cardinality columns.
    """
    group_cols = [*keys, "column_name", "value"]

    def count_values(long_df: DataFrame) -> DataFrame:
        return long_df.groupBy(*group_cols).agg(F.count("value").alias("copies"))

    high_cardinality = _find_high_cardinality_columns(df, columns, keys)
    count_dfs = [
        aggregate_in_bounded_partitions(
            melt(df, [name], value_type, keys), group_cols, count_values
        )
        for name in high_cardinality
    ]
    if low_cardinality := [name for name in columns if name not in high_cardinality]:
        long_df = melt(df, low_cardinality, value_type, keys)
        if not keys:
            long_df = long_df.unionByName(
                placeholder_rows(df, low_cardinality, value_type)
            )
        count_dfs.append(count_values(long_df))
    return union_by_name(count_dfs), (
        get_num_partitions(df.sparkSession, sum(high_cardinality.values()))
        if high_cardinality
        else None
    )


def _cumulative_value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the count (`copies`) and cumulative count (`rank`) per group, column and value."""
    counts, n_partitions = compute_value_counts(df, columns, "double", keys)
    value, count = F.col("value"), F.col("copies")
    group_cols = [*keys, "column_name"]
    return with_running_totals(
        counts, group_cols, [value], n_partitions, rank=count, mass=count * value
    )


def _quantile(probability: float) -> Column:
    """Aggregate cumulative counts into the interpolated value at position probability * (n - 1)."""
    position = (F.col("rank_total") - 1) * probability
    lower = F.min(F.when(F.col("rank") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("rank") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per group.

    Missing values are ignored. A group with only missing values is returned with a count of 0.
    """
    return describe_columns(df, [column], keys).drop("column_name")


def describe_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `describe` for several columns at once, with one row per group and `column_name`."""
    value, count = F.col("value"), F.col("rank_total")
    mean = F.try_divide("mass_total", count)
    sum_of_squares = F.sum(F.col("copies") * (value - mean) ** 2)
    sum_of_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(sum_of_squares)
    return (
        _cumulative_value_counts(df, columns, keys)
        .groupBy(*keys, "column_name")
        .agg(
            F.zeroifnull(F.max(count)).alias("n_values"),
            F.max(mean).alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.max(count) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def placeholder_rows(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Return one null-valued row per column, so a profile of an empty table still lists them."""
    schema = f"column_name string, value {value_type}"
    return create_local_df(
        df.sparkSession, [(name, None) for name in columns], schema
    ).coalesce(1)


def approximate_quartiles(
    df: DataFrame, column: str, keys: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Compute exact count, min and max, and quartiles within n / `accuracy` ranks, in one pass."""
    value = nan_to_null(df, column).cast("double")
    quartiles = F.percentile_approx(value, list(QUARTILES.values()), accuracy)
    return df.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        F.min(value).alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(value).alias("max_value"),
    )


def box_plot_stats(
    df: DataFrame, column: str, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and the number of outliers.

    The fences lie `iqr_multiplier` interquartile ranges outside the box. Whiskers end at the most
    extreme values within the fences, but never inside the box. Rows with a null key are excluded.
    """
    counts = _cumulative_value_counts(
        df.filter(nan_to_null(df, column).isNotNull()), [column], keys
    )
    quartiles = counts.groupBy(*keys).agg(
        F.max("rank_total").alias("n_values"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    return (
        counts.join(quartiles, list(keys))
        .groupBy(*quartiles.columns)
        .agg(
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("n_outliers"),
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count rows in equal-width bins from the minimum to the maximum, including empty bins.

    A value on an inner edge goes to the higher bin, and the last bin includes its upper edge.
    A constant column's range is widened by 0.5 on each side. `df` is read twice.
    """
    value = nan_to_null(df, column).cast("double")
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        schema = "bin int, lower_edge double, upper_edge double, n_rows bigint"
        return create_local_df(df.sparkSession, [], schema)
    if low == high:
        low = low - 0.5
        high = high + 0.5
    # Multiply before dividing so rounding error cannot move an integer value off a bin edge.
    bin_number = F.least(F.floor((value - low) * bins / (high - low)) + 1, F.lit(bins))
    binned_df = df.filter(value.isNotNull()).select(
        bin_number.alias("bin"), F.lit(1).alias("n_rows")
    )
    all_bins = df.sparkSession.range(1, bins + 1, 1, 1).select("id", F.lit(0))
    counts = (
        binned_df.union(all_bins).groupBy("bin").agg(F.sum("n_rows").alias("n_rows"))
    )
    return counts.select(
        F.col("bin").cast("int"),
        (low + (F.col("bin") - 1) * (high - low) / bins).alias("lower_edge"),
        (low + F.col("bin") * (high - low) / bins).alias("upper_edge"),
        "n_rows",
    )
