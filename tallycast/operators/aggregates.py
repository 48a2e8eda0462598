"""Grouped counts, rates and totals.

Every aggregate here partially aggregates large groups within each task before the shuffle, so a
skewed group costs no more than any other. As in a spreadsheet pivot table, rows with a null
grouping key belong to no group.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.columns import nan_to_null, named, record
from tallycast.functions.numbers import percent, safe_divide, total
from tallycast.operators.grouping import aggregate_high_cardinality
from tallycast.operators.ordering import with_row_number
from tallycast.operators.reshaping import collect_pivot_values, complete_grid, melt
from tallycast.runtime import broadcast_if_small, materialize


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. The filter is pushed down to the file scan."""
    for key in keys:
        df = df.filter(named(key).isNotNull())
    return df


def filter_in(
    df: DataFrame, allowed_values: Mapping[str, Collection[Any] | None]
) -> DataFrame:
    """Filter rows by each column's allowed values. None allows all; an empty list allows nothing."""
    for name, values in allowed_values.items():
        if values is not None:
            df = df.filter(named(name).isin(list(values)))
    return df


def sum_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "total"
) -> DataFrame:
    """Sum `value_col` per group, preserving its type and treating missing values as 0."""
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(total(nan_to_null(df, value_col)).alias(output_col))
    )


def mean_by(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the count and mean of `value_col` per group, plus an `is_overall` row for all rows."""
    value = nan_to_null(df, value_col)
    groups = df.groupBy(key).agg(
        F.count(value).alias("n_values"), F.sum(value).alias("sum")
    )
    groups = materialize(groups)
    overall = groups.agg(total("n_values").alias("n_values"), F.sum("sum").alias("sum"))
    return (
        drop_null_keys(groups, [key])
        .unionByName(overall, allowMissingColumns=True)
        .select(
            key,
            F.col(key).isNull().alias("is_overall"),
            "n_values",
            safe_divide(F.col("sum"), F.col("n_values")).alias("mean_value"),
        )
    )


def count_distinct_by(df: DataFrame, keys: Sequence[str], item_col: str) -> DataFrame:
    """Return the exact distinct item count, `n_distinct`, for each group with a non-null item."""
    group_cols = [*keys, item_col]
    distinct_items = aggregate_high_cardinality(
        drop_null_keys(df, group_cols), group_cols, F.count("*")
    )
    return distinct_items.groupBy(*keys).agg(F.count("*").alias("n_distinct"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column's distinct values as text, with their `rank` in code point order."""
    values = drop_null_keys(melt(df, columns, "string"), ["value"]).distinct()
    return with_row_number(values, [F.col("value")], ["column_name"])


def value_counts(
    df: DataFrame, columns: Sequence[str], digits: int | None = 2
) -> DataFrame:
    """Return each value's count and its percentage of non-null rows and of all rows."""
    counts = melt(df, columns, "string").groupBy("column_name", "value").count()
    totals = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("n_known"),
        F.sum("count").alias("n_all"),
    )
    # Safe to broadcast: `totals` has one row per listed column, regardless of table size.
    return (
        drop_null_keys(counts, ["value"])
        .join(F.broadcast(totals), "column_name")
        .select(
            "column_name",
            "value",
            F.col("count").alias("n_rows"),
            percent(F.col("count"), F.col("n_known"), digits).alias("pct_of_known"),
            percent(F.col("count"), F.col("n_all"), digits).alias("pct_of_all"),
        )
    )


def crosstab(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Return `n_rows` for each column's (`value`, label) pairs, with 0 for unobserved pairs."""
    values = drop_null_keys(
        melt(df, columns, "string", keep=[label_col]), ["value", label_col]
    )
    group_cols = ["column_name", "value", label_col]
    counts = materialize(values.groupBy(*group_cols).agg(F.count("*").alias("n_rows")))
    labels = broadcast_if_small(counts.select("column_name", label_col).distinct())
    grid = counts.select("column_name", "value").distinct().join(labels, "column_name")
    return grid.join(counts, group_cols, "left").fillna(0, ["n_rows"])


def rates_by(df: DataFrame, columns: Sequence[str], outcome: Column) -> DataFrame:
    """Rank each column's values by the percentage of rows with a true `outcome`, highest first.

    Rows with a null outcome are excluded.
    """
    outcomes = df.withColumn("_outcome", outcome)
    values = drop_null_keys(
        melt(outcomes, columns, "string", ["_outcome"]), ["value", "_outcome"]
    )
    n_positive = F.count_if(F.col("_outcome"))
    rates = values.groupBy("column_name", "value").agg(
        n_positive.alias("n_positive"),
        (F.count("*") - n_positive).alias("n_negative"),
        percent(n_positive, F.count("*")).alias("rate_pct"),
    )
    return with_row_number(
        rates, [F.desc("rate_pct"), F.col("value")], ["column_name"], "rate_rank"
    )


def rank_growth_consistency(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return yearly totals per group, ranking groups by ascending sample standard deviation."""
    yearly = sum_by(df.withColumn("year", F.year(date_col)), [*keys, "year"], value_col)
    window = Window.partitionBy(*keys).orderBy("year")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    yearly = materialize(
        yearly.withColumn("yearly_std", F.stddev_samp("total").over(window))
    )
    order_by = [F.asc_nulls_last("yearly_std"), *map(F.col, keys)]
    ranks = with_row_number(
        yearly.select(*keys, "yearly_std").distinct(), order_by, name="consistency_rank"
    )
    return yearly.join(ranks.drop("yearly_std"), list(keys))


def build_seasonality_grid(
    df: DataFrame, date_col: str, value_col: str
) -> tuple[DataFrame, list[int]]:
    """Return the `total` for every observed `month` in every observed `year`, and the list of years.

    Combinations with no rows have a null total.
    """
    dated_df = df.withColumns({"month": F.month(date_col), "year": F.year(date_col)})
    monthly_totals = materialize(sum_by(dated_df, ["month", "year"], value_col))
    years = [
        year
        for (year,) in collect_pivot_values(
            monthly_totals.select("year"), max_columns=9999
        )
    ]
    return complete_grid(monthly_totals, "month", "year", "total", years), years


def enclosing_periods(month: Column) -> Column:
    """Return the (`grain`, `period`) structs a month rolls up to: itself, its year and all time."""
    return F.array(
        record(grain="month", period=F.date_format(month, "yyyy-MM")),
        record(grain="year", period=F.date_format(month, "yyyy")),
        record(grain="all", period="all"),
    )


def count_distinct_by_period(df: DataFrame, date_col: str, item_col: str) -> DataFrame:
    """Return the exact distinct item count, `n_distinct`, per month, per year and over all time.

    Items are shuffled once, each with its set of months, rather than once per grain. There are few
    distinct sets, so exploding them into periods is cheap.
    """
    item_months = drop_null_keys(df, [item_col]).select(
        item_col, F.trunc(date_col, "month").alias("_month")
    )
    months = F.sort_array(F.collect_set("_month")).alias("months")
    month_set_counts = (
        aggregate_high_cardinality(item_months, [item_col], months)
        .groupBy("months")
        .count()
    )
    periods = F.array_distinct(F.flatten(F.transform("months", enclosing_periods)))
    counts = month_set_counts.select("count", F.inline(periods)).groupBy(
        "grain", "period"
    )
    return counts.agg(F.sum("count").alias("n_distinct"))


def approx_count_distinct_by_period(
    df: DataFrame, date_col: str, item_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Estimate distinct items per month, per year and over all time, with exact date ranges.

    Estimates are typically within 1%. One HyperLogLog sketch is built per month and longer periods
    merge those sketches, so individual items are never shuffled.
    """
    monthly_sketches = (
        drop_null_keys(df, [*keys, item_col])
        .groupBy(*keys, F.trunc(date_col, "month").alias("month"))
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.hll_sketch_agg(F.xxhash64(item_col), 14).alias("sketch"),
        )
        .filter(F.col("first_date").isNotNull())
    )
    return (
        monthly_sketches.select("*", F.inline(enclosing_periods(F.col("month"))))
        .groupBy(*keys, "period")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
