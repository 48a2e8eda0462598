"""Reshaping DataFrames between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import nan_to_null, named

MAX_COLUMNS = 2048
"""Default limit on pivoted columns. Exceeding it raises an error instead of truncating silently."""


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    keep: Sequence[str] = (),
    names: tuple[str, str] = ("column_name", "value"),
) -> DataFrame:
    """Unpivot `columns` into name/value rows, casting to `value_type` and retaining `keep`."""
    values = [nan_to_null(df, name).cast(value_type).alias(name) for name in columns]
    return df.unpivot([named(name) for name in keep], values, *names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, prepending a `tag_col` column with each DataFrame's key in `dfs`."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def collect_pivot_values(df: DataFrame, max_columns: int = MAX_COLUMNS) -> list[tuple]:
    """Collect the sorted distinct rows of `df` as pivot values, excluding rows with nulls."""
    not_null_filters = [named(name).isNotNull() for name in df.columns]
    rows = (
        reduce(DataFrame.where, not_null_filters, df)
        .distinct()
        .limit(max_columns + 1)
        .collect()
    )
    if len(rows) > max_columns:
        raise ValueError(
            f"Over {max_columns} distinct values, such as {rows[0]}, to make columns"
        )
    return sorted(map(tuple, rows))


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    names: Mapping[Any, str],
) -> DataFrame:
    """Pivot to one row per key, with `names` mapping pivot values to output column names.

    `df` must have at most one row per key and pivot value. Missing combinations are null.
    """
    filtered_df = df.filter(F.col(pivot_col).isin(list(names)))
    if not names:
        return filtered_df.select(*keys)
    return filtered_df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col(pivot_col) == v, F.col(value_col))).alias(name)
            for v, name in names.items()
        )
    )


def complete_grid(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[Any],
) -> DataFrame:
    """Return a long-format row for every combination of observed row key and pivot value."""
    pivot_array = F.array(*map(F.lit, pivot_values)).cast(
        f"array<{dict(df.dtypes)[pivot_col]}>"
    )
    grid_df = (
        df.select(row_col)
        .distinct()
        .select(row_col, F.explode(pivot_array).alias(pivot_col))
    )
    return grid_df.join(
        df.select(row_col, pivot_col, value_col), [row_col, pivot_col], "left"
    )
