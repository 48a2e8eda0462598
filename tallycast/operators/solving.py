"""Helpers for running solvers, either per packed series or as a sum over all rows."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.runtime import materialize, get_parallelism
from tallycast.solvers.sums import partition_total, store_blocks, stored_blocks


def solver_udf(
    solve_batch: Callable, return_type: str, **solver_kwargs: object
) -> Callable[..., Column]:
    """Wrap a solver from `tallycast.solvers` in a pandas UDF over Arrow batches of series."""

    def solve(*columns):
        return solve_batch(*columns, **solver_kwargs)

    solve.__name__ = solve_batch.__module__.rpartition(".")[2]
    # The solvers are deterministic. The flag only stops Catalyst from duplicating the UDF in filters.
    return F.pandas_udf(solve, return_type).asNondeterministic()


def repartition_series(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition packed series evenly across the cluster.

    Series are small but expensive to fit, and Spark sizes partitions by bytes, so it would coalesce
    them into a few tasks. Each series is one row regardless of sales volume, which avoids skew.
    """
    if not keys:
        return packed_df
    # Partitioning directly by the keys would match the previous shuffle and be optimized away.
    return packed_df.repartition(
        get_parallelism(packed_df.sparkSession), F.xxhash64(*keys)
    )


def _select_with_positional_names(
    df: DataFrame, columns: Iterable[Column]
) -> DataFrame:
    return df.select(
        *(column.alias(f"c{index}") for index, column in enumerate(columns))
    )


def _sum_partition_matrices(df: DataFrame, aggregate_partition: Callable) -> np.ndarray:
    partial_sums_df = df.mapInArrow(
        aggregate_partition, "row long, column long, amount double"
    )
    matrix_entries = (
        partial_sums_df.groupBy("row", "column")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    return (
        matrix_entries.to_pandas()
        .pivot(index="row", columns="column", values="amount")
        .to_numpy()
    )


def sum_over_rows(
    df: DataFrame,
    columns: Iterable[Column],
    measure: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `measure` to blocks of rows and sum the resulting matrices in one pass over `df`.

    Requires double columns with no missing values and at least one row. Tasks emit only partial
    sums, which Spark adds element-wise, so shuffle size does not grow with the row count.
    """
    return _sum_partition_matrices(
        _select_with_positional_names(df, columns),
        partial(partition_total, measure=measure),
    )


def checkpoint_blocks(df: DataFrame, columns: Iterable[Column]) -> DataFrame:
    """Checkpoint rows as binary blocks to avoid per-value conversion in later passes.

    Requires double columns with no missing values.
    """
    schema = "n_columns long, is_last boolean, values binary"
    return materialize(
        _select_with_positional_names(df, columns).mapInArrow(store_blocks, schema)
    )


def sum_over_blocks(
    blocks_df: DataFrame, measure: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the same sum as `sum_over_rows` from the output of `checkpoint_blocks`."""
    return _sum_partition_matrices(
        blocks_df, partial(partition_total, measure=measure, read=stored_blocks)
    )
