"""Ranking, running total and top-N operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.runtime import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n_partitions: int | None = None,
    **sum_exprs: Column,
) -> DataFrame:
    """Add an inclusive running total and a per-group `<name>_total` for each named expression.

    Rows are range-partitioned so that a large group spans many tasks. Each partition is summed
    independently, then offset by the totals of the preceding partitions. `order_by` must be unique
    within each group, so aggregate ties first. If `n_partitions` is not set, the session's shuffle
    settings determine the partition count.
    """
    join_key = F.struct(*keys, F.col("_range"))
    partition_args = [n_partitions] if n_partitions else []
    partitioned_df = materialize(
        df.repartitionByRange(*partition_args, *keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy(*keys, "_range").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        join_key.alias("_stretch"),
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in sum_exprs
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_exprs),
    )
    running_window = Window.partitionBy("_stretch").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keyed_df = partitioned_df.withColumn("_stretch", join_key)
    if n_partitions:
        keyed_df = keyed_df.repartition(n_partitions, "_stretch")
    return (
        keyed_df.join(offsets_df, "_stretch")
        .withColumns(
            {
                name: F.col(name) + F.sum(expr).over(running_window)
                for name, expr in sum_exprs.items()
            }
        )
        .drop("_range", "_stretch")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group, ordered by `order_by`. Scales to groups of any size."""
    numbered_df = with_running_totals(df, keys, order_by, **{name: F.lit(1)})
    return numbered_df.withColumn(name, F.col(name).cast("int")).drop(f"{name}_total")


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column],
    n: int,
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Spark applies the limit within each partition before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def arg_max(label: Column, value: Column) -> Column:
    """Return an aggregate expression for the label with the largest non-null value.

    Ties resolve to the smallest label.
    """
    return F.min(F.when(value.isNotNull(), F.struct(-value, label.alias("label"))))[
        "label"
    ]


def is_first_in_group(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Flag the first row of each group. Intended for small groups of pre-aggregated rows."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
