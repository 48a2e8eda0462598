"""Aggregation by high-cardinality keys, such as order IDs or amounts.

A task scanning large files sees millions of distinct keys. Map-side partial aggregation would hold
them all in memory while barely reducing the shuffle, so rows are shuffled first and aggregated in
partitions of about `ROWS_PER_TASK` rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.functions.numbers import total
from tallycast.runtime import ROWS_PER_TASK, get_num_partitions
from tallycast.sources.files import input_size_exceeds

SMALL_INPUT_BYTES = 16 << 20
_ROWS_PER_SAMPLE = 1000


def is_large_input(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify an extra pass to size partitions."""
    return not df.isStreaming and input_size_exceeds(df, SMALL_INPUT_BYTES)


def _estimate_partitions_and_hot_keys(
    df: DataFrame, key_hash: Column
) -> tuple[int, list[int]]:
    """Estimate the partition count and the hashes of keys that fill at least half a partition.

    Both are based on a sample of the keys. They affect only partitioning, never the results.
    """
    sample_df = df.select(key_hash.alias("key")).sample(1 / _ROWS_PER_SAMPLE, seed=42)
    hot_key = F.when(
        F.col("count") * _ROWS_PER_SAMPLE >= ROWS_PER_TASK / 2, F.col("key")
    )
    counts_df = sample_df.groupBy("key").count()
    n_sampled, hot_key_hashes = counts_df.agg(
        total("count"), F.collect_list(hot_key)
    ).first()
    return (
        get_num_partitions(df.sparkSession, n_sampled * _ROWS_PER_SAMPLE),
        hot_key_hashes,
    )


def aggregate_in_bounded_partitions(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, which must group by `keys`, over partitions of bounded size.

    Hot keys are still partially aggregated before the shuffle to avoid skew.
    """
    key_cols = [named(key) for key in keys]
    key_hash = F.xxhash64(*key_cols)
    n_partitions, hot_key_hashes = _estimate_partitions_and_hot_keys(df, key_hash)
    if not hot_key_hashes:
        return aggregate(df.repartition(n_partitions, *key_cols))
    is_hot_key = key_hash.isin(hot_key_hashes)
    non_skewed_df = df.filter(~is_hot_key).repartition(n_partitions, *key_cols)
    return aggregate(non_skewed_df).union(aggregate(df.filter(is_hot_key)))


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` by `keys`, using `aggregate_in_bounded_partitions` if `df` is large."""

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*map(named, keys)).agg(*aggregates)

    return (
        aggregate_in_bounded_partitions(df, keys, aggregate)
        if is_large_input(df)
        else aggregate(df)
    )
