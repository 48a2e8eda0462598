"""Exact deduplication that handles heavy hitters before the shuffle to avoid skew.

Misra-Gries summaries find candidate frequent digests. An exact count verifies them and picks each
one's canonical row. These few rows are broadcast, so their duplicates are resolved map-side. Every
other group is small enough for a regular shuffle. All steps use built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space;
null and empty texts are equal. Exactly one row is kept per group: the one with the smallest id.
Null ids sort last, and additional rows with the same id count as duplicates.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.frames import (
    id_sort_key,
    checkpoint_and_release_shuffle,
    normalize_whitespace,
    text_or_empty,
    with_row_struct,
)
from tallycast.operators.ordering import top_n_per_group
from tallycast.runtime import get_parallelism

SUMMARIES_PER_MERGE = 256


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the whitespace-normalized text as lowercase hex."""
    return F.sha2(normalize_whitespace(text), 256)


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Find at most `counters` values, including all that occur in over 1 / (counters + 1) of rows.

    Per-partition summaries are combined by tree aggregation. Each merge sums the counters,
    subtracts the (counters + 1)-th largest and keeps those that remain positive (Agarwal et al.,
    "Mergeable Summaries", 2012). Returns `item` and `weight`, a lower bound on the item's count.
    """
    num_summaries = get_parallelism(df.sparkSession)
    summaries = df.select(
        F.spark_partition_id().alias("summary"),
        named(column).alias("item"),
        F.lit(1).alias("weight"),
    )
    weight_window = Window.partitionBy("summary").orderBy(F.desc("weight"))
    full_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.zeroifnull(F.nth_value("weight", counters + 1).over(full_window))
    while True:
        summaries = (
            summaries.groupBy(
                (F.col("summary") % num_summaries).alias("summary"), "item"
            )
            .agg(F.sum("weight").alias("weight"))
            .withColumn("weight", F.col("weight") - decrement)
            .filter("weight > 0")
        )
        if num_summaries == 1:
            return summaries.select("item", "weight")
        num_summaries = math.ceil(num_summaries / SUMMARIES_PER_MERGE)


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute each row's digest and sort key. Checkpointing keeps the tie-breaker ids stable."""
    rank = id_sort_key(named(id_col), F.monotonically_increasing_id())
    return checkpoint_and_release_shuffle(
        docs.select(
            text_digest(text_or_empty(text_col)).alias("digest"), rank.alias("rank")
        )
    )


def _find_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return `digest`, `winner` and `group_size` for at most `counters` verified heavy hitters."""
    counters = counters or 4 * get_parallelism(digests.sparkSession)
    candidates = misra_gries(digests, "digest", counters).select(
        F.col("item").alias("digest")
    )
    groups = (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), F.count("*").alias("group_size"))
    )
    return checkpoint_and_release_shuffle(
        groups.filter(F.col("group_size") > digests.count() / (counters + 1))
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    No shuffled group contains more than 1 / (counters + 1) of the rows. By default that is a
    quarter of a shuffle partition.
    """
    digests = _compute_digests(docs, id_col, text_col)
    heavy_hitters = F.broadcast(_find_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    skewed_rows = digests.join(heavy_hitters, "digest")
    non_skewed_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"winner": F.min("rank").over(window), "group_size": F.count("*").over(window)}
    )
    return skewed_rows.unionByName(non_skewed_rows).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.tie") == F.col("winner.tie")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the canonical rows unchanged. Heavy-hitter duplicates are dropped before shuffling."""
    heavy_hitters = F.broadcast(
        _find_heavy_hitters(_compute_digests(docs, id_col, text_col), counters)
    )
    rows = with_row_struct(
        docs, doc_id=named(id_col), digest=text_digest(text_or_empty(text_col))
    )
    candidates = rows.join(heavy_hitters, "digest", "left").filter(
        F.col("winner").isNull() | F.col("doc_id").eqNullSafe(F.col("winner.doc_id"))
    )
    return top_n_per_group(
        candidates, [F.asc_nulls_last("doc_id")], 1, ["digest"]
    ).select("row.*")
