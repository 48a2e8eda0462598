"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets that meet the threshold share a prefix shingle under every global ordering. Ordering by
ascending document frequency generates the candidate pairs, their prefixes under random orderings
must also overlap, and only pairs that pass all these filters are verified (Rong et al., "Efficient
and Scalable Processing of String Similarity Join", 2013). The steps are:

1. Prefilter documents that have too many unique shingles to match any other document.
2. Deduplicate identical sets, and compute each remaining set's prefix of rarest shingles.
3. Group sets with similar prefixes into bounded-size blocks. Each pair of blocks that shares a
   prefix shingle is one tile of work, so a large near-duplicate cluster is spread over many tasks.
4. Filter and verify pairs within each tile, then compute connected components across tiles.

No links are missed and the pair list is never shuffled. Shingles are compared as 64-bit hashes.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallycast.functions.columns import named
from tallycast.llm.arrays import lengths_to_offsets
from tallycast.llm.components import connected_components
from tallycast.llm.frames import (
    skew_join_aggregate,
    id_sort_key,
    checkpoint_and_release_shuffle,
    make_text_udf,
    text_or_empty,
    with_row_struct,
)
from tallycast.llm.shingles import (
    SimilarityConfig,
    find_tile_links,
    compute_shingle_sets,
)
from tallycast.operators.ordering import top_n_per_group
from tallycast.runtime import get_parallelism

# Step 1 samples this multiple of the fraction of shingles that must be unique to skip a document.
PREFILTER_MARGIN = 1.5
BLOCK_SETS = 256
SHINGLES_PER_BLOCK = 250_000

ROW_KEY = ["id_or_zero", "row_hash"]


def _row_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a non-null, two-column key shared only by rows with the same id and text."""
    doc_id = named(id_col).cast("long")
    return dict(
        zip(
            ROW_KEY, (F.zeroifnull(doc_id), F.xxhash64(doc_id, text_or_empty(text_col)))
        )
    )


def _row_key_from_sort_key(rank: str) -> list[Column]:
    """Extract the row key columns from the sort key struct named by `rank`."""
    key_cols = F.zeroifnull(f"{rank}.doc_id"), F.col(f"{rank}.tie")
    return [key_col.alias(name) for key_col, name in zip(key_cols, ROW_KEY)]


def _deduplicate_by_row_key(rows: DataFrame) -> DataFrame:
    return top_n_per_group(rows, [F.col("row_hash")], 1, ROW_KEY)


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's sort key, shingle set size and digest, and a hash-range shingle sample."""
    sample_fraction = PREFILTER_MARGIN * (1 - similarity.threshold)

    def summarize(batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(batch, similarity.width)
        digests = [
            xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(offsets)
        ]
        is_sampled = shingles <= sample_fraction * 2.0**64
        fields = {
            "n_shingles": pa.array(np.diff(offsets)),
            "digest": pa.array(digests, pa.binary()),
            "counted": _to_list_array(
                shingles[is_sampled], lengths_to_offsets(is_sampled)[offsets]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    summarize_udf = make_text_udf(
        summarize, "n_shingles long, digest binary, counted array<long>"
    )
    rank = id_sort_key(F.col("doc_id"), F.col("row_hash")).alias("rank")
    return texts.select(rank, summarize_udf("text").alias("outline")).select(
        "rank", "outline.*"
    )


def _flag_isolated_rows(
    summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Set `is_loner` on rows whose rarest-first prefix contains only shingles unique to that row.

    Counting the shingles in one hash range is enough to prove this for most documents. The
    remaining rows, and all rows with a null or duplicate id, go through the full join.
    """
    unique_shingles = (
        summaries.select("rank.doc_id", F.explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
    )
    rows = summaries.select("rank.doc_id", "rank", "n_shingles", "digest")
    unique_counts = (
        unique_shingles.select("doc_id", F.lit(True).alias("is_shingle"))
        .union(rows.select("doc_id", F.lit(False)))
        .groupBy("doc_id")
        .agg(F.count_if("is_shingle").alias("n_own"), F.count("*").alias("n_all"))
        .filter("n_all = n_own + 1")
    )
    is_isolated = F.zeroifnull("n_own") >= similarity.prefix_length(F.col("n_shingles"))
    return skew_join_aggregate(rows, unique_counts, "doc_id", "left").select(
        "rank", "n_shingles", "digest", is_isolated.alias("is_loner")
    )


def _deduplicate_sets(flagged_rows: DataFrame) -> DataFrame:
    """Return one node per distinct candidate set, with its id, row count and smallest sort key."""
    return (
        flagged_rows.filter("n_shingles > 0 AND NOT is_loner")
        .groupBy("digest", "n_shingles")
        .agg(F.min("rank").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _with_shingles(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Compute each node's full shingle set from the text of its first row."""
    shingle_udf = make_text_udf(
        lambda batch: _to_list_array(*compute_shingle_sets(batch, width)), "array<long>"
    )
    node_cols = ["node", "n_shingles", "copies"]
    first_rows = _deduplicate_by_row_key(texts).join(
        nodes.select(*_row_key_from_sort_key("first"), *node_cols), ROW_KEY
    )
    return first_rows.select(*node_cols, shingle_udf("text").alias("shingles"))


def _compute_rare_prefixes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each set's rarest-first prefix, excluding shingles unique to that set."""
    postings = shingle_sets.select(
        "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    n_unique = F.col("n_shingles") - F.size("ordered")
    remaining_length = (similarity.prefix_length(F.col("n_shingles")) - n_unique).cast(
        "int"
    )
    return (
        skew_join_aggregate(postings, shared_shingles, "shingle")
        .groupBy("node", "n_shingles")
        .agg(rarest_first.alias("ordered"))
        .filter(remaining_length > 0)
        .select(
            "node",
            "n_shingles",
            F.slice("ordered", 1, remaining_length).alias("prefix"),
        )
    )


def _assign_blocks(prefixes: DataFrame) -> DataFrame:
    """Assign a block to each set whose prefix overlaps another set's prefix.

    The blocking key (`family`) is the prefix shingle shared with the most other prefixes, which is
    usually the same for near-duplicates. Sets with the same key are hash-partitioned into as many
    blocks as their set count and total shingle count require.
    """
    postings = prefixes.select(
        "node", "n_shingles", F.explode("prefix").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    blocking_keys = (
        skew_join_aggregate(postings, shared_shingles, "shingle")
        .groupBy("node", "n_shingles")
        .agg(F.max(F.struct("holders", "shingle"))["shingle"].alias("family"))
    )
    blocks_needed = F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    block_counts = blocking_keys.groupBy("family").agg(
        F.ceil(blocks_needed).alias("parts")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts")).alias("block")
    return prefixes.join(
        skew_join_aggregate(blocking_keys, block_counts, "family").select(
            "node", block
        ),
        "node",
    )


def _replicate_to_tiles(
    blocked_prefixes: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Replicate each set once per block it shares a prefix shingle with, keyed by tile."""
    postings = blocked_prefixes.select(
        "node", "block", F.explode("prefix").alias("shingle")
    )
    inverted_index = postings.select(
        "shingle", F.col("block").alias("other")
    ).distinct()
    candidate_blocks = (
        postings.join(inverted_index, "shingle").select("node", "other").distinct()
    )
    return (
        candidate_blocks.join(blocked_prefixes, "node")
        .join(shingle_sets.select("node", "copies", "shingles"), "node")
        .select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            *("node", "block", "copies", "prefix", "shingles"),
        )
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's sort key, its component's smallest sort key, n_shingles and n_links."""
    key = _row_key(id_col, text_col)
    texts = docs.select(
        named(id_col).cast("long"), text_or_empty(text_col), *key.values()
    )
    texts = texts.toDF("doc_id", "text", *key)
    flagged_rows = checkpoint_and_release_shuffle(
        _flag_isolated_rows(
            checkpoint_and_release_shuffle(_summarize_shingle_sets(texts, similarity)),
            similarity,
        )
    )
    nodes = checkpoint_and_release_shuffle(_deduplicate_sets(flagged_rows))
    shingle_sets = checkpoint_and_release_shuffle(
        _with_shingles(nodes, texts, similarity.width)
    )
    blocked_prefixes = checkpoint_and_release_shuffle(
        _assign_blocks(
            checkpoint_and_release_shuffle(
                _compute_rare_prefixes(shingle_sets, similarity)
            )
        )
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, similarity)

    tile_links = checkpoint_and_release_shuffle(
        _replicate_to_tiles(blocked_prefixes, shingle_sets)
        .repartition(get_parallelism(docs.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(find_links, "node long, root long, partners long")
    )
    neighbor_counts = tile_links.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    node_components = checkpoint_and_release_shuffle(
        nodes.join(connected_components(tile_links, "node", "root"), "node", "left")
        .join(neighbor_counts, "node", "left")
        .select(
            "digest",
            "first",
            F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        )
    )
    representatives = node_components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return flagged_rows.join(
        skew_join_aggregate(node_components, representatives, "component"),
        "digest",
        "left",
    ).select(
        "rank",
        F.coalesce("leader", "rank").alias("leader"),
        "n_shingles",
        F.zeroifnull("n_links").alias("n_links"),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each input row.

    ASCII letters are lowercased first. component_id is the smallest id in the connected component,
    and n_links counts the other rows that meet the threshold, including exact duplicates. A text
    with no words has no links. Rows with a null or duplicate id are treated as regular documents;
    component_id is null only if every id in the component is null.
    """
    return _assign_components(docs, similarity, id_col, text_col).select(
        "rank.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, unchanged.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    representatives = _assign_components(docs, similarity, id_col, text_col).filter(
        "rank = leader"
    )
    rows = _deduplicate_by_row_key(with_row_struct(docs, **_row_key(id_col, text_col)))
    return rows.join(
        representatives.select(*_row_key_from_sort_key("rank")), ROW_KEY, "left_semi"
    ).select("row.*")
