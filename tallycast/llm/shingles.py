"""Build word shingle sets and compare a bounded number of them within a single task."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.arrays import (
    SpanHasher,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    mix64,
)

# Each seed defines a random global shingle ordering, used in addition to the rarest-first ordering.
ORDER_SEEDS = (1, 2)
COMPARISON_BATCH_WORDS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their `width`-word shingles is at least `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold above 0 and up to 1."
            )

    def share_of(self, size):
        """Return ceil(threshold * size) without rounding error. Accepts arrays and columns."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        scaled = size * numerator + denominator - 1
        return (scaled - scaled % denominator) / denominator

    def prefix_length(self, size):
        """Return the prefix length at which matching sets must overlap under any global ordering."""
        return size - self.share_of(size) + 1


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ASCII-lowercased shingles as a ragged array of sorted hashes.

    A text with fewer than `width` words yields one shingle, and a text without words yields none.
    """
    words = WordSpans(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = starts + np.repeat(np.minimum(words.counts, width), counts)
    hashes = SpanHasher(words.hashes())(starts, stops)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _to_ragged_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().view(np.uint64), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _count_overlaps(
    values: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using bitmaps of the values found in multiple sets."""
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[value_ids]
    bit = lengths_to_offsets(frequencies > 1)[value_ids[is_shared]].astype(np.uint64)
    bitmaps = np.zeros(
        (len(offsets) - 1, np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitmaps, (offsets_to_row_indices(offsets)[is_shared], bit >> 6), 1 << (bit & 63)
    )
    n_batches = len(pairs) * bitmaps.shape[1] // COMPARISON_BATCH_WORDS + 1
    return np.concatenate(
        [
            np.bitwise_count(bitmaps[batch[:, 0]] & bitmaps[batch[:, 1]]).sum(
                axis=1, dtype=np.int64
            )
            for batch in np.array_split(pairs, n_batches)
        ]
    )


def _compute_prefixes(
    values: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, seed: int
):
    """Return each set's prefix under the global ordering defined by `seed`, as a ragged array."""
    sort_keys = mix64(values + np.uint64(seed))
    for (start, stop), length in zip(pairwise(offsets.tolist()), lengths.tolist()):
        sort_keys[start:stop].partition(length - 1)
    return sort_keys[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)


def _find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find matching shingle sets within one block or between two blocks.

    A candidate pair is verified only if it passes the size filter and the prefix filters for the
    rarest-first ordering and every random ordering. Pairs are not emitted: the output has one row
    per matched set, with its component root within this tile and its number of matching documents.
    """
    tile = tile.sort_by("node")
    node, block, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    shingles, offsets = _to_ragged_array(tile["shingles"])
    sizes = np.diff(offsets)

    meets_min_size = sizes[:, None] >= similarity.share_of(sizes)
    is_cross_block = block[:, None] != block
    pairs = np.argwhere(
        np.triu(
            meets_min_size
            & meets_min_size.T
            & (is_cross_block | ~is_cross_block.any()),
            1,
        )
    )
    pairs = pairs[_count_overlaps(*_to_ragged_array(tile["prefix"]), pairs) > 0]
    prefix_lengths = similarity.prefix_length(sizes).astype(np.int64)
    for seed in ORDER_SEEDS:
        pairs = pairs[
            _count_overlaps(
                *_compute_prefixes(shingles, offsets, prefix_lengths, seed), pairs
            )
            > 0
        ]
    overlaps = _count_overlaps(shingles, offsets, pairs)
    pairs = pairs[overlaps >= similarity.share_of(sizes[pairs].sum(axis=1) - overlaps)]

    match_counts = np.bincount(pairs.ravel(), copies[pairs[:, ::-1]].ravel(), len(node))
    roots = node[_find_component_roots(len(node), pairs)]
    result = pa.table(
        {"node": node, "root": roots, "partners": match_counts.astype(np.int64)}
    )
    return result.filter(match_counts > 0)
