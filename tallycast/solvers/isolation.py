"""Isolation forest anomaly scores for univariate series (Liu, Ting and Zhou 2008)."""

import numpy as np
import pandas as pd


def expected_depth(size: np.ndarray) -> np.ndarray:
    """Return the average path length needed to isolate one of `size` points by random splits."""
    size = np.asarray(size, float)
    approx_depth = (
        2 * (np.log(np.maximum(size - 1, 1)) + np.euler_gamma) - 2 * (size - 1) / size
    )
    return np.where(size > 2, approx_depth, size - 1)


def isolation_scores(
    values: np.ndarray, trees: int, sample_size: int, seed: int
) -> np.ndarray:
    """Return an anomaly score between 0 and 1 per value; shorter isolation paths score higher.

    In one dimension, a node is a contiguous range of the sorted values. All trees are therefore
    grown level-wise as index ranges: `start` to `end` in the trees' samples, and `low` to `high` in
    the sorted values. A constant series scores 0.5.
    """
    sorted_values = np.sort(values)
    n_obs = len(values)
    if sorted_values[0] == sorted_values[-1]:
        return np.full(n_obs, 0.5)
    rng = np.random.default_rng(seed)
    size = min(sample_size, n_obs)
    if size == n_obs:
        sample_idx = np.tile(np.arange(n_obs), trees)
    else:
        sample_idx = np.sort(
            [rng.choice(n_obs, size, replace=False) for _ in range(trees)]
        ).ravel()
    sample = sorted_values[sample_idx]
    tree_offset = np.repeat(np.arange(trees) * n_obs, size)
    flat_idx = tree_offset + sample_idx

    start = np.arange(trees) * size
    nodes = np.stack([start, start + size, np.zeros(trees, int), np.full(trees, n_obs)])
    depth_deltas = np.zeros(n_obs + 1)
    max_depth = int(np.ceil(np.log2(size)))
    remaining_depth = expected_depth(np.arange(1, size + 1))
    for depth in range(max_depth + 1):
        is_leaf = (sample[nodes[0]] == sample[nodes[1] - 1]) | (depth == max_depth)
        start, end, low, high = nodes.compress(is_leaf, axis=1)
        path_len = depth + remaining_depth[end - start - 1]
        depth_deltas += np.bincount(low, path_len, n_obs + 1) - np.bincount(
            high, path_len, n_obs + 1
        )
        start, end, low, high = nodes.compress(~is_leaf, axis=1)
        node_min = sample[start]
        node_max = sample[end - 1]
        threshold = np.minimum(
            rng.uniform(node_min, node_max), np.nextafter(node_max, node_min)
        )
        split_pos = np.searchsorted(sorted_values, threshold, side="right")
        sample_pos = tree_offset[start] + split_pos
        if size < n_obs:
            sample_pos = np.searchsorted(flat_idx, sample_pos)
        nodes = np.hstack(
            [[start, sample_pos, low, split_pos], [sample_pos, end, split_pos, high]]
        )
    mean_depth = np.cumsum(depth_deltas)[np.searchsorted(sorted_values, values)] / trees
    # Round so that equal depths tie exactly and anomaly flags do not depend on summation order.
    return 2 ** -np.round(mean_depth / remaining_depth[-1], 10)


def scores_batch(histories: pd.Series, **forest_params: int) -> pd.Series:
    """Compute `isolation_scores` for each series in a batch."""
    return pd.Series(
        [isolation_scores(history, **forest_params) for history in histories]
    )
