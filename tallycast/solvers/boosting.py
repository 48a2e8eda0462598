"""Gradient-boosted regression trees on lag and calendar features, one model per series.

Uses squared loss, exact greedy splits and an L2 penalty of 1 on leaf weights (Friedman 2001; Chen
and Guestrin 2016). Trees are grown level-wise, vectorized across all series in a batch.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tallycast.solvers.batching import iter_padded_batches

LAGS = 3


class Ensemble(NamedTuple):
    """Arrays indexed by (tree, series, node). Node 1 is the root; i has children 2i and 2i + 1."""

    base: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def build_features(
    lags: np.ndarray, month: np.ndarray, with_season: bool
) -> np.ndarray:
    """Stack the lags (most recent first), their mean, month, quarter and optionally the season."""
    calendar = [month, (month + 2) // 3] + ([month % 12 // 3] if with_season else [])
    return np.stack([*lags, sum(lags) / LAGS, *calendar])


class _LevelLayout(NamedTuple):
    """One tree level's samples (`cells`), sorted by node and feature value, and its valid splits.

    `slots`, `sizes`, `starts` and `ends` have one entry per node; the other fields have one per
    sorted position.
    """

    cells: np.ndarray
    can_cut: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    share: np.ndarray
    spread: np.ndarray


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Run `take` without bounds checking, which is much faster. Indices must be in range."""
    return values.take(indices, mode="wrap")


def _best_cuts(residuals: np.ndarray, layout: _LevelLayout):
    """Return the slot, feature and last left-child position for each node that gains from a split.

    The best split is where the cumulative residual sum deviates most from its proportional share.
    """
    sizes = layout.sizes
    starts = layout.starts
    ends = layout.ends
    prefix_sums = _take_unchecked(residuals, layout.cells).cumsum(
        axis=1, dtype=np.int32
    )
    end_sums = _take_unchecked(prefix_sums[0], ends)
    start_sums = np.zeros(len(end_sums), np.int32)
    start_sums[1:] = end_sums[:-1]
    expected = (end_sums - start_sums).astype(float).repeat(sizes) * layout.share
    prefix_sums -= start_sums.repeat(sizes) + expected.astype(np.int32)
    deviation = np.abs(prefix_sums, out=prefix_sums)
    deviation *= layout.can_cut
    gain = np.square(deviation.max(axis=0), dtype=float)
    gain /= layout.spread
    max_gain_pos = (gain == np.maximum.reduceat(gain, starts).repeat(sizes)).nonzero()[
        0
    ]
    split_pos = _take_unchecked(
        max_gain_pos, max_gain_pos.searchsorted(ends, side="right") - 1
    )
    has_split = split_pos < ends
    split_pos = split_pos[has_split]
    return (
        layout.slots[has_split],
        deviation.take(split_pos, axis=1).argmax(axis=0),
        split_pos,
    )


def _find_candidate_features(ranks: np.ndarray) -> np.ndarray:
    """Return the indices of the features that can be selected for a split.

    Ties go to the earlier feature, so a feature that only bins adjacent values of an earlier one
    (as quarter does for month) adds no new split points and is dropped.
    """
    is_candidate = np.ones(len(ranks), bool)
    for feature_idx, order in enumerate(ranks.argsort()):
        rank_diffs = np.diff(
            np.take_along_axis(ranks[feature_idx:], order[None], axis=-1)
        )
        is_monotonic = np.where(
            rank_diffs[0] > 0, rank_diffs[1:] >= 0, rank_diffs[1:] == 0
        )
        is_candidate[feature_idx + 1 :] &= ~is_monotonic.all(axis=(1, 2))
    return np.flatnonzero(is_candidate)


class _TreeGrower:
    """Grows one tree per series on fixed features x (feature, series, row).

    Each level has one slot per (series, node), and slot i has child slots 2i and 2i + 1. The first
    half of a series' slots holds its masked samples and is never split. A sort key packs a sample's
    slot, feature rank and index into one integer, so a single sort orders each node's samples by
    feature value. The root layout is the same for every tree, so it is computed once.
    """

    def __init__(self, x: np.ndarray, is_train: np.ndarray, depth: int):
        self.x = x = np.where(is_train, x, 0)
        self.depth = depth
        self.cell = np.arange(is_train.size).reshape(is_train.shape)
        self.places = np.arange(is_train.size, dtype=float)
        rank_shift = is_train.size.bit_length()
        self.cell_bits = 2**rank_shift - 1
        self.slot_shift = rank_shift + is_train.shape[1].bit_length()
        key_type = (
            np.int32 if len(is_train) << depth + self.slot_shift < 2**31 else np.int64
        )
        ranks = np.array(
            [[np.sort(row).searchsorted(row) for row in column] for column in x]
        )
        self.contenders = _find_candidate_features(ranks)
        self.sort_keys = (ranks[self.contenders] << rank_shift | self.cell).astype(
            key_type
        )
        self.root = 2 * np.arange(len(is_train))[:, None] + is_train
        self.root_layout = self._lay_out(self.root)

    def _lay_out(self, slot: np.ndarray) -> _LevelLayout:
        keys = self.sort_keys | slot.astype(self.sort_keys.dtype) << self.slot_shift
        keys.sort()
        shape, keys = (len(keys), -1), keys.ravel()
        can_cut = np.ones(len(keys), bool)
        np.greater(keys[1:], keys[:-1] | self.cell_bits, out=can_cut[:-1])
        can_cut = can_cut.reshape(shape)
        can_cut[:, -1] = True
        sorted_slots = keys[: slot.size] >> self.slot_shift
        boundaries = (sorted_slots[1:] != sorted_slots[:-1]).nonzero()[0]
        edges = np.concatenate(([-1], boundaries, [slot.size - 1]))
        starts = edges[:-1] + 1
        ends = edges[1:]
        sizes = edges[1:] - edges[:-1]
        share = self.places - (starts - 2.0).repeat(sizes)
        share /= (sizes + 2.0).repeat(sizes)
        keys &= self.cell_bits
        cells = keys.astype(np.intp).reshape(shape)
        slots = _take_unchecked(sorted_slots, ends).astype(np.intp)
        return _LevelLayout(
            cells, can_cut, slots, sizes, starts, ends, share, share * (1 - share)
        )

    def grow(
        self, residuals: np.ndarray, feature: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        """Fill `feature` and `threshold` (series, node) and return each sample's leaf slot."""
        n_series = len(self.cell)
        n_samples = self.cell.size
        slot = self.root
        for level in range(self.depth):
            layout = self._lay_out(slot) if level else self.root_layout
            slots, best_feature, split_pos = _best_cuts(residuals, layout)
            n_nodes = 2**level
            split_features = np.zeros(n_series * 2 * n_nodes, int)
            split_values = np.full(len(split_features), np.inf)
            split_features[slots] = _take_unchecked(self.contenders, best_feature)
            offsets = split_features * n_samples
            offset = _take_unchecked(offsets, slots)
            flat_pos = best_feature * n_samples + split_pos
            left_max = _take_unchecked(
                self.x, offset + _take_unchecked(layout.cells, flat_pos)
            )
            right_min = _take_unchecked(
                self.x, offset + _take_unchecked(layout.cells, flat_pos + 1)
            )
            split_values[slots] = (left_max + right_min) / 2
            feature[:, n_nodes : 2 * n_nodes] = split_features.reshape(n_series, -1)[
                :, n_nodes:
            ]
            threshold[:, n_nodes : 2 * n_nodes] = split_values.reshape(n_series, -1)[
                :, n_nodes:
            ]
            values = _take_unchecked(self.x, _take_unchecked(offsets, slot) + self.cell)
            slot = slot + slot + (values > _take_unchecked(split_values, slot))
        return slot


def fit(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float) -> Ensemble:
    """Fit x (feature, series, row) to y (series, row), ignoring rows whose y is NaN."""
    x = np.ascontiguousarray(x)
    y = np.ascontiguousarray(y)
    is_train = ~np.isnan(y)
    grower = _TreeGrower(x, is_train, depth)
    n_obs = is_train.sum(axis=1, keepdims=True)
    base = np.nancumsum(y, axis=1)[:, -1:] / n_obs
    residual = np.where(is_train, y - base, 0.0)
    n_leaves = 2**depth
    shape = (trees, len(y), n_leaves)
    model = Ensemble(
        base[:, 0], np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape)
    )
    for feature, threshold, leaf in zip(*model[1:]):
        # Quantize residuals to integers so that splits with equal gain tie exactly.
        scale = np.maximum(
            np.abs(residual).max(axis=1, keepdims=True) * n_obs / 2**29, 1e-300
        )
        slot = grower.grow((residual / scale).astype(np.int32), feature, threshold)
        sums = np.bincount(slot.ravel(), residual.ravel(), 2 * leaf.size)
        leaf_weights = (
            rate * sums / (np.bincount(slot.ravel(), minlength=len(sums)) + 1)
        )
        leaf[:] = leaf_weights.reshape(len(y), -1)[:, n_leaves:]
        residual -= _take_unchecked(leaf_weights, slot)
    return model


def predict(model: Ensemble, x: np.ndarray) -> np.ndarray:
    """Predict one value per series from features x (feature, series)."""
    trees, n_series, n_leaves = model.leaf.shape
    tree, series = np.ogrid[:trees, :n_series]
    node = np.ones((trees, n_series), int)
    for _ in range(n_leaves.bit_length() - 1):
        feature_values = x[model.feature[tree, series, node], series]
        node = 2 * node + (feature_values > model.threshold[tree, series, node])
    return model.base + model.leaf[tree, series, node - n_leaves].cumsum(axis=0)[-1]


def forecast_batch(
    first_months: pd.Series,
    histories: pd.Series,
    *,
    horizon: int,
    held_out: int,
    trees: int,
    depth: int,
    rate: float,
    with_season: bool,
) -> pd.Series:
    """Fit each series without its last `held_out` values and predict the next `horizon` months.

    Lag features use actual values where available and earlier predictions otherwise.
    """
    forecasts = np.empty((len(histories), horizon))
    offsets = range(1, LAGS + 1)
    for positions, lengths, matrix in iter_padded_batches(
        histories.to_numpy(), cells=9216
    ):
        values = np.pad(matrix, ((0, 0), (0, horizon)), constant_values=np.nan)
        index = np.arange(values.shape[1])
        series = np.arange(len(positions))
        month = (first_months.to_numpy()[positions, None] - 1 + index) % 12 + 1
        origin = lengths - held_out
        rows = np.arange(LAGS, matrix.shape[1])
        targets = np.where(index < origin[:, None], values, np.nan)[:, rows]
        design = build_features(
            [values[:, rows - lag] for lag in offsets], month[:, rows], with_season
        )
        model = fit(design, targets, trees, depth, rate)
        for step in range(horizon):
            t = origin + step
            lags = [values[series, t - lag] for lag in offsets]
            row = build_features(lags, month[series, t], with_season)
            forecasts[positions, step] = predict(model, row)
            if step >= held_out:
                values[series, t] = forecasts[positions, step]
    return pd.Series(list(forecasts))
