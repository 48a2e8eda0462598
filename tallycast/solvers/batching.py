"""Batch series of similar length for vectorized NumPy operations."""

from collections.abc import Iterator, Sequence

import numpy as np


def iter_padded_batches(
    histories: Sequence[np.ndarray], cells: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (positions, lengths, matrix) batches of about `cells` values, one series per row.

    Rows are padded with NaN to a multiple of 12. The padded width depends only on a series' own
    length, so its result is independent of the other series in the batch.
    """
    lengths = np.array([len(history) for history in histories], dtype=int)
    widths = -(-lengths // 12) * 12
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        n_batches = min(len(bucket), -(-len(bucket) * width // cells))
        for positions in np.array_split(bucket, n_batches):
            matrix = np.full((len(positions), width), np.nan)
            for row, position in zip(matrix, positions):
                row[: lengths[position]] = histories[position]
            yield positions, lengths[positions], matrix
