"""NumPy routines for k-means: per-cluster aggregation and centre initialization."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

MAX_ITERATIONS = 300
MAX_DISTANCES_PER_BATCH = 1 << 20


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_points, n_centres)."""
    # Compute the transpose so that NumPy's inner loops run over the longer points axis.
    return sum(
        (coords - centre[:, None]) ** 2 for coords, centre in zip(points.T, centres.T)
    ).T


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    results = []
    for chunk in np.array_split(
        points, len(points) * len(centres) // MAX_DISTANCES_PER_BATCH + 1
    ):
        distances = squared_distances(chunk, centres)
        labels = distances.argmin(axis=1)
        results.append((labels, distances[np.arange(len(chunk)), labels]))
    return tuple(map(np.concatenate, zip(*results)))


def cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and coordinates."""
    labels, distances = nearest_centres(points, centres)
    terms = [1.0, distances, *points.T]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def candidate_sums(
    points: np.ndarray, *, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute `cluster_sums` for each candidate set of centres and stack the results vertically."""
    return np.vstack(
        [cluster_sums(points, np.ones(len(points)), c) for c in candidates]
    )


def cluster_means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current centre."""
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )


def far_points(
    batches: Iterator[pa.RecordBatch], *, seeds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose squared distance to the nearest seed exceeds their threshold.

    Each row is (threshold, coordinates...).
    """
    for batch in batches:
        thresholds, *coords = (column.to_numpy() for column in batch.columns)
        yield batch.filter(nearest_centres(np.array(coords).T, seeds)[1] > thresholds)


def _kmeans_plus_plus(points, weights, n_clusters, rng):
    """Select centres with greedy k-means++ (Arthur and Vassilvitskii 2007).

    Points far from the existing centres are more likely to be sampled.
    """
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = squared_distances(points, points[centre_indices])[:, 0]
    while len(centre_indices) < n_clusters:
        costs = weights * min_distances
        trials = rng.choice(
            len(points), 2 + int(np.log(n_clusters)), p=costs / costs.sum()
        )
        distances = np.minimum(
            min_distances[:, None], squared_distances(points, points[trials])
        )
        best_trial = np.argmin(weights @ distances)
        centre_indices.append(trials[best_trial])
        min_distances = distances[:, best_trial]
    return points[centre_indices]


def initialize_centres(
    seeds: np.ndarray, weights: np.ndarray, n_clusters: int, run_index: int
) -> tuple:
    """Return the sorted initial centres for one run by fitting k-means to the weighted seeds."""
    rng = np.random.default_rng([run_index, n_clusters])
    centres = _kmeans_plus_plus(seeds, weights, n_clusters, rng)
    for _ in range(MAX_ITERATIONS):
        previous = centres
        centres = cluster_means(cluster_sums(seeds, weights, centres), centres)
        if np.array_equal(centres, previous):
            break
    return tuple(sorted(map(tuple, centres.tolist())))
