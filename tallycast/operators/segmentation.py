"""Demand-based item segmentation: feature engineering, k-means clustering and PCA."""

import itertools
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import map_values, record
from tallycast.functions.numbers import percent, safe_divide
from tallycast.operators.features import Scaling, numeric_features
from tallycast.operators.series import time_ordered_window, full_series_window
from tallycast.operators.solving import sum_over_rows
from tallycast.runtime import materialize, create_local_df
from tallycast.solvers import kmeans
from tallycast.solvers.sums import products

DEMAND_FEATURES = ("total_sales", "avg_line_value", "growth_pct", "volatility")

SEEDING_ROUNDS = 2
SEEDS_PER_CLUSTER = 128


def build_demand_features(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute total sales, mean line value, growth and volatility per key.

    Expects a monthly series without gap filling. Growth compares the first and last observed years
    and requires two years and a non-zero baseline. Volatility is the sample standard deviation of
    the observed months. Undefined features are null.
    """
    year = F.year("period")
    flagged_df = monthly_df.withColumns(
        {
            "in_first_year": year == F.min(year).over(full_series_window(keys)),
            "in_last_year": year == F.max(year).over(full_series_window(keys)),
            "opens_year": ~year.eqNullSafe(F.lag(year).over(time_ordered_window(keys))),
        }
    )
    first_year_sales = F.sum(F.when(F.col("in_first_year"), F.col("value")))
    last_year_sales = F.sum(
        F.when(F.col("in_last_year") & ~F.col("in_first_year"), F.col("value"))
    )
    return flagged_df.groupBy(*keys).agg(
        F.sum("value").cast("double").alias("total_sales"),
        safe_divide(F.sum("value"), F.sum("n_values")).alias("avg_line_value"),
        percent(last_year_sales - first_year_sales, first_year_sales).alias(
            "growth_pct"
        ),
        F.stddev_samp("value").alias("volatility"),
        F.count_if("opens_year").cast("int").alias("n_years"),
        F.count("*").cast("int").alias("n_months"),
    )


@dataclass(frozen=True)
class Points:
    """A checkpointed DataFrame with one row per key, and its standardized feature expressions."""

    rows: DataFrame
    keys: Sequence[str]
    coordinates: list[Column]
    count: int

    @classmethod
    def standardize(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> "Points":
        """Scale `columns` to zero mean and unit variance, dropping rows with missing values."""
        valid_df = materialize(df.dropna(subset=list(columns)))
        features = numeric_features(columns)
        scaler = Scaling.fit(valid_df, features)
        return cls(valid_df, keys, list(scaler.apply(features).values()), scaler.n_rows)

    def squared_distance(self, centroid: Iterable[float]) -> Column:
        diffs = [
            value - float(coord) for value, coord in zip(self.coordinates, centroid)
        ]
        return sum(diff * diff for diff in diffs)


@dataclass(frozen=True)
class Clustering:
    """Centroids and the cluster statistics from assigning each point to its nearest centroid."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    centre_cost: float

    @property
    def movement(self) -> float:
        """Centroid shift: the sum of squared distances from centroids to their cluster means."""
        return ((self.means - self.centres) ** 2).sum()

    @property
    def inertia(self) -> float:
        """Sum of squared distances from points to cluster means (`centre_cost` uses `centres`)."""
        cost_reduction = self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)
        return max(float(self.centre_cost - cost_reduction), 0.0)


def _run_lloyd_iteration(
    points: Points, candidates: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign points to clusters for every candidate set of centroids in a single scan.

    Tasks return only per-centroid sums.
    """
    compute_sums = partial(kmeans.candidate_sums, candidates=candidates)
    all_sums = sum_over_rows(points.rows, points.coordinates, compute_sums)
    clusterings = []
    for centroids, sums in zip(
        candidates, np.split(all_sums, np.cumsum([*map(len, candidates)]))
    ):
        means = kmeans.cluster_means(sums, centroids)
        clusterings.append(
            Clustering(centroids, means, sums[:, 0], float(sums[:, 1].sum()))
        )
    return clusterings


def _sample_initial_centroids(points: Points, n_clusters: int, seed: int) -> Clustering:
    """Return seed centroids and their cluster sizes using scalable k-means++ (Bahmani et al. 2012).

    Each round samples every point with probability proportional to its squared distance from the
    current seeds. Sampling stops when there are enough seeds or every point coincides with one.
    """
    coordinate_cols = [
        value.alias(f"axis_{index}") for index, value in enumerate(points.coordinates)
    ]
    first_seed_df = points.rows.agg(
        F.min_by(F.array(*points.coordinates), _deterministic_uniform(points, seed, 0))
    )
    seeds = np.array(first_seed_df.first())
    (clustering,) = _run_lloyd_iteration(points, [seeds])
    for round_index in itertools.count():
        cost = clustering.centre_cost
        if cost == 0 or (round_index >= SEEDING_ROUNDS and len(seeds) >= n_clusters):
            return clustering
        threshold = (
            _deterministic_uniform(points, seed, round_index + 1)
            * cost
            / (SEEDS_PER_CLUSTER * n_clusters)
        )
        points_df = points.rows.select(threshold.alias("hurdle"), *coordinate_cols)
        sampled_df = points_df.mapInArrow(
            partial(kmeans.far_points, seeds=seeds), points_df.schema
        )
        seeds = np.unique(
            np.vstack([seeds, *sampled_df.drop("hurdle").collect()]), axis=0
        )
        (clustering,) = _run_lloyd_iteration(points, [seeds])


def _deterministic_uniform(points: Points, *seeds: int) -> Column:
    """Hash each point's key to a uniform value in [0, 1] that is independent of partitioning."""
    return F.xxhash64(*map(F.lit, seeds), *points.keys) / 2.0**64 + 0.5


def fit_kmeans(
    points: Points,
    cluster_counts: Iterable[int],
    n_init: int = 10,
    seed: int = 42,
    tolerance: float = 1e-4,
    max_passes: int = kmeans.MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k-means with `n_init` initializations and return the best run for each cluster count.

    Each run iterates over all points until its squared centroid shift is within `tolerance`, and
    only then are runs compared. Warns if any run has not converged after `max_passes`.
    All runs share each scan; separate MLlib fits would need thousands of scans for an elbow curve.
    Cluster counts above the number of distinct points are skipped. If that leaves none, the number
    of distinct points is used instead.
    """
    if points.count == 0:
        return {}
    cluster_counts = list(cluster_counts)
    seeds = _sample_initial_centroids(points, max(cluster_counts), seed)
    valid_counts = [k for k in cluster_counts if k <= len(seeds.centres)] or [
        len(seeds.centres)
    ]
    initializations = {
        kmeans.initialize_centres(seeds.means, seeds.sizes, n_clusters, init_seed)
        for n_clusters in valid_counts
        for init_seed in range(seed, seed + n_init)
    }
    runs = _run_lloyd_iteration(
        points, [np.array(centroids) for centroids in sorted(initializations)]
    )
    for n_passes in itertools.count(1):
        unconverged = [
            index for index, run in enumerate(runs) if run.movement > tolerance
        ]
        if not unconverged:
            break
        if n_passes == max_passes:
            warnings.warn(
                f"{len(unconverged)} k-means starts did not converge", stacklevel=2
            )
            break
        for index, run in zip(
            unconverged,
            _run_lloyd_iteration(points, [runs[i].means for i in unconverged]),
        ):
            runs[index] = run
    best_fits: dict[int, Clustering] = {}
    for run in runs:
        if run.inertia < best_fits.setdefault(len(run.centres), run).inertia * (
            1 - 1e-9
        ):
            best_fits[len(run.centres)] = run
    return best_fits


def cluster_columns(
    points: Points, fits: dict[int, Clustering], n_clusters: int
) -> dict[str, Column]:
    """Return expressions for each point's `cluster` and `squared_distance` to the cluster mean.

    Uses the fit for `n_clusters`, capped at the largest fitted count. Clusters are numbered from 0
    in ascending order of their mean first coordinate.
    """
    if not fits:
        return {
            "cluster": F.lit(None).cast("int"),
            "squared_distance": F.lit(None).cast("double"),
        }
    fit = fits[min(n_clusters, max(fits))]
    distances = (
        record(distance=points.squared_distance(centroid), index=index)
        for index, centroid in enumerate(fit.centres)
    )
    nearest_index = F.array_min(F.array(*distances))["index"]
    sorted_indices = sorted(
        np.flatnonzero(fit.sizes).tolist(), key=lambda index: fit.means[index].tolist()
    )
    return {
        "cluster": map_values(
            nearest_index, {index: label for label, index in enumerate(sorted_indices)}
        ),
        "squared_distance": F.array(*map(points.squared_distance, fit.means))[
            nearest_index
        ],
    }


def cluster(
    points: Points, n_clusters: int, n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Fit k-means and return the rows with `cluster` and `squared_distance` columns added."""
    fits = fit_kmeans(points, [n_clusters], n_init, seed)
    return points.rows.withColumns(cluster_columns(points, fits, n_clusters))


def elbow_curve(points: Points, fits: dict[int, Clustering]) -> DataFrame:
    """Return `n_points` and `inertia` for each fitted cluster count `k`."""
    rows = [
        (n_clusters, points.count, fit.inertia)
        for n_clusters, fit in sorted(fits.items())
    ]
    return create_local_df(
        points.rows.sparkSession, rows, "k int, n_points bigint, inertia double"
    )


def cluster_summary(clustered_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each cluster's size (`n_members`) and unscaled feature means (`mean_<column>`)."""
    means = (F.avg(name).alias(f"mean_{name}") for name in columns)
    return clustered_df.groupBy("cluster").agg(F.count("*").alias("n_members"), *means)


def principal_components(points: Points, n_components: int = 2) -> dict[str, Column]:
    """Return PCA projections `pc1`, `pc2`, ... and their explained variance ratios `pc<n>_share`.

    The small covariance matrix is computed in a single pass. Each component's sign is chosen so
    that its largest-magnitude loading is positive.
    """
    covariance = np.zeros((len(points.coordinates),) * 2)
    if points.count:
        covariance = (
            sum_over_rows(points.rows, points.coordinates, products) / points.count
        )
    variances, eigenvectors = np.linalg.eigh(covariance)
    projections = {}
    variance_ratios = {}
    for component in range(1, n_components + 1):
        loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        projections[f"pc{component}"] = sum(
            x * float(w) for x, w in zip(points.coordinates, loadings)
        )
        ratio = (
            max(variances[-component], 0) / variances.sum() if variances.any() else None
        )
        variance_ratios[f"pc{component}_share"] = F.lit(ratio).cast("double")
    return projections | variance_ratios
