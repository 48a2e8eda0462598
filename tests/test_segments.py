import numpy as np
import pandas as pd
import pytest

from tallycast.operators import segmentation
from tallycast.operators.segmentation import Points
from tallycast.plans.retail import dashboard, forecasts, segments, sql
from tallycast.sources.store import TableStore
from tests import brute_force
from tests.datasets import add_parquet_file, make_line, month, assign_ids, write_tables
from tests.helpers import to_sorted_pandas, query_sales_histories, sql_to_pandas

FEATURES = list(segmentation.DEMAND_FEATURES)
SUB_CATEGORY_FEATURES = sql.PRODUCT_DEMAND_FEATURES.replace(
    "product_id", "sub_category"
)


def build_standardized_points(
    spark, coordinates: np.ndarray, n_partitions: int = 4
) -> Points:
    pdf = pd.DataFrame(coordinates, columns=["x", "y"]).assign(
        key=range(len(coordinates))
    )
    df = spark.createDataFrame(pdf).repartition(n_partitions)
    return Points.standardize(df, ["key"], ["x", "y"])


def load_complete_product_features(data_dir: str) -> pd.DataFrame:
    return sql_to_pandas(sql.PRODUCT_DEMAND_FEATURES, data_dir, "product_id").dropna()


def assert_clusters_match_reference(
    actual: pd.DataFrame, n_clusters: int
) -> np.ndarray:
    """Check cluster assignments against the reference k-means and return squared distances."""
    points = brute_force.standardize(actual[FEATURES].to_numpy())
    centroids = pd.DataFrame(points).groupby(actual.cluster).mean()
    assert (
        centroids.index.tolist() == list(range(n_clusters))
        and centroids[0].is_monotonic_increasing
    )
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert distances.argmin(axis=1).tolist() == actual.cluster.tolist()
    assert distances.min(axis=1).sum() <= 1.1 * brute_force.kmeans_inertia(
        points, n_clusters
    )
    return distances.min(axis=1)


def compute_principal_components(
    features: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    points = brute_force.standardize(features[FEATURES].to_numpy())
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    signs = np.sign(axes[range(len(axes)), np.abs(axes).argmax(axis=1)])
    return (points @ axes.T * signs)[:, :2], (
        singular_values**2 / (singular_values**2).sum()
    )[:2]


def test_kmeans_finds_small_outlying_clusters(spark):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2, 3], [6000, 6000, 5, 1])
    centroids = np.array([[0, 0], [20, 20], [3000, -300], [9000, 500]])
    points = build_standardized_points(
        spark, centroids[labels] + rng.normal(size=(len(labels), 2))
    )
    fits = segmentation.fit_kmeans(points, [4])
    clustered = points.rows.withColumns(segmentation.cluster_columns(points, fits, 4))
    assert to_sorted_pandas(clustered, "key").cluster.tolist() == labels.tolist()


def test_centroids_converge_on_full_dataset_regardless_of_partitioning(spark):
    samples = np.random.default_rng(1).lognormal(size=(3000, 2))
    fits = [
        segmentation.fit_kmeans(
            build_standardized_points(spark, samples, n_partitions), [3]
        )[3]
        for n_partitions in (1, 5)
    ]
    np.testing.assert_allclose(fits[0].means, fits[1].means)
    assert fits[0].sizes.sum() == 3000
    assert fits[0].inertia < 1.01 * brute_force.kmeans_inertia(
        brute_force.standardize(samples), 3
    )


def test_clustering_20k_products_is_independent_of_file_layout(spark, tmp_path):
    amounts = (
        np.random.default_rng(2).lognormal(4, 0.7, size=(20_000, 3)).round(2).tolist()
    )
    lines = assign_ids(
        [
            make_line(month(9 * step), amount, product_id=product)
            for product, product_amounts in enumerate(amounts)
            for step, amount in enumerate(product_amounts)
        ]
    )
    baseline_dir = write_tables(tmp_path / "whole", retail_lines=lines)
    round_robin_dir = write_tables(tmp_path / "dealt")
    for part in range(5):
        add_parquet_file(round_robin_dir, "retail_lines", lines[part::5][::-1])
    baseline, round_robin = (
        to_sorted_pandas(
            segments.product_demand_clusters(spark, data_dir), "product_id"
        )
        for data_dir in (baseline_dir, round_robin_dir)
    )
    pd.testing.assert_frame_equal(baseline, round_robin)
    points = brute_force.standardize(baseline[FEATURES].to_numpy())
    centroids = pd.DataFrame(points).groupby(baseline.cluster).mean().to_numpy()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert len(baseline) == 20_000 and (nearest == baseline.cluster).mean() > 0.99
    assert baseline.squared_distance.sum() < 1.01 * brute_force.kmeans_inertia(
        points, 4
    )


def test_kmeans_warns_on_non_convergence(spark):
    points = build_standardized_points(
        spark, np.random.default_rng(3).normal(size=(5000, 2))
    )
    with pytest.warns(UserWarning, match="did not converge"):
        segmentation.fit_kmeans(points, [3], tolerance=0, max_passes=2)


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    points = build_standardized_points(
        spark, np.array([[0.1, 7], [0.1, 7], [0.1, 7], [-2, 7]])
    )
    assert to_sorted_pandas(
        segmentation.cluster(points, 4), "key"
    ).cluster.tolist() == [1, 1, 1, 0]
    fits = segmentation.fit_kmeans(points, range(1, 11))
    curve = to_sorted_pandas(segmentation.elbow_curve(points, fits), "k")
    np.testing.assert_allclose(curve, [[1, 4, 4], [2, 4, 0]], atol=1e-12)


def test_explained_variance_ratio_is_undefined_for_identical_points(spark):
    points = build_standardized_points(spark, np.full((3, 2), 0.1))
    projected = to_sorted_pandas(
        points.rows.withColumns(segmentation.principal_components(points))
    )
    assert (projected[["pc1", "pc2"]] == 0).all(
        None
    ) and projected.pc1_share.isna().all()


def test_product_clusters(spark, full_dir):
    actual = to_sorted_pandas(
        segments.product_demand_clusters(spark, full_dir), "product_id"
    )
    np.testing.assert_allclose(
        actual[FEATURES], load_complete_product_features(full_dir)[FEATURES], atol=1e-9
    )
    np.testing.assert_allclose(
        actual.squared_distance, assert_clusters_match_reference(actual, 4), atol=1e-9
    )


def test_product_elbow_curve(spark, full_dir):
    points = brute_force.standardize(
        load_complete_product_features(full_dir)[FEATURES].to_numpy()
    )
    curve = to_sorted_pandas(segments.product_cluster_elbow(spark, full_dir), "k")
    assert curve.k.tolist() == list(range(1, 11)) and set(curve.n_products) == {
        len(points)
    }
    assert curve.inertia[0] == pytest.approx(4 * len(points))
    assert curve.inertia.is_monotonic_decreasing
    reference_inertia = [brute_force.kmeans_inertia(points, k) for k in curve.k]
    assert (curve.inertia / reference_inertia).between(0.8, 1.1).all()


def test_product_principal_components_match_svd(spark, full_dir):
    coordinates, variance_ratios = compute_principal_components(
        load_complete_product_features(full_dir)
    )
    actual = to_sorted_pandas(
        segments.product_principal_components(spark, full_dir), "product_id"
    )
    np.testing.assert_allclose(actual[["pc1", "pc2"]], coordinates, atol=1e-9)
    np.testing.assert_allclose(
        actual[["pc1_share", "pc2_share"]].drop_duplicates(), [variance_ratios]
    )


def test_cluster_profiles_keep_sub_categories_with_undefined_features(
    spark, full_dir, tmp_path
):
    actual = to_sorted_pandas(
        segments.demand_cluster_profiles(spark, full_dir, tmp_path), "sub_category"
    )
    expected = sql_to_pandas(SUB_CATEGORY_FEATURES, full_dir, "sub_category").fillna(0)
    np.testing.assert_allclose(actual[FEATURES], expected[FEATURES], atol=1e-9)
    assert_clusters_match_reference(actual, 3)
    by_cluster = actual.groupby("cluster")
    np.testing.assert_allclose(
        actual.filter(like="mean_"), by_cluster[FEATURES].transform("mean")
    )
    assert actual.n_members.tolist() == by_cluster.transform("size").tolist()
    store = TableStore(spark, tmp_path)
    assert to_sorted_pandas(store.read("elbow_curve"), "k").k.tolist() == list(
        range(1, 11)
    )
    projected = to_sorted_pandas(store.read("clusters"), "sub_category")
    np.testing.assert_allclose(
        projected[["pc1", "pc2"]], compute_principal_components(actual)[0], atol=1e-9
    )


@pytest.mark.parametrize("clusters", [2, 6])
def test_segments_page(spark, full_dir, clusters):
    actual = to_sorted_pandas(
        dashboard.dashboard_demand_segments(spark, full_dir, clusters), "sub_category"
    )
    expected = sql_to_pandas(SUB_CATEGORY_FEATURES, full_dir, "sub_category").dropna()
    assert actual.sub_category.tolist() == expected.sub_category.tolist()
    assert_clusters_match_reference(actual, clusters)
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]], compute_principal_components(expected)[0], atol=1e-9
    )


def test_segments_page_rejects_out_of_range_cluster_count(spark, empty_dir):
    with pytest.raises(ValueError, match="2 to 6"):
        dashboard.dashboard_demand_segments(spark, empty_dir, clusters=7)


def test_segment_table_is_sorted_and_formatted(spark, sample_dir):
    page = dashboard.dashboard_demand_segments(spark, sample_dir)
    members = to_sorted_pandas(page, "cluster", "sub_category")
    assert dashboard.dashboard_segment_table(spark, sample_dir).collect() == [
        (
            row.cluster,
            row.sub_category,
            f"${row.total_sales:,.0f}",
            f"{row.growth_pct:,.1f}%",
            f"${row.volatility:,.0f}",
            f"${row.avg_line_value:,.0f}",
        )
        for row in members.itertuples()
    ]


def test_briefing_matches_standalone_jobs(spark, any_dir):
    briefing = to_sorted_pandas(
        segments.product_demand_briefing(spark, any_dir), "product_id"
    )
    briefing = briefing.set_index("product_id")
    histories = pd.Series(
        query_sales_histories(any_dir, "product_id", sql.ORDER_MONTH_START),
        dtype=object,
    )
    anomalies_sql = f"WITH {sql.LINES_CTE}, {sql.weekly_anomalies_sql('product_id')} SELECT product_id FROM unusual"
    clusters = to_sorted_pandas(
        segments.product_demand_clusters(spark, any_dir)
    ).set_index("product_id")
    predictions = to_sorted_pandas(
        forecasts.product_boosted_forecast(spark, any_dir), "step"
    )
    predictions = predictions.groupby("product_id").forecast
    expected = pd.DataFrame(
        {
            "total_sales": histories.map(sum),
            "n_months": histories.map(len),
            "n_anomalous_weeks": sql_to_pandas(
                anomalies_sql, any_dir
            ).product_id.value_counts(),
            "cluster": clusters.cluster,
            "forecast_total": predictions.sum(),
            "forecast_growth": predictions.last() - predictions.first(),
        }
    )
    expected = expected.astype(float).fillna({"n_anomalous_weeks": 0}).sort_index()
    assert briefing.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(briefing, expected, atol=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        segments.product_demand_clusters,
        segments.product_cluster_elbow,
        segments.product_principal_components,
        dashboard.dashboard_demand_segments,
    ],
)
def test_insufficient_data_returns_no_rows(spark, scant_dir, job):
    assert job(spark, scant_dir).collect() == []
