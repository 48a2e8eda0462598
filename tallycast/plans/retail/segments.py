"""Demand segmentation of products and sub-categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import MONTH, WEEK
from tallycast.operators import forecasting, segmentation
from tallycast.operators.anomalies import detect_zscore_anomalies
from tallycast.operators.segmentation import DEMAND_FEATURES, Points
from tallycast.operators.series import (
    fill_gaps,
    pack_series,
    roll_up,
    sum_by_week_and_month,
)
from tallycast.plans.retail.forecasts import MIN_BOOSTING_MONTHS, HORIZON
from tallycast.plans.retail.lines import (
    PRODUCT_KEY,
    SUB_CATEGORY_KEY,
    read_order_lines,
    aggregate_sales,
    read_sales_series,
)
from tallycast.runtime import materialize, run_concurrently, get_num_partitions
from tallycast.sources.store import Update, open_store

ELBOW_K_VALUES = range(1, 11)
PRODUCT_CLUSTERS = 4
PROFILE_CLUSTERS = 3


def build_demand_points(
    monthly_sales: DataFrame, keys: Sequence[str], missing: float | None = None
) -> Points:
    """Build standardized demand features for each key.

    Null features are filled with `missing`. If it is None, keys with null features are dropped.
    """
    features = segmentation.build_demand_features(monthly_sales, keys).select(
        *keys, *DEMAND_FEATURES
    )
    if missing is not None:
        features = features.fillna(missing, DEMAND_FEATURES)
    return Points.standardize(features, keys, DEMAND_FEATURES)


def _read_product_points(spark: SparkSession, data_dir: str) -> Points:
    return build_demand_points(
        read_sales_series(spark, data_dir, MONTH, PRODUCT_KEY, fill=False), PRODUCT_KEY
    )


def product_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, mean line value, growth and volatility per product (null if undefined)."""
    monthly_sales = read_sales_series(spark, data_dir, MONTH, PRODUCT_KEY, fill=False)
    is_complete = F.size(F.array_compact(F.array(*DEMAND_FEATURES))) == len(
        DEMAND_FEATURES
    )
    return segmentation.build_demand_features(monthly_sales, PRODUCT_KEY).withColumn(
        "is_complete", is_complete
    )


def product_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = PRODUCT_CLUSTERS
) -> DataFrame:
    """Cluster products with complete demand features, numbering clusters by ascending sales."""
    return segmentation.cluster(_read_product_points(spark, data_dir), clusters)


def product_cluster_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost for 1 to 10 product clusters, to choose k by the elbow method."""
    points = _read_product_points(spark, data_dir)
    curve = segmentation.elbow_curve(
        points, segmentation.fit_kmeans(points, ELBOW_K_VALUES)
    )
    return curve.withColumnRenamed("n_points", "n_products")


def product_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's demand features onto the first two principal components."""
    points = _read_product_points(spark, data_dir)
    return points.rows.withColumns(segmentation.principal_components(points)).drop(
        *DEMAND_FEATURES
    )


def publish_cluster_profiles(update: Update, lines: DataFrame) -> DataFrame:
    """Cluster all sub-categories and write `elbow_curve`, `clusters` and `cluster_summary`."""
    monthly_sales = aggregate_sales(lines, MONTH, SUB_CATEGORY_KEY, fill=False)
    points = build_demand_points(monthly_sales, SUB_CATEGORY_KEY, missing=0)
    kmeans_fits = segmentation.fit_kmeans(points, ELBOW_K_VALUES)
    clustered = points.rows.withColumns(
        segmentation.cluster_columns(points, kmeans_fits, PROFILE_CLUSTERS)
        | segmentation.principal_components(points)
    )
    member_columns = [*points.rows.columns, "cluster"]
    written_tables = update.replace_all(
        elbow_curve=segmentation.elbow_curve(points, kmeans_fits),
        clusters=clustered.select(*member_columns, "pc1", "pc2"),
        cluster_summary=segmentation.cluster_summary(clustered, DEMAND_FEATURES),
    )
    summary = written_tables["cluster_summary"]
    profiles = written_tables["clusters"].join(summary, "cluster")
    return profiles.select(*member_columns, *summary.drop("cluster").columns)


def demand_cluster_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each sub-category to one of three demand clusters and join the cluster summary."""
    lines = read_order_lines(spark, data_dir, "sales_amount", keys=SUB_CATEGORY_KEY)
    with open_store(spark, output, "cluster-profiles").update() as update:
        return publish_cluster_profiles(update, lines)


def product_demand_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's sales, anomalous weeks, cluster and next-quarter forecast.

    Intended for inventory planning. Order lines are read once. Products that a model cannot
    score are kept, with nulls in that model's columns.
    """
    lines = read_order_lines(spark, data_dir, "sales_amount", keys=PRODUCT_KEY)
    partial_sums = materialize(
        sum_by_week_and_month(lines, "order_date", "sales_amount", PRODUCT_KEY)
    )
    # Rows per product are bounded by the date range. Repartition by product once so that later
    # roll-ups and windows need no further shuffle.
    partial_sums = partial_sums.repartition(
        get_num_partitions(spark, partial_sums.count()), *PRODUCT_KEY
    )
    monthly_sales = roll_up(partial_sums, MONTH, PRODUCT_KEY, fill=False)

    sales = partial_sums.groupBy(*PRODUCT_KEY).agg(
        F.sum("value").cast("double").alias("total_sales"),
        (MONTH.distance(F.min("period"), F.max("period")) + 1).alias("n_months"),
    )
    anomaly_counts = (
        detect_zscore_anomalies(roll_up(partial_sums, WEEK, PRODUCT_KEY), PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(F.count_if("z_flag").cast("int").alias("n_anomalous_weeks"))
    )
    points = build_demand_points(monthly_sales, PRODUCT_KEY)
    # The many short k-means iterations leave most cores idle, so detect anomalies concurrently.
    clusters, product_stats = run_concurrently(
        spark,
        lambda: segmentation.cluster(points, PRODUCT_CLUSTERS),
        lambda: materialize(sales.join(anomaly_counts, list(PRODUCT_KEY))),
    )
    histories = pack_series(fill_gaps(monthly_sales, MONTH, PRODUCT_KEY), PRODUCT_KEY)
    histories = histories.filter(F.col("n_periods") >= MIN_BOOSTING_MONTHS)
    forecast_summary = (
        forecasting.forecast(
            histories, forecasting.BoostedTrees(), PRODUCT_KEY, HORIZON
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("forecast").alias("forecast_total"),
            forecasting.growth("step", "forecast").alias("forecast_growth"),
        )
    )
    clustered = product_stats.join(
        clusters.select(*PRODUCT_KEY, "cluster"), list(PRODUCT_KEY), "left"
    )
    return clustered.join(forecast_summary, list(PRODUCT_KEY), "left")
