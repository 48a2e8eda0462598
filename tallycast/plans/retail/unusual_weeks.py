"""Weekly sales anomaly detection using isolation forests and eight-week rolling z-scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import map_values
from tallycast.functions.dates import WEEK
from tallycast.operators import anomalies
from tallycast.plans.retail.lines import (
    STORE_KEY,
    n_weeks,
    read_sales_series,
    total_sales,
    week_end,
)
from tallycast.sources.store import Update, open_store


def publish_weekly_flags(update: Update, weekly_sales: DataFrame) -> DataFrame:
    """Run both detectors on a single series and write `weekly_flags` and `flag_counts`."""
    flags = anomalies.detect_anomalies(weekly_sales).select(
        week_end(),
        total_sales(),
        "z_score",
        "z_flag",
        "isolation_score",
        "isolation_flag",
        "flagged_by",
    )
    flags = update.replace("weekly_flags", flags)
    counts = anomalies.summarize_detector_agreement(flags).withColumnRenamed(
        "n_periods", "n_weeks"
    )
    update.replace("flag_counts", counts)
    return flags


def anomaly_method_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return both detectors' flags for total weekly sales, and write the flags and their counts."""
    with open_store(spark, output, "anomaly-comparison").update() as update:
        return publish_weekly_flags(update, read_sales_series(spark, data_dir, WEEK))


def store_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weeks whose absolute eight-week rolling z-score exceeds 2."""
    scored = anomalies.detect_zscore_anomalies(
        read_sales_series(spark, data_dir, WEEK, STORE_KEY), STORE_KEY
    )
    flagged = anomalies.with_flag_counts(scored, "z_flag", STORE_KEY).filter("z_flag")
    stat_columns = ("rolling_mean", "rolling_std", "z_score")
    return flagged.select(
        *STORE_KEY, week_end(), total_sales(), *stat_columns, n_weeks(), "n_anomalies"
    )


def store_isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week with a per-store isolation forest and flag the most anomalous 5%."""
    scored = anomalies.detect_isolation_forest_anomalies(
        read_sales_series(spark, data_dir, WEEK, STORE_KEY), STORE_KEY
    )
    return scored.select(
        *STORE_KEY,
        week_end(),
        total_sales(),
        F.col("isolation_score").alias("score"),
        map_values(F.col("isolation_flag"), {True: "Anomaly", False: "Normal"}).alias(
            "verdict"
        ),
    )


def store_anomaly_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks flagged by each detector and by both, per store."""
    flags = anomalies.detect_anomalies(
        read_sales_series(spark, data_dir, WEEK, STORE_KEY), STORE_KEY
    )
    return anomalies.summarize_detector_agreement(flags, STORE_KEY).withColumnRenamed(
        "n_periods", "n_weeks"
    )
