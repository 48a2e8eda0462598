"""Evaluation of external risk scores against actual attrition. A score above 0.5 predicts 'Yes'."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators import metrics
from tallycast.operators.aggregates import drop_null_keys
from tallycast.plans.staff.records import ID, get_labelled_staff, read_staff
from tallycast.sources.tables import read_table

RATER_KEY = ("rater",)


def read_ratings_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings that have a non-null rater and score to the employees' attrition labels.

    Both sides grow with the data, so neither has a broadcast hint. Each side's shuffle feeds the
    join directly, which lets adaptive query execution split partitions skewed by employees with
    many ratings.
    """
    ratings = drop_null_keys(
        read_table(spark, data_dir, "risk_ratings"), [*RATER_KEY, "risk_score"]
    )
    return ratings.join(
        get_labelled_staff(read_staff(spark, data_dir)).select(ID, "label"), ID
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        read_ratings_with_labels(spark, data_dir), "label", "risk_score", RATER_KEY
    )


def risk_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rater's ratings by actual and predicted attrition."""
    matrix = metrics.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), RATER_KEY
    )
    return matrix.withColumnRenamed("n_rows", "n_ratings")


def risk_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rater's accuracy and per-class and averaged precision, recall and F1."""
    return metrics.classification_report(
        _compute_confusion_counts(spark, data_dir), RATER_KEY
    )


def risk_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rater's full ROC curve, with one point per distinct score."""
    return metrics.roc_curve(
        read_ratings_with_labels(spark, data_dir), "label", "risk_score", RATER_KEY
    )


def risk_rater_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raters by positive-class precision, recall and F1, and by exact ROC AUC."""
    summary = metrics.binary_metrics(
        read_ratings_with_labels(spark, data_dir), "label", "risk_score", RATER_KEY
    )
    n_positive = F.col("tp") + F.col("fn")
    n_negative = F.col("fp") + F.col("tn")
    count_columns = [
        (n_positive + n_negative).alias("n_pairs"),
        n_positive.alias("n_positive"),
    ]
    return summary.select(
        *RATER_KEY, *count_columns, "precision", "recall", "f1", "roc_auc"
    )
