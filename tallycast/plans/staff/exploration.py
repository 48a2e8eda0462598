"""Exploratory analysis of staff records and attrition.

Strings are compared exactly, so spelling variants form separate groups.
"""

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.columns import get_columns_by_category
from tallycast.operators import aggregates, distributions
from tallycast.plans.staff.records import ID, label, get_labelled_staff, read_staff

RATE_DIMENSIONS = ("department", "job_role", "work_life_balance")
HEAD_COUNT_DIMENSIONS = ("department", "job_role")
COMPARED_MEASURES = ("monthly_income", "years_at_company")


def numeric_summary(staff: DataFrame) -> DataFrame:
    """Compute summary statistics for every numeric column except the employee ID."""
    return distributions.describe_columns(
        staff, get_columns_by_category(staff, "numeric", exclude=[ID])
    )


def employee_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and exact quartiles per numeric staff column."""
    return numeric_summary(read_staff(spark, data_dir))


def count_by_category(staff: DataFrame, columns: list[str]) -> DataFrame:
    """Count employees per value of each column, with percentages rounded to two decimal places."""
    counts = aggregates.value_counts(staff, columns)
    return counts.withColumnsRenamed({"value": "column_value", "n_rows": "n_employees"})


def employee_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every string column.

    The `pct_of_all` value for attrition 'Yes' is the attrition rate.
    """
    staff = read_staff(spark, data_dir)
    return count_by_category(staff, get_columns_by_category(staff, "text"))


def attrition_rates(staff: DataFrame) -> DataFrame:
    """Compute class counts and the attrition rate per group, using only labelled staff."""
    rates = aggregates.rates_by(
        get_labelled_staff(staff), RATE_DIMENSIONS, label() == 1
    )
    return rates.toDF(
        "dimension", "group_value", "n_left", "n_stayed", "rate_pct", "rate_rank"
    )


def attrition_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attrition rates by department, job role and work-life balance, highest first."""
    return attrition_rates(read_staff(spark, data_dir))


def attrition_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate department and job role against attrition, including zero counts."""
    counts = aggregates.crosstab(
        read_staff(spark, data_dir), HEAD_COUNT_DIMENSIONS, "attrition"
    )
    return counts.toDF("dimension", "group_value", "attrition", "n_employees")


def summarize_measures_by_label(staff: DataFrame) -> DataFrame:
    """Compute summary statistics for income and tenure per attrition value."""
    non_null_staff = aggregates.drop_null_keys(staff, ["attrition"])
    summary = distributions.describe_columns(
        non_null_staff, COMPARED_MEASURES, ["attrition"]
    )
    return summary.withColumnRenamed("column_name", "measure")


def attrition_income_tenure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize income and tenure for employees who left and those who stayed."""
    return summarize_measures_by_label(read_staff(spark, data_dir))


def compute_income_box_stats(staff: DataFrame) -> DataFrame:
    """Compute box plot statistics for monthly income per attrition value."""
    non_null_staff = aggregates.drop_null_keys(staff, ["attrition"])
    return distributions.box_plot_stats(non_null_staff, "monthly_income", ["attrition"])


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of monthly income per attrition value."""
    return compute_income_box_stats(read_staff(spark, data_dir))
