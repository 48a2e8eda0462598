"""Sales targets: current plans, planned growth and accuracy against actual sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import MONTH
from tallycast.operators.aggregates import filter_in
from tallycast.operators.forecasting import forecast_growth
from tallycast.operators.metrics import forecast_errors
from tallycast.operators.ordering import is_first_in_group
from tallycast.operators.reshaping import pivot_wide
from tallycast.plans.retail.lines import read_sales_series
from tallycast.sources.tables import read_table

STORE_CATEGORY_KEY = ("store_id", "category")
PLAN_KEY = (*STORE_CATEGORY_KEY, "plan_month")

# Maps each category to its column name in the pivoted plan table.
CATEGORY_COLUMNS = {
    "Furniture": "furniture",
    "Office Supplies": "office_supplies",
    "Technology": "technology",
}


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per store, category and month. Break ties by highest `plan_id`."""
    latest = F.max(F.struct("issued_at", "plan_id", "planned_amount")).alias("latest")
    latest_plans = revisions.groupBy(*PLAN_KEY).agg(latest)
    return latest_plans.select(
        *PLAN_KEY, "latest.plan_id", "latest.planned_amount", "latest.issued_at"
    )


def drop_withdrawn_plans(latest_plans: DataFrame) -> DataFrame:
    """Drop plans whose latest revision has a null amount, which marks a withdrawal."""
    return latest_plans.filter(F.col("planned_amount").isNotNull())


def get_current_plans(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each plan, excluding withdrawn plans."""
    return drop_withdrawn_plans(latest_revisions(revisions))


def plan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current plans with actuals for months in each store and category's sales history."""
    plans = get_current_plans(read_table(spark, data_dir, "demand_plans"))
    plans = plans.withColumn("period", MONTH.label(F.col("plan_month")))
    actual = F.col("value")
    planned = F.col("planned_amount")
    return plans.join(
        read_sales_series(spark, data_dir, MONTH, STORE_CATEGORY_KEY),
        [*STORE_CATEGORY_KEY, "period"],
    ).select(
        *PLAN_KEY,
        actual.cast("double").alias("actual"),
        planned.cast("double").alias("planned"),
        (actual - planned).cast("double").alias("error"),
    )


def plan_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE, RMSE and MAPE of the plans per store and category."""
    errors = forecast_errors(
        plan_errors(spark, data_dir), "actual", "planned", STORE_CATEGORY_KEY
    )
    return errors.withColumnRenamed("n_periods", "n_months")


def plan_table_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current plans to one row per store and month, with one column per main category."""
    revisions = read_table(spark, data_dir, "demand_plans")
    plans = get_current_plans(filter_in(revisions, {"category": CATEGORY_COLUMNS}))
    return pivot_wide(
        plans,
        ["store_id", "plan_month"],
        "category",
        "planned_amount",
        CATEGORY_COLUMNS,
    )


def plan_growth_leaders(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Compute planned growth per store and category over the last `months` plan months.

    `is_strongest` flags the category with the highest growth in each store.
    """
    revisions = read_table(spark, data_dir, "demand_plans")
    latest_months = (
        revisions.select("plan_month")
        .distinct()
        .orderBy(F.desc("plan_month"))
        .take(months)
    )
    plans = get_current_plans(
        filter_in(revisions, {"plan_month": [row.plan_month for row in latest_months]})
    )
    return forecast_growth(
        plans, STORE_CATEGORY_KEY, "plan_month", "planned_amount"
    ).select(
        *STORE_CATEGORY_KEY,
        F.col("first_period").alias("first_month"),
        F.col("last_period").alias("last_month"),
        F.col("growth").cast("double"),
        is_first_in_group(["store_id"], [F.desc("growth"), F.col("category")]).alias(
            "is_strongest"
        ),
    )
