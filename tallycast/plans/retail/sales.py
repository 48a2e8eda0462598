"""Descriptive reports on order lines: sales by product, location and period, and shipping times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numbers import (
    format_currency,
    format_thousands,
    rounded_quotient,
    total,
)
from tallycast.operators import aggregates
from tallycast.operators.ordering import with_row_number, top_n_per_group
from tallycast.operators.reshaping import melt, pivot_wide
from tallycast.plans.retail.lines import (
    STORE_KEY,
    avg_order_value,
    read_order_lines,
    read_parsed_lines,
    prepare_lines,
    sales_agg_exprs,
    shipping_days,
    total_sales,
    with_calendar_columns,
)
from tallycast.sources.store import open_store
from tallycast.sources.tables import read_table

CALENDAR_FIELDS = (
    "order_year",
    "order_quarter",
    "month_name",
    "iso_week",
    "day_name",
    "season",
)


def sales_calendar_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the prepared order lines with calendar fields, season and shipping days."""
    lines = read_order_lines(spark, data_dir, "ship_date", "sales_amount")
    return with_calendar_columns(lines).select("*", shipping_days())


def sales_calendar_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate line counts and sales by region, category and each calendar field, across years.

    Writes the `lines` table: all prepared lines, with all their columns and the calendar fields.
    """
    raw_lines = read_table(spark, data_dir, "retail_lines", as_stored=True)
    store = open_store(spark, output, "calendar-profile")
    store.publish(
        lines=with_calendar_columns(prepare_lines(raw_lines, identity="row_id"))
    )
    group_keys = ["sales_region", "category"]
    metric_columns = ["n_lines", "total"]
    daily_sales = store.read("lines").groupBy(*group_keys, "order_date")
    daily_sales = daily_sales.agg(
        F.count("*").alias("n_lines"), total("sales_amount").alias("total")
    )
    melted_columns = ("calendar_field", "field_value")
    enriched = with_calendar_columns(aggregates.drop_null_keys(daily_sales, group_keys))
    return (
        melt(
            enriched,
            CALENDAR_FIELDS,
            "string",
            [*group_keys, *metric_columns],
            melted_columns,
        )
        .groupBy(*group_keys, *melted_columns)
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .select(*group_keys, *melted_columns, "n_lines", total_sales("total"))
    )


def rank_categories(lines: DataFrame) -> DataFrame:
    """Rank categories by exact total sales, breaking ties by name in ascending order."""
    totals = aggregates.sum_by(lines, ["category"], "sales_amount")
    ranking = with_row_number(
        totals, [F.desc("total"), F.col("category")], name="revenue_rank"
    )
    return ranking.select("category", total_sales("total"), "revenue_rank")


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by descending revenue, net of returns."""
    return rank_categories(
        read_order_lines(spark, data_dir, "sales_amount", keys=["category"])
    )


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` products by sales in each sub-category."""
    keys = ["sub_category", "product_id"]
    lines = read_order_lines(spark, data_dir, "sales_amount", keys=keys)
    totals = aggregates.sum_by(lines, keys, "sales_amount")
    order_by = [F.desc("total"), F.col("product_id")]
    top_ranked = top_n_per_group(
        totals, order_by, count, ["sub_category"], "sales_rank"
    )
    return top_ranked.select(
        "sub_category", "sales_rank", "product_id", total_sales("total")
    )


def summarize_regional_growth(lines: DataFrame) -> DataFrame:
    """Return sales per region and observed year, with each region's consistency rank.

    A region with only one year has no standard deviation and ranks last.
    """
    yearly = aggregates.rank_growth_consistency(
        lines, ["sales_region"], "order_date", "sales_amount"
    )
    return yearly.select(
        "sales_region",
        F.col("year").alias("order_year"),
        total_sales("total"),
        "yearly_std",
        "consistency_rank",
    )


def region_growth_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales per region, ranking regions by ascending standard deviation."""
    return summarize_regional_growth(
        read_order_lines(spark, data_dir, "sales_amount", keys=["sales_region"])
    )


def compute_avg_shipping_days(lines: DataFrame) -> DataFrame:
    """Compute mean shipping days over lines with a ship date, weighting each line equally."""
    shipped = lines.filter(F.col("ship_date").isNotNull()).select(
        "sales_region", shipping_days()
    )
    return aggregates.mean_by(shipped, "sales_region", "shipping_days").select(
        F.when(F.col("is_overall"), "overall").otherwise("region").alias("scope"),
        F.coalesce("sales_region", F.lit("all")).alias("sales_region"),
        F.col("n_values").alias("n_lines"),
        F.col("mean_value").alias("mean_days"),
    )


def shipping_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean shipping days per region and overall. The overall mean includes null regions."""
    return compute_avg_shipping_days(
        read_order_lines(spark, data_dir, "ship_date", "sales_region")
    )


def build_seasonality_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return monthly sales in long (row per month and year) and wide (column per year) form."""
    grid, years = aggregates.build_seasonality_grid(lines, "order_date", "sales_amount")
    grid = grid.select(
        F.col("month").alias("order_month"),
        F.col("year").alias("order_year"),
        total_sales("total"),
    )
    year_columns = {year: str(year) for year in years}
    return grid, pivot_wide(
        grid, ["order_month"], "order_year", "total_sales", year_columns
    )


def seasonality_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sales by month and year to show seasonal peaks. Writes the pivot to `seasonality`."""
    grid, pivoted = build_seasonality_tables(
        read_order_lines(spark, data_dir, "sales_amount")
    )
    open_store(spark, output, "seasonality").publish(seasonality=pivoted)
    return grid


def store_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's date range and KPIs, with formatted values for its dashboard cards.

    Duplicates do not affect a distinct count, so orders are counted without deduplicating first.
    """
    lines = read_order_lines(spark, data_dir, "sales_amount", keys=STORE_KEY)
    order_source = aggregates.drop_null_keys(
        read_parsed_lines(spark, data_dir), ["order_date"]
    )
    sales = F.col("total_sales")
    n_orders = F.col("n_orders")
    return (
        lines.groupBy(*STORE_KEY)
        .agg(*sales_agg_exprs())
        .join(
            aggregates.count_distinct_by(order_source, STORE_KEY, "order_id"),
            list(STORE_KEY),
            "left",
        )
        .withColumn("n_orders", F.zeroifnull("n_distinct"))
        .select(
            *STORE_KEY,
            "first_date",
            "last_date",
            "n_lines",
            total_sales("total_sales"),
            "n_orders",
            avg_order_value(),
            format_currency(sales).alias("sales_text"),
            format_thousands(n_orders).alias("orders_text"),
            format_currency(F.zeroifnull(rounded_quotient(sales, n_orders))).alias(
                "avg_order_text"
            ),
        )
    )


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order counts per region by month, by year and overall.

    Duplicates do not affect a distinct count, so deduplication and its shuffle are skipped.
    """
    counts = aggregates.approx_count_distinct_by_period(
        read_parsed_lines(spark, data_dir), "order_date", "order_id", ["sales_region"]
    )
    return counts.withColumnRenamed("approx_distinct", "approx_orders")
