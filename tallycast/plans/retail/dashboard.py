"""Build the tables for the four sales dashboard pages: overview, forecasts, anomalies and segments.

Each page is built from the prepared order lines, with user selections passed as arguments.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import map_values
from tallycast.functions.dates import MONTH, WEEK
from tallycast.functions.numbers import format_currency, format_percent, total
from tallycast.operators import aggregates, anomalies, forecasting, segmentation
from tallycast.operators.reshaping import union_with_tag
from tallycast.operators.series import SEGMENT_KEYS, fill_gaps, pack_series
from tallycast.plans.retail.forecasts import MIN_BOOSTING_MONTHS, HORIZON
from tallycast.plans.retail.history import aggregate_monthly_by_segment
from tallycast.plans.retail.lines import (
    DIMENSIONS,
    SUB_CATEGORY_KEY,
    avg_order_value,
    aggregate_daily_sales,
    n_weeks,
    read_order_lines,
    parse_dates,
    read_parsed_lines,
    prepare_lines,
    aggregate_sales,
    total_sales,
    week_end,
)
from tallycast.plans.retail.segments import build_demand_points
from tallycast.runtime import materialize, run_concurrently
from tallycast.sources.store import TableStore, Update, open_store
from tallycast.sources.tables import read_table

CLUSTER_COUNT_OPTIONS = range(2, 7)


def build_overview_page(
    lines: DataFrame, with_repeats: DataFrame | None = None
) -> DataFrame:
    """Compute KPIs at three grains: 'all', 'year' (observed years only) and 'month' (gap-filled).

    Without an `order_id` column, each line counts as an order; without `profit`, profit is null.
    If `with_repeats` is given, orders are counted from it to avoid deduplicating twice.
    In that case, `lines` may be the output of `aggregate_daily_sales`.
    """
    has_profit = "profit" in lines.columns
    monthly = lines.groupBy(MONTH.label(F.col("order_date")).alias("period")).agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        (F.sum("n_lines") if "n_amounts" in lines.columns else F.count("*")).alias(
            "n_lines"
        ),
        total("sales_amount").alias("total_sales"),
        (total("profit") if has_profit else F.lit(0)).alias("total_profit"),
    )
    monthly = fill_gaps(monthly, MONTH).withColumnRenamed("period", "month")
    metrics = (
        monthly.select("*", F.inline(aggregates.enclosing_periods(F.col("month"))))
        .groupBy("grain", "period")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_lines", "total_sales", "total_profit")
            ),
            *(F.min(name).alias(name) for name in ("month", "first_date")),
            F.max("last_date").alias("last_date"),
        )
        .filter((F.col("grain") == "month") | (F.col("n_lines") > 0))
    )
    n_orders = F.col("n_lines")
    order_source = lines if with_repeats is None else with_repeats
    if "order_id" in order_source.columns:
        order_counts = aggregates.count_distinct_by_period(
            order_source, "order_date", "order_id"
        )
        metrics = metrics.join(order_counts, ["grain", "period"], "left")
        n_orders = F.zeroifnull("n_distinct")
    period_starts = {
        "all": F.col("first_date"),
        "year": F.trunc("month", "year"),
        "month": F.col("month"),
    }
    return metrics.withColumn("n_orders", n_orders).select(
        "grain",
        map_values(F.col("grain"), period_starts).alias("period_start"),
        "n_lines",
        total_sales("total_sales"),
        F.when(F.lit(has_profit), F.col("total_profit").cast("double")).alias(
            "total_profit"
        ),
        "n_orders",
        avg_order_value(),
        "first_date",
        "last_date",
    )


def build_sales_breakdown(
    lines: DataFrame,
    regions: Collection[str] | None = None,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Sum sales by region and category. A None filter matches all values; an empty one, none."""
    filtered = aggregates.filter_in(
        lines, {"sales_region": regions, "category": categories}
    )
    totals = aggregates.sum_by(filtered, ["sales_region", "category"], "sales_amount")
    return totals.select("sales_region", "category", total_sales("total"))


def build_forecast_page(
    lines: DataFrame,
    dimension: str | None = None,
    segment: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return history, holdout error and forecasts, optionally filtered by dimension and segment."""
    if dimension not in (None, *DIMENSIONS):
        raise ValueError(f"dimension must be one of {DIMENSIONS}")
    if not 1 <= horizon <= HORIZON:
        raise ValueError(f"horizon must be 1 to {HORIZON} months")
    if segment is not None:
        if dimension is None:
            raise ValueError("a segment needs its dimension")
        lines = lines.filter(F.col(dimension) == segment)
    monthly = aggregate_monthly_by_segment(
        lines, (dimension,) if dimension else DIMENSIONS
    )
    page = forecasting.forecast_with_history(
        materialize(pack_series(monthly, SEGMENT_KEYS)),
        forecasting.BoostedTrees(),
        SEGMENT_KEYS,
        horizon,
        min_periods=MIN_BOOSTING_MONTHS,
    )
    return page.withColumnRenamed("period", "month_start")


def build_anomaly_page(lines: DataFrame) -> DataFrame:
    """Return weekly sales with isolation forest scores and flags, plus week and anomaly counts."""
    scored = anomalies.detect_isolation_forest_anomalies(aggregate_sales(lines, WEEK))
    return anomalies.with_flag_counts(scored, "isolation_flag").select(
        week_end(),
        total_sales(),
        F.col("isolation_score").alias("score"),
        F.col("isolation_flag").alias("is_anomaly"),
        n_weeks(),
        "n_anomalies",
    )


def build_segments_page(lines: DataFrame, clusters: int = 4) -> DataFrame:
    """Return the cluster and PCA coordinates of each sub-category with complete demand features."""
    if clusters not in CLUSTER_COUNT_OPTIONS:
        raise ValueError(
            f"clusters must be {CLUSTER_COUNT_OPTIONS[0]} to {CLUSTER_COUNT_OPTIONS[-1]}"
        )
    points = build_demand_points(
        aggregate_sales(lines, MONTH, SUB_CATEGORY_KEY, fill=False), SUB_CATEGORY_KEY
    )
    clustered = segmentation.cluster(points, clusters)
    projected = clustered.withColumns(segmentation.principal_components(points))
    return projected.select(*points.rows.columns, "cluster", "pc1", "pc2")


def _publish_overview(update: Update, daily_sales: DataFrame, lines: DataFrame) -> None:
    overview = materialize(build_overview_page(daily_sales, with_repeats=lines))
    grain = F.col("grain")
    # Use a global aggregation so the KPI cards show zeros for empty input.
    kpi_columns = ("total_sales", "n_orders", "avg_order_value", "n_lines")
    kpi_exprs = (total(name).alias(name) for name in kpi_columns)
    update.replace_all(
        kpis=overview.filter(grain == "all").agg(*kpi_exprs),
        yearly=overview.filter(grain == "year").drop("grain"),
        monthly=overview.filter(grain == "month").drop("grain"),
    )


def _publish_forecasts(update: Update, lines: DataFrame) -> None:
    forecasts = build_forecast_page(lines).filter(F.col("kind") == "Forecast")
    update.replace("forecasts", forecasts.drop("kind", "status", "actual"))


def publish_pages(update: Update, lines: DataFrame) -> None:
    """Write the tables for all pages. Scans `lines` twice: for daily totals and order counts."""
    daily_sales = aggregate_daily_sales(lines)
    run_concurrently(
        update.spark,
        lambda: _publish_overview(update, daily_sales, lines),
        lambda: _publish_forecasts(update, daily_sales),
        lambda: update.replace("breakdown", build_sales_breakdown(daily_sales)),
        lambda: update.replace("weeks", build_anomaly_page(daily_sales)),
        lambda: update.replace("segments", build_segments_page(daily_sales)),
    )


def refresh_dashboard(
    raw_lines: DataFrame, store: TableStore, identity: str | None = None
) -> DataFrame:
    """Atomically publish the prepared lines and all page tables, and return their row counts.

    Readers see the previous tables until all new ones are written; see `sources.store`.
    """
    with store.update() as update:
        publish_pages(
            update, update.replace("lines", prepare_lines(raw_lines, identity))
        )
    row_counts = {
        name: store.read(name).agg(F.count("*").alias("n_rows"))
        for name in update.changed
    }
    return union_with_tag("table_name", row_counts)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all dashboard tables from the order lines, overwriting any previous run."""
    raw_lines = read_table(spark, data_dir, "retail_lines", as_stored=True)
    return refresh_dashboard(
        raw_lines, open_store(spark, output, "dashboard"), identity="row_id"
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, order count and date range overall, by year and by month."""
    raw_lines = read_table(spark, data_dir, "retail_lines", as_stored=True)
    amount_columns = [
        name for name in ("sales_amount", "profit") if name in raw_lines.columns
    ]
    lines = prepare_lines(
        raw_lines.select("row_id", "order_date", *amount_columns), identity="row_id"
    )
    return build_overview_page(lines, with_repeats=parse_dates(raw_lines))


def dashboard_breakdown(
    spark: SparkSession,
    data_dir: str,
    regions: Collection[str] = ("West", "East"),
    categories: Collection[str] = ("Furniture", "Technology"),
) -> DataFrame:
    """Return sales by region and category, both unfiltered ('all') and filtered ('chosen')."""
    breakdown = build_sales_breakdown(
        read_order_lines(spark, data_dir, "sales_amount", keys=DIMENSIONS)
    )
    is_selected = F.col("sales_region").isin(list(regions)) & F.col("category").isin(
        list(categories)
    )
    selections = F.when(is_selected, F.lit(["all", "chosen"])).otherwise(F.lit(["all"]))
    return breakdown.select(F.explode(selections).alias("selection"), "*")


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted category and region filter options. Duplicates do not affect the result."""
    valid_lines = aggregates.drop_null_keys(
        read_parsed_lines(spark, data_dir), ["order_date"]
    )
    options = aggregates.distinct_values(valid_lines, DIMENSIONS)
    return options.toDF("dimension", "option_value", "option_rank")


def dashboard_forecast_explorer(
    spark: SparkSession,
    data_dir: str,
    dimension: str | None = None,
    segment: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return monthly history, holdout error and forecasts for each category and region.

    Segments with fewer than 15 months of history get the status 'short' and no predictions.
    """
    lines = read_order_lines(spark, data_dir, "sales_amount", *DIMENSIONS)
    return build_forecast_page(lines, dimension, segment, horizon)


def dashboard_anomaly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return weekly sales with the most anomalous 5% flagged. Writes those to `flagged_weeks`."""
    weekly = materialize(
        build_anomaly_page(read_order_lines(spark, data_dir, "sales_amount"))
    )
    flagged = weekly.filter("is_anomaly").select("week_end", "total_sales")
    open_store(spark, output, "anomaly-report").publish(flagged_weeks=flagged)
    return weekly


def dashboard_demand_segments(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Group sub-categories into two to six demand clusters and add 2D PCA coordinates."""
    return build_segments_page(
        read_order_lines(spark, data_dir, "sales_amount", keys=SUB_CATEGORY_KEY),
        clusters,
    )


def dashboard_segment_table(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Return the segment membership table, sorted by cluster and formatted for display."""
    members = dashboard_demand_segments(spark, data_dir, clusters)
    return members.select(
        "cluster",
        *SUB_CATEGORY_KEY,
        format_currency(F.col("total_sales")).alias("sales_text"),
        format_percent(F.col("growth_pct")).alias("growth_text"),
        format_currency(F.col("volatility")).alias("volatility_text"),
        format_currency(F.col("avg_line_value")).alias("avg_line_text"),
    ).orderBy("cluster", *SUB_CATEGORY_KEY)
