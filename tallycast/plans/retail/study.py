"""Retail demand study: profiling, diagnostics, forecasting, anomaly detection and segmentation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import MONTH, WEEK, parse_date_column
from tallycast.functions.numbers import total
from tallycast.operators import profiling
from tallycast.operators.aggregates import sum_by
from tallycast.operators.forecasting import DEFAULT_BOOSTED_TREES, one_step_backtest
from tallycast.operators.ordering import arg_max
from tallycast.operators.series import difference, pack_series
from tallycast.operators.stationarity import run_stationarity_tests
from tallycast.plans.retail import forecasts, history, sales
from tallycast.plans.retail.lines import (
    DATE_COLUMNS,
    ID_COLUMNS,
    aggregate_daily_sales,
    month_end,
    prepare_lines,
    aggregate_sales,
    week_end,
    with_calendar_columns,
)
from tallycast.plans.retail.segments import publish_cluster_profiles
from tallycast.plans.retail.unusual_weeks import publish_weekly_flags
from tallycast.runtime import materialize, run_concurrently
from tallycast.sources.csv import LATIN_1, read_records
from tallycast.sources.store import TableStore, Update, open_store
from tallycast.sources.tables import read_table
from tallycast.sources.uploads import parse_raw_retail


def _publish_profile(
    update: Update, raw_lines: DataFrame, identity: str | None
) -> None:
    null_id = F.lit(None).cast("bigint")
    lines_with_id = (
        raw_lines
        if "row_id" in raw_lines.columns
        else raw_lines.withColumn("row_id", null_id)
    )
    run_concurrently(
        raw_lines.sparkSession,
        lambda: update.replace(
            "column_summary", profiling.describe_all(raw_lines, ID_COLUMNS)
        ),
        lambda: update.replace_all(
            date_validation=profiling.validate_dates(
                lines_with_id, DATE_COLUMNS, "row_id"
            ),
            undated_lines=raw_lines.filter(
                parse_date_column(raw_lines, "order_date").isNull()
            ),
            first_rows=lines_with_id.orderBy("row_id").limit(10),
            shape=profiling.shape(raw_lines, identity),
            missing_values=profiling.profile_columns(raw_lines),
        ),
    )


def _format_period_totals(series: DataFrame, period_column: Column) -> DataFrame:
    totals = series.select(
        period_column, "value", difference(keys=()).alias("sales_change"), "n_rows"
    )
    return totals.withColumnsRenamed({"value": "total_sales", "n_rows": "n_lines"})


def _publish_weekly(update: Update, lines: DataFrame) -> None:
    weekly_sales = materialize(aggregate_sales(lines, WEEK))
    update.replace("weekly_sales", _format_period_totals(weekly_sales, week_end()))
    publish_weekly_flags(update, weekly_sales)


def _publish_monthly(update: Update, lines: DataFrame) -> None:
    monthly_sales = materialize(aggregate_sales(lines, MONTH))
    packed_series = pack_series(monthly_sales).filter(
        F.col("n_periods") >= history.MIN_DIAGNOSTIC_MONTHS
    )
    update.replace_all(
        monthly_sales=_format_period_totals(monthly_sales, month_end()),
        decomposition=history.decompose_sales(monthly_sales),
        stationarity=run_stationarity_tests(packed_series),
        arima_summary=forecasts.estimate_arima_parameters(packed_series),
        arima_forecast=forecasts.forecast_arima_with_intervals(packed_series),
        trend_and_season=forecasts.forecast_trend_and_seasonality(packed_series),
        boosted_backtest=one_step_backtest(packed_series, DEFAULT_BOOSTED_TREES),
        model_comparison=forecasts.compare_models(packed_series),
    )


def _publish_outlook(update: Update, lines: DataFrame) -> None:
    segment_forecasts, wide_forecasts = forecasts.build_outlook_tables(lines)
    update.replace_all(
        segment_forecasts=segment_forecasts, segment_forecast_table=wide_forecasts
    )


def _publish_analyses(
    update: Update, raw_lines: DataFrame, identity: str | None
) -> None:
    lines = update.replace(
        "lines", with_calendar_columns(prepare_lines(raw_lines, identity))
    )
    daily_sales = aggregate_daily_sales(lines)
    run_concurrently(
        raw_lines.sparkSession,
        lambda: publish_cluster_profiles(update, daily_sales),
        lambda: _publish_monthly(update, daily_sales),
        lambda: _publish_weekly(update, daily_sales),
        lambda: _publish_outlook(update, daily_sales),
        lambda: update.replace("category_sales", sales.rank_categories(daily_sales)),
        lambda: update.replace(
            "region_years", sales.summarize_regional_growth(daily_sales)
        ),
        lambda: update.replace(
            "seasonality", sales.build_seasonality_tables(daily_sales)[1]
        ),
        lambda: update.replace("shipping", sales.compute_avg_shipping_days(lines)),
    )


def summarize_findings(store: TableStore) -> DataFrame:
    """Summarize the study's tables in a single row. Findings with insufficient data are null."""

    def lookup_value(table: str, column: str, condition: Column) -> DataFrame:
        return store.read(table).filter(condition).agg(F.min(column))

    monthly_sales = store.read("monthly_sales")
    calendar_month_totals = sum_by(
        monthly_sales.withColumn("month", F.month("month_end")),
        ["month"],
        "total_sales",
    )
    is_most_consistent = (F.col("consistency_rank") == 1) & F.col(
        "yearly_std"
    ).isNotNull()
    findings = {
        "n_lines": monthly_sales.agg(total("n_lines")),
        "total_sales": monthly_sales.agg(total("total_sales").cast("double")),
        "n_weeks": store.read("flag_counts").select("n_weeks"),
        "n_months": monthly_sales.agg(F.count("*").cast("int")),
        "top_category": lookup_value(
            "category_sales", "category", F.col("revenue_rank") == 1
        ),
        "steadiest_region": lookup_value(
            "region_years", "sales_region", is_most_consistent
        ),
        "mean_shipping_days": lookup_value(
            "shipping", "mean_days", F.col("scope") == "overall"
        ),
        "peak_month": calendar_month_totals.agg(
            arg_max(F.col("month"), F.col("total"))
        ),
        "is_stationary": lookup_value(
            "stationarity", "is_stationary", F.col("series_form") == "level"
        ),
        "best_model": lookup_value("model_comparison", "model", F.col("is_best")),
        "strongest_segment": lookup_value(
            "segment_forecasts", "segment", F.col("is_strongest")
        ),
        "n_anomalous_weeks": lookup_value(
            "flag_counts", "n_isolation", F.col("n_weeks") > 0
        ),
    }
    single_row = store.spark.range(0, 1, 1, 1)
    return single_row.select(
        *(finding.scalar().alias(name) for name, finding in findings.items())
    )


def run_study(
    raw_lines: DataFrame, store: TableStore, identity: str | None = None
) -> DataFrame:
    """Profile and analyse raw order lines, publish every result, and return the findings."""
    with store.update() as update:
        run_concurrently(
            raw_lines.sparkSession,
            lambda: _publish_analyses(update, raw_lines, identity),
            lambda: _publish_profile(update, raw_lines, identity),
        )
    return summarize_findings(store)


def demand_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the retail demand study on the stored order lines and return its key findings."""
    raw_lines = read_table(spark, data_dir, "retail_lines", as_stored=True)
    return run_study(
        raw_lines, open_store(spark, output, "demand-study"), identity="row_id"
    )


def demand_study_from_csv(
    spark: SparkSession, path: str, output: str | None = None, encoding: str = LATIN_1
) -> DataFrame:
    """Run the retail demand study on CSV exports, whose headers may differ.

    Amounts are rounded to four decimal places. Non-numeric amounts are treated as null and
    reported in `unreadable_amounts`.
    """
    parsed = parse_raw_retail(read_records(spark, path, encoding))
    store = open_store(spark, output, "demand-study")
    store.publish(
        malformed_records=parsed.malformed, unreadable_amounts=parsed.unreadable_amounts
    )
    return run_study(parsed.rows, store)
