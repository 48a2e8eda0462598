"""Parse, deduplicate and aggregate raw order lines into the inputs for retail jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import nan_to_null
from tallycast.functions.dates import (
    MONTH,
    TimeGrain,
    calendar_fields,
    parse_date_column,
    days_between,
)
from tallycast.functions.numbers import safe_divide, total
from tallycast.operators.aggregates import drop_null_keys
from tallycast.operators.cleaning import deduplicate
from tallycast.operators.profiling import validate_dates
from tallycast.operators.series import pack_series, resample, roll_up
from tallycast.runtime import materialize
from tallycast.sources.store import open_store
from tallycast.sources.tables import read_table

DATE_COLUMNS = ("order_date", "ship_date")
ID_COLUMNS = ("row_id", "store_id", "product_id")
DIMENSIONS = ("category", "sales_region")

STORE_KEY = ("store_id",)
PRODUCT_KEY = ("product_id",)
SUB_CATEGORY_KEY = ("sub_category",)


def parse_dates(raw_lines: DataFrame) -> DataFrame:
    """Parse the date columns in `raw_lines`. Strings that are not valid day-first dates become null."""
    date_columns = [name for name in DATE_COLUMNS if name in raw_lines.columns]
    return raw_lines.withColumns(
        {name: parse_date_column(raw_lines, name) for name in date_columns}
    )


def prepare_lines(raw_lines: DataFrame, identity: str | None = None) -> DataFrame:
    """Parse dates, deduplicate, and drop lines without a valid order date.

    Pass `identity` as the deduplication key only if rows sharing it are known to be identical.
    """
    return drop_null_keys(deduplicate(parse_dates(raw_lines), identity), ["order_date"])


def prepare_lines_strict(raw_lines: DataFrame) -> DataFrame:
    """Like `prepare_lines`, but raise a ValueError reporting the first unparseable date."""
    for check in validate_dates(raw_lines, DATE_COLUMNS, "row_id").collect():
        if not check.passes:
            raise ValueError(
                f"{check.column_name} has {check.n_invalid} invalid values, "
                f"first {check.first_invalid_text!r} in row {check.first_invalid_row_id}"
            )
    return prepare_lines(raw_lines)


def read_order_lines(
    spark: SparkSession, data_dir: str, *columns: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read `row_id`, `order_date`, `keys` and `columns` of the prepared lines with non-null keys.

    Columns are pruned before deduplication, which is the only shuffle of the full table.
    """
    raw_lines = read_table(spark, data_dir, "retail_lines")
    raw_lines = raw_lines.select("row_id", "order_date", *keys, *columns)
    return prepare_lines(drop_null_keys(raw_lines, keys), identity="row_id")


def with_calendar_columns(lines: DataFrame) -> DataFrame:
    """Add the order's year, quarter, month, month name, ISO week, day name and season."""
    aliases = {"year": "order_year", "quarter": "order_quarter", "month": "order_month"}
    fields = calendar_fields(F.col("order_date"))
    return lines.withColumns(
        {aliases.get(name, name): field for name, field in fields.items()}
    )


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate prepared lines by day, region, category and sub-category, then checkpoint.

    This small table can replace the order lines in any query that only sums sales by these columns.
    """
    amount = nan_to_null(lines, "sales_amount")
    daily_sales = lines.groupBy("order_date", *DIMENSIONS, *SUB_CATEGORY_KEY).agg(
        total(amount).alias("sales_amount"),
        F.count("*").alias("n_lines"),
        F.count(amount).alias("n_amounts"),
        *([total("profit").alias("profit")] if "profit" in lines.columns else []),
    )
    return materialize(daily_sales)


def aggregate_sales(
    lines: DataFrame, grain: TimeGrain, keys: Sequence[str] = (), fill: bool = True
) -> DataFrame:
    """Sum sales by key and order period, from prepared lines or `aggregate_daily_sales` output."""
    if "n_amounts" not in lines.columns:
        return resample(lines, "order_date", "sales_amount", grain, keys, fill)
    daily_sales = lines.select(
        *keys, "order_date", "sales_amount", "n_lines", "n_amounts"
    )
    series = drop_null_keys(daily_sales, keys).toDF(
        *keys, "period", "value", "n_rows", "n_values"
    )
    return roll_up(series, grain, keys, fill)


def read_sales_series(
    spark: SparkSession,
    data_dir: str,
    grain: TimeGrain,
    keys: Sequence[str] = (),
    fill: bool = True,
) -> DataFrame:
    """Read the stored order lines and apply `aggregate_sales`."""
    return aggregate_sales(
        read_order_lines(spark, data_dir, "sales_amount", keys=keys), grain, keys, fill
    )


def read_monthly_histories(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    min_months: int,
    output: str | None,
) -> DataFrame:
    """Return packed monthly series of at least `min_months`; list the rest in `skipped_series`."""
    packed_series = materialize(
        pack_series(read_sales_series(spark, data_dir, MONTH, keys), keys)
    )
    is_short = F.col("n_periods") < min_months
    skipped = packed_series.filter(is_short).select(
        *keys, n_months(), F.lit(min_months).alias("n_needed")
    )
    open_store(spark, output, "short-series").publish(skipped_series=skipped)
    return packed_series.filter(~is_short)


def read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order lines and parse their dates, for queries that are unaffected by duplicates."""
    return parse_dates(read_table(spark, data_dir, "retail_lines"))


def sales_agg_exprs() -> list[Column]:
    """Return aggregate expressions for prepared lines: date range, count and exact sales total."""
    return [
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count("*").alias("n_lines"),
        total("sales_amount").alias("total_sales"),
    ]


def avg_order_value() -> Column:
    """Return `total_sales` divided by `n_orders`, or 0 if there are no orders."""
    return safe_divide(F.col("total_sales"), F.col("n_orders"), otherwise=0).alias(
        "avg_order_value"
    )


def shipping_days() -> Column:
    """Return days from order to shipment: negative if shipped earlier, null without a ship date."""
    return days_between(F.col("order_date"), F.col("ship_date")).alias("shipping_days")


# Aliases that map series table columns to their retail report names.


def total_sales(value_column: str = "value") -> Column:
    return F.col(value_column).cast("double").alias("total_sales")


def week_end() -> Column:
    return F.col("period").alias("week_end")


def month_start() -> Column:
    return F.col("period").alias("month_start")


def month_end() -> Column:
    return F.last_day("period").alias("month_end")


def n_months() -> Column:
    return F.col("n_periods").alias("n_months")


def n_weeks() -> Column:
    return F.col("n_periods").alias("n_weeks")
