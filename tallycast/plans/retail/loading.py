"""Ingest retail exports into a single order lines table and publish the dashboard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.reshaping import union_with_tag
from tallycast.plans.retail.dashboard import publish_pages
from tallycast.runtime import materialize
from tallycast.sources import uploads
from tallycast.sources.csv import LATIN_1, column_name, read_records
from tallycast.sources.store import TableStore, Update, open_store

OPTIONAL_HEADERS = ("Order ID", "Profit")


def _publish_lines(update: Update, records: DataFrame) -> DataFrame:
    parsed = uploads.parse_retail_records(records, keep=["file_name"])
    lines = uploads.get_accepted_lines(parsed).withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
        }
    )
    return update.replace_all(
        lines=lines, quarantine=uploads.get_rejected_records(parsed)
    )["lines"]


def load_exports(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Load a directory of Latin-1 CSV files and return deduplicated lines with valid order dates.

    Columns are matched by header, so files may omit some, such as Order ID or Profit. Writes the
    `lines` table and a `quarantine` table with each rejected record, its file and the reason.
    Ingesting the same file twice leaves `lines` unchanged.
    """
    with open_store(spark, output, "retail-load").update() as update:
        return _publish_lines(update, read_records(spark, input_dir, LATIN_1))


def read_dashboard_metrics(store: TableStore) -> DataFrame:
    """Union the published dashboard tables into one schema keyed by table_name, segment and item."""

    def read_metrics(
        table_name: str, segment: Column, item: Column, *metrics: str
    ) -> tuple[str, DataFrame]:
        df = store.read(table_name)
        df = df.filter("n_lines > 0") if table_name == "kpis" else df
        key_columns = segment.alias("segment"), item.cast("string").alias("item")
        return table_name, df.select(*key_columns, *metrics)

    def format_date(name: str) -> Column:
        return F.format_string(
            "%04d-%02d-%02d", F.year(name), F.month(name), F.day(name)
        )

    all_label = F.lit("all")
    sales_column = "total_sales"
    segment_label = F.concat_ws("=", "dimension", "segment")
    tables = [
        read_metrics("kpis", all_label, all_label, sales_column, "n_orders"),
        read_metrics("yearly", all_label, format_date("period_start"), sales_column),
        read_metrics("monthly", all_label, format_date("period_start"), sales_column),
        read_metrics(
            "breakdown", F.col("sales_region"), F.col("category"), sales_column
        ),
        read_metrics(
            "forecasts", segment_label, format_date("month_start"), "predicted"
        ),
        read_metrics(
            "weeks", all_label, format_date("week_end"), sales_column, "is_anomaly"
        ),
        read_metrics(
            "segments", F.col("sub_category"), all_label, sales_column, "cluster"
        ),
    ]
    return union_with_tag("table_name", dict(tables))


def _publish_dashboard(records: DataFrame, store: TableStore) -> DataFrame:
    header_checks = (
        F.bool_or(F.array_contains("header", header)) for header in OPTIONAL_HEADERS
    )
    header_found = dict(zip(OPTIONAL_HEADERS, records.agg(*header_checks).first()))
    missing_columns = [
        column_name(header) for header, found in header_found.items() if not found
    ]
    with store.update() as update:
        publish_pages(update, _publish_lines(update, records).drop(*missing_columns))
    return read_dashboard_metrics(store)


def dashboard_from_csv(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Load a directory of Latin-1 CSV files, publish all dashboard tables and return their metrics.

    The `load_exports` tables and the tables for all four pages are published atomically. If no
    file has order IDs, each line counts as an order.
    """
    records = read_records(spark, input_dir, LATIN_1)
    return _publish_dashboard(records, open_store(spark, output, "dashboard"))


def dashboard_from_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like `dashboard_from_csv`, but read the retail files stored in the uploads table."""
    records = materialize(uploads.read_stored_records(spark, data_dir, "retail"))
    return _publish_dashboard(records, open_store(spark, output, "dashboard"))
