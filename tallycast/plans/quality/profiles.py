"""Profiling jobs for raw tables and uploads. All rows are counted, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import get_columns_by_category
from tallycast.operators import profiling
from tallycast.operators.aggregates import drop_null_keys
from tallycast.operators.distributions import approximate_quartiles
from tallycast.operators.reshaping import union_with_tag
from tallycast.plans.retail.lines import DATE_COLUMNS, ID_COLUMNS
from tallycast.sources import uploads
from tallycast.sources.tables import IDENTITY_COLUMNS, read_table


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, column counts by type and duplicate row count of each analysis input."""
    shapes = {
        name: profiling.shape(read_table(spark, data_dir, name, as_stored=True), id_col)
        for name, id_col in IDENTITY_COLUMNS.items()
    }
    return union_with_tag("table_name", shapes)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input column's type category and missing values, ranked by most missing."""
    profiles = {
        name: profiling.profile_columns(
            read_table(spark, data_dir, name, as_stored=True)
        )
        for name in IDENTITY_COLUMNS
    }
    return union_with_tag("table_name", profiles).drop("column_type")


def retail_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order lines: distinct counts and modes for text, exact statistics for amounts."""
    return profiling.describe_all(
        read_table(spark, data_dir, "retail_lines"), exclude=ID_COLUMNS
    )


def approx_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and top values of order line text columns without shuffling them."""
    lines_df = read_table(spark, data_dir, "retail_lines")
    return profiling.approximate_text_summary(
        lines_df, get_columns_by_category(lines_df, "text")
    )


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate `sales_amount` quartiles per sub-category in a single pass."""
    lines_df = drop_null_keys(
        read_table(spark, data_dir, "retail_lines"), ["sub_category", "sales_amount"]
    )
    return approximate_quartiles(lines_df, "sales_amount", ["sub_category"])


def sales_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that order and ship dates parse as day-first, and report the first invalid value.

    Use `retail.lines.prepare_lines_strict` to raise an error when validation fails.
    """
    lines_df = read_table(spark, data_dir, "retail_lines")
    return profiling.validate_dates(lines_df, DATE_COLUMNS, "row_id")


def _read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded_text = uploads.decode_upload(F.col("dataset") == "retail")
    return uploads.split_records(
        read_table(spark, data_dir, "csv_uploads"), decoded_text, ["dataset"]
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded dataset's columns, non-null counts and narrowest types from all records."""
    return uploads.infer_columns(_read_upload_records(spark, data_dir), ["dataset"])


def upload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and columns per uploaded dataset, including datasets no job loads."""
    records_df = _read_upload_records(spark, data_dir)
    return records_df.groupBy("dataset").agg(
        F.count_if(F.col("record_number") == 0).alias("n_files"),
        F.count_if(F.col("record_number") > 0).alias("n_records"),
        F.count_if(F.size("fields") != F.size("header")).alias("n_malformed"),
        F.zeroifnull(F.max(F.array_size("header"))).alias("n_columns"),
    )
