"""The Parquet input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.sources.files import HadoopFileSystem

SCHEMAS = {
    "retail_lines": """
        row_id bigint, order_id string, order_date string, ship_date string, ship_mode string,
        store_id bigint, sales_region string, product_id bigint, category string,
        sub_category string, product_name string, sales_amount decimal(14,4),
        profit decimal(14,4), recorded_at timestamp""",
    "csv_uploads": """
        upload_id bigint, dataset string, file_name string, received_at timestamp,
        file_bytes binary""",
    "demand_plans": """
        plan_id bigint, store_id bigint, category string, plan_month date,
        planned_amount decimal(14,4), issued_at timestamp""",
    "house_listings": """
        listing_id bigint, price bigint, area bigint, bedrooms bigint, bathrooms bigint,
        stories bigint, mainroad string, guestroom string, basement string,
        hotwaterheating string, airconditioning string, parking bigint, prefarea string,
        furnishingstatus string""",
    "price_appraisals": """
        appraisal_id bigint, listing_id bigint, appraiser string, appraised_price bigint""",
    "employee_records": """
        employee_number bigint, age bigint, attrition string, business_travel string,
        department string, distance_from_home bigint, employee_count bigint, job_level bigint,
        job_role string, job_satisfaction bigint, monthly_income bigint, over18 string,
        overtime string, standard_hours bigint, work_life_balance bigint,
        years_at_company bigint""",
    "risk_ratings": """
        rating_id bigint, employee_number bigint, rater string, risk_score double""",
}

# Deduplication key per table: rows with the same value in this column are duplicates.
IDENTITY_COLUMNS = {
    "retail_lines": "row_id",
    "house_listings": "listing_id",
    "employee_records": "employee_number",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory.

    By default, the declared schema is used, which avoids a schema inference job. Set `as_stored`
    to use the files' own schema, for jobs that adapt to the available columns.
    """
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Read an input table as a file stream, with about `batch_bytes` per micro-batch."""
    path = table_path(data_dir, name)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)
