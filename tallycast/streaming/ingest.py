"""Streaming ingestion of retail CSV uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.runtime import run_concurrently
from tallycast.sources import uploads
from tallycast.sources.store import Update, collect_distinct_months, open_store
from tallycast.sources.tables import stream_table
from tallycast.streaming.batches import cached, run_to_completion

UPLOAD_KEY = ("upload_id", "file_name")


def build_upload_ledger(records: DataFrame) -> DataFrame:
    """Return record counts by outcome and the accepted date range per upload, even if empty."""
    outcome = F.col("outcome")
    accepted_date = F.when(outcome == "accepted", F.col("order_date"))
    return records.groupBy(*UPLOAD_KEY).agg(
        F.count_if(outcome != "header").alias("n_records"),
        F.count_if(outcome == "malformed").alias("n_malformed"),
        F.count_if(outcome == "undated").alias("n_undated"),
        F.count_if(outcome == "accepted").alias("n_accepted"),
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )


def _append_new_lines(update: Update, records: DataFrame) -> None:
    lines = uploads.get_accepted_lines(records)
    if "lines" in update.table_names:
        # Duplicates share an order date. Distinct dates are low-cardinality, so safe to broadcast.
        batch_dates = F.broadcast(records.select("order_date").distinct())
        stored = update.read("lines", collect_distinct_months(records, "order_date"))
        lines = lines.subtract(
            stored.join(batch_dates, "order_date", "left_semi").select(*lines.columns)
        )
    update.append("lines", lines, by_month_of="order_date")


def _ingest_batch(update: Update, files: DataFrame) -> None:
    raw_records = uploads.split_records(
        files, uploads.decode_upload(is_latin_1=F.lit(True)), UPLOAD_KEY
    )
    with cached(uploads.parse_retail_records(raw_records, keep=UPLOAD_KEY)) as records:
        # Write the ledger first to populate the cache, so the files are parsed only once.
        update.append("ledger", build_upload_ledger(records))
        run_concurrently(
            update.spark,
            lambda: _append_new_lines(update, records),
            lambda: update.append("quarantine", uploads.get_rejected_records(records)),
        )


def stream_upload_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming retail uploads and return the `ledger` table, with one row per upload.

    Accepted records are deduplicated and appended to `lines`; rejected records go to
    `quarantine`. All three tables are committed together.
    """
    files = stream_table(spark, data_dir, "csv_uploads").filter(
        F.col("dataset") == "retail"
    )
    store = run_to_completion(
        files, open_store(spark, output, "upload-ingest"), _ingest_batch, every
    )
    return store.read("ledger")
