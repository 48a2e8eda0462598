"""Streaming sales aggregates that handle out-of-order and arbitrarily late order lines.

There is no watermark, because late data must not be dropped. Streaming state is used only for
deduplication. Each micro-batch is aggregated independently and added to the stored totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import WEEK
from tallycast.functions.numbers import safe_divide, total
from tallycast.operators.aggregates import drop_null_keys
from tallycast.operators.anomalies import detect_zscore_anomalies
from tallycast.operators.reshaping import union_by_name
from tallycast.operators.series import resample
from tallycast.plans.retail.lines import PRODUCT_KEY, parse_dates, total_sales, week_end
from tallycast.sources.store import TableStore, Update, open_store
from tallycast.sources.tables import stream_table
from tallycast.streaming.batches import cached, deduplicate_stream, run_to_completion

REGION_KEY = ("sales_region",)
BATCHES_PER_COMPACTION = 16

STORED_AMOUNT_TYPE = "decimal(28,4)"
"""Totals are stored as exact decimals, so batch order and boundaries cannot affect them."""


def _stream_order_lines(
    spark: SparkSession, data_dir: str, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    raw_lines = stream_table(spark, data_dir, "retail_lines")
    lines = parse_dates(
        raw_lines.select("row_id", "order_date", "sales_amount", *keys, *extra_cols)
    )
    return drop_null_keys(lines, [*keys, "order_date"])


def _sum_weekly_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "week_end").agg(
        F.sum("n_lines").alias("n_lines"),
        total("total_sales").cast(STORED_AMOUNT_TYPE).alias("total_sales"),
    )


def _compute_weekly_deltas(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    line_metrics = lines.select(
        *keys,
        WEEK.label(F.col("order_date")).alias("week_end"),
        F.lit(1).alias("n_lines"),
        F.col("sales_amount").alias("total_sales"),
    )
    return _sum_weekly_totals(line_metrics, keys)


def _upsert_product_weeks(update: Update, lines: DataFrame) -> None:
    """Append weekly deltas, compacting into month partitions initially and then periodically."""
    deltas = _compute_weekly_deltas(lines, PRODUCT_KEY)
    pending_batches = update.notes.get("batches_since_fold", BATCHES_PER_COMPACTION) + 1
    if pending_batches < BATCHES_PER_COMPACTION:
        update.append("weekly_changes", deltas)
        update.notes["batches_since_fold"] = pending_batches
        return
    if "weekly_changes" in update.table_names:
        deltas = deltas.unionByName(update.read("weekly_changes"))
        update.clear("weekly_changes")
    with cached(deltas):
        update.merge(
            "weekly_sales",
            deltas,
            lambda df: _sum_weekly_totals(df, PRODUCT_KEY),
            "week_end",
        )
    update.notes["batches_since_fold"] = 0


def read_current_weekly_sales(store: TableStore) -> DataFrame:
    """Read the output of `stream_weekly_sales`: `weekly_sales` plus pending `weekly_changes`."""
    weekly_sales = store.read("weekly_sales")
    if store.notes.get("batches_since_fold"):
        weekly_sales = _sum_weekly_totals(
            weekly_sales.unionByName(store.read("weekly_changes")), PRODUCT_KEY
        )
    return weekly_sales.withColumn("total_sales", total_sales("total_sales"))


def stream_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly sales per product. Late-arriving lines count toward their order week.

    Each micro-batch appends one delta per affected product and week to `weekly_changes`, and every
    sixteenth compacts them into `weekly_sales`. `read_current_weekly_sales` merges the two on read.
    """
    lines = deduplicate_stream(
        _stream_order_lines(spark, data_dir, PRODUCT_KEY), ["row_id"]
    )
    store = run_to_completion(
        lines, open_store(spark, output, "weekly-sales"), _upsert_product_weeks, every
    )
    return read_current_weekly_sales(store)


def _update_alerts(update: Update, lines: DataFrame) -> None:
    deltas = _compute_weekly_deltas(lines, REGION_KEY)
    update.merge("region_weeks", deltas, lambda df: _sum_weekly_totals(df, REGION_KEY))
    weekly_sales = resample(
        update.read("region_weeks"), "week_end", "total_sales", WEEK, REGION_KEY
    )
    alerts = detect_zscore_anomalies(weekly_sales, REGION_KEY).filter("z_flag")
    update.replace(
        "alerts", alerts.select(*REGION_KEY, week_end(), total_sales(), "z_score")
    )


def stream_weekly_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly sales anomalies per region in `alerts`. Late data may update or retract them."""
    lines = deduplicate_stream(
        _stream_order_lines(spark, data_dir, REGION_KEY), ["row_id"]
    )
    store = run_to_completion(
        lines, open_store(spark, output, "weekly-alerts"), _update_alerts, every
    )
    return store.read("alerts")


def _sum_region_kpis(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*REGION_KEY).agg(
        total("n_lines").alias("n_lines"),
        total("total_sales").cast(STORED_AMOUNT_TYPE).alias("total_sales"),
        total("total_profit").cast(STORED_AMOUNT_TYPE).alias("total_profit"),
        total("n_orders").alias("n_orders"),
        safe_divide(total("total_sales"), total("n_orders"), otherwise=0).alias(
            "avg_order_value"
        ),
        F.max("last_date").alias("last_date"),
    )


def _update_region_kpis(update: Update, deltas: DataFrame) -> None:
    update.merge("region_kpis", _sum_region_kpis(deltas), _sum_region_kpis)


def stream_region_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `region_kpis`, counting each order once even if its lines span micro-batches."""
    lines = _stream_order_lines(spark, data_dir, REGION_KEY, "profit", "order_id")
    new_lines = deduplicate_stream(lines.drop("order_id"), ["row_id"]).select(
        *REGION_KEY,
        F.lit(1).alias("n_lines"),
        F.col("sales_amount").alias("total_sales"),
        F.col("profit").alias("total_profit"),
        F.col("order_date").alias("last_date"),
    )
    orders = drop_null_keys(lines, ["order_id"]).select(*REGION_KEY, "order_id")
    new_orders = deduplicate_stream(orders, orders.columns).select(
        *REGION_KEY, F.lit(1).alias("n_orders")
    )
    deltas = union_by_name([new_lines, new_orders])
    store = run_to_completion(
        deltas, open_store(spark, output, "region-kpis"), _update_region_kpis, every
    )
    amount_cols = {
        name: F.col(name).cast("double") for name in ("total_sales", "total_profit")
    }
    return store.read("region_kpis").withColumns(amount_cols)
