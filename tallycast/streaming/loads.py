"""Tables maintained by incremental batch loads."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import MONTH
from tallycast.functions.numbers import total
from tallycast.operators.aggregates import drop_null_keys
from tallycast.plans.retail.lines import STORE_KEY, prepare_lines, total_sales
from tallycast.plans.retail.targets import latest_revisions, drop_withdrawn_plans
from tallycast.runtime import materialize
from tallycast.sources.store import TableStore, collect_distinct_months, open_store
from tallycast.sources.tables import read_table
from tallycast.streaming.sales import STORED_AMOUNT_TYPE

Span = tuple[int, int]


def split_into_spans(df: DataFrame, column: Column, num_spans: int) -> Iterator[Span]:
    """Split the range of an integer column into `num_spans` half-open `[start, end)` spans."""
    min_value, max_value = df.agg(
        F.zeroifnull(F.min(column)), F.zeroifnull(F.max(column))
    ).first()
    return pairwise(
        min_value + (max_value + 1 - min_value) * i // num_spans
        for i in range(num_spans + 1)
    )


def _is_recorded_in(spans: Iterable[Span]) -> Column:
    def is_in_span(start: int, end: int) -> Column:
        first_ts, last_ts = (
            F.timestamp_micros(F.lit(micros)) for micros in (start, end - 1)
        )
        return F.col("recorded_at").between(first_ts, last_ts)

    return reduce(or_, (is_in_span(*span) for span in spans), F.lit(False))


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans so the list does not grow with every load."""
    merged = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _sum_monthly_totals(months: DataFrame) -> DataFrame:
    return months.groupBy(*STORE_KEY, "month_start").agg(
        F.sum("n_lines").alias("n_lines"),
        total("total_sales").cast(STORED_AMOUNT_TYPE).alias("total_sales"),
        F.max("last_recorded_at").alias("last_recorded_at"),
        F.bit_xor("id_digest").alias("id_digest"),
    )


def _aggregate_monthly_sales(raw_lines: DataFrame) -> DataFrame:
    """Aggregate raw lines by store and month, with a row ID checksum that merges across loads."""
    raw_lines = raw_lines.select(
        "row_id", *STORE_KEY, "order_date", "sales_amount", "recorded_at"
    )
    line_metrics = prepare_lines(
        drop_null_keys(raw_lines, STORE_KEY), identity="row_id"
    ).select(
        *STORE_KEY,
        MONTH.label(F.col("order_date")).alias("month_start"),
        F.lit(1).alias("n_lines"),
        F.col("sales_amount").alias("total_sales"),
        F.col("recorded_at").alias("last_recorded_at"),
        F.xxhash64("row_id").alias("id_digest"),
    )
    return _sum_monthly_totals(line_metrics)


def merge_sales_load(
    store: TableStore, raw_lines: DataFrame, start: int, end: int
) -> None:
    """Merge the lines recorded in `[start, end)` (Unix microseconds) into `monthly_sales`.

    Duplicates share a `recorded_at`, so they fall in the same load. Loaded spans are committed with
    the table and excluded from later loads, so loads are idempotent and may overlap or run in any
    order. Late-arriving lines within a loaded span are handled by `restate_changed_months`.
    """
    loaded_spans = _merge_spans(store.notes.get("finished_loads", []))
    updated_spans = _merge_spans([*loaded_spans, (start, end)])
    if updated_spans == loaded_spans:
        return
    new_lines = raw_lines.filter(
        _is_recorded_in([(start, end)]) & ~_is_recorded_in(loaded_spans)
    )
    with store.update() as update:
        update.merge(
            "monthly_sales",
            materialize(_aggregate_monthly_sales(new_lines)),
            _sum_monthly_totals,
            "month_start",
        )
        update.notes["finished_loads"] = updated_spans


def restate_changed_months(store: TableStore, raw_lines: DataFrame) -> None:
    """Recompute the months whose source lines have changed within the loaded spans.

    Changes are detected by comparing each month's row count and ID checksum, which scans the IDs
    and dates of all loaded spans. A late-arriving duplicate affects neither value.
    """
    if not (loaded_spans := store.notes.get("finished_loads")):
        return
    source_totals = _aggregate_monthly_sales(
        raw_lines.filter(_is_recorded_in(loaded_spans))
    )
    stored_totals = store.read("monthly_sales").withColumn("n_lines", -F.col("n_lines"))
    differences = source_totals.unionByName(stored_totals).groupBy("month_start")
    differences = differences.agg(
        F.sum("n_lines").alias("n"), F.bit_xor("id_digest").alias("ids")
    )
    if changed_months := collect_distinct_months(
        differences.filter("n != 0 OR ids != 0"), "month_start"
    ):
        restated = source_totals.filter(
            F.col("month_start").isin([f"{month}-01" for month in changed_months])
        )
        with store.update() as update:
            update.replace_months(
                "monthly_sales", restated, "month_start", changed_months
            )


def monthly_sales_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update per-store `monthly_sales` in `loads` batches, split by `recorded_at`.

    A late-arriving line restates its order month, even if it was recorded before the last run.
    Month partitions with no new lines are not rewritten.
    """
    raw_lines = read_table(spark, data_dir, "retail_lines")
    store = open_store(spark, output, "monthly-sales")
    restate_changed_months(store, raw_lines)
    for start, end in split_into_spans(raw_lines, F.unix_micros("recorded_at"), loads):
        merge_sales_load(store, raw_lines, start, end)
    monthly_sales = store.read("monthly_sales").drop("id_digest")
    return monthly_sales.withColumn("total_sales", total_sales("total_sales"))


def upsert_plan_revisions(store: TableStore, revisions: DataFrame) -> None:
    """Upsert revisions into `latest_revisions`. Loads are idempotent and order-independent.

    Withdrawals are kept as tombstones, so a late-arriving older revision cannot restore a plan.
    """
    with store.update() as update:
        update.merge("latest_revisions", revisions, latest_revisions, "plan_month")


def plan_revisions_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert all revisions in `loads` batches, in arrival order, and return the current plans."""
    revisions = read_table(spark, data_dir, "demand_plans")
    store = open_store(spark, output, "current-plans")
    for start, end in split_into_spans(revisions, F.col("plan_id"), loads):
        upsert_plan_revisions(
            store, revisions.filter(F.col("plan_id").between(start, end - 1))
        )
    return drop_withdrawn_plans(store.read("latest_revisions"))
