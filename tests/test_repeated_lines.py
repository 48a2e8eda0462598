"""Large order line files are deduplicated in tasks of bounded size. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tallycast import runtime
from tallycast.operators import cleaning
from tallycast.plans.retail import dashboard, sales, study
from tallycast.plans.retail.lines import prepare_lines
from tallycast.sources.store import Update
from tests.helpers import assert_same_rows, to_tuples
from tests.test_scale import get_executed_plan


def lower_size_thresholds(monkeypatch) -> None:
    """Lower the size thresholds so that small files take the large-input code path."""
    monkeypatch.setattr(cleaning, "SMALL_INPUT_BYTES", 0, raising=False)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200, raising=False)


def assert_no_aggregation_before_shuffle(plan: str) -> None:
    pre_shuffle = re.search(
        r"Exchange hashpartitioning\(row_id(.*?)FileScan", plan, re.DOTALL
    )
    assert "Aggregate" not in pre_shuffle[1]


@pytest.fixture
def published(monkeypatch) -> dict:
    """Capture the latest DataFrame written to each table, keyed by table name."""
    tables, original_replace = {}, Update.replace

    def spy_replace(update, name, df, *options):
        tables[name] = df
        return original_replace(update, name, df, *options)

    monkeypatch.setattr(Update, "replace", spy_replace)
    return tables


@pytest.mark.parametrize("n_rows", [600_000, 3_000_000])
def test_partition_size_is_bounded_for_large_tables_and_hot_keys(
    spark, tmp_path, n_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    n_duplicates = 400_000
    path = str(tmp_path / "100% of the lines")
    row_id = F.when(F.col("id") < n_rows + 1000, F.col("id") % n_rows).otherwise(7)
    session.range(n_rows + 1000 + n_duplicates).select(
        row_id.alias("row_id"),
        F.lit("1/2/2021").alias("order_date"),
        F.when(row_id % 50 > 0, F.md5(row_id.cast("string"))).alias("order_id"),
    ).write.parquet(path, compression="none")
    lines = prepare_lines(session.read.parquet(path), identity="row_id")
    aggs = F.count("*").alias("n"), F.sum("row_id").alias("ids")
    partition_stats = lines.groupBy(F.spark_partition_id()).agg(*aggs).collect()
    assert sum(row.n for row in partition_stats) == n_rows
    assert sum(row.ids for row in partition_stats) == n_rows * (n_rows - 1) // 2
    assert max(row.n for row in partition_stats) < 300_000
    assert (1, 7) in [(row.n, row.ids) for row in partition_stats]


@pytest.mark.parametrize(
    "job",
    [
        sales.sales_calendar_profile,
        study.demand_study,
        dashboard.dashboard_refresh,
    ],
)
def test_published_lines_are_deduplicated_after_shuffle(
    spark, awkward_dir, monkeypatch, published, job
):
    expected = to_tuples(job(spark, awkward_dir))
    expected_lines = to_tuples(published["lines"])
    lower_size_thresholds(monkeypatch)
    assert_same_rows(to_tuples(job(spark, awkward_dir)), expected)
    assert_same_rows(to_tuples(published["lines"]), expected_lines)
    assert_no_aggregation_before_shuffle(get_executed_plan(published["lines"]))


def test_store_kpi_cards_deduplicate_lines_after_shuffle(
    spark, awkward_dir, monkeypatch
):
    expected = to_tuples(sales.store_kpi_cards(spark, awkward_dir))
    lower_size_thresholds(monkeypatch)
    cards = sales.store_kpi_cards(spark, awkward_dir)
    assert_no_aggregation_before_shuffle(get_executed_plan(cards))
    assert_same_rows(to_tuples(cards), expected)
