"""Test that high-cardinality IDs and amounts are aggregated in small partitions, using synthetic data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators import aggregates, ordering, profiling
from tallycast.plans.quality import profiles
from tallycast.plans.quality import sql as quality_sql
from tallycast.plans.retail import dashboard, sales, sql
from tallycast.plans.retail.lines import read_parsed_lines
from tallycast.runtime import materialize
from tallycast.sources.tables import SCHEMAS, read_table, table_path
from tests.helpers import assert_matches_sql
from tests.test_scale import get_executed_plan

N_LINES = 900_000
N_REPEATS = 1000


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write lines with mostly unique order IDs and amounts; 20% share one value and some are null."""
    n = F.col("id") % N_LINES
    skewed_value = F.when(n % 5 == 0, 0).when((n % 101 > 0) & (n > 9), n)
    lines_df = spark.range(N_LINES + N_REPEATS).select(
        n.alias("row_id"),
        F.md5(skewed_value.cast("string")).alias("order_id"),
        F.format_string("1/%d/%d", n % 13, 2020 + n % 3).alias("order_date"),
        F.when(n % 5 == 0, 1).when(n < 9, 99).when(n % 7 > 0, n % 7).alias("store_id"),
        (skewed_value / 8).cast("decimal(14,4)").alias("sales_amount"),
    )
    data_dir = str(tmp_path_factory.mktemp("large"))
    table_df = spark.createDataFrame([], SCHEMAS["retail_lines"])
    table_df = table_df.unionByName(lines_df, allowMissingColumns=True)
    table_df.write.parquet(table_path(data_dir, "retail_lines"), compression="none")
    return data_dir


def assert_repartitioned_by_key(df: DataFrame, key: str) -> None:
    """Assert that rows are shuffled by `key` into a fixed number of partitions before aggregation."""
    shuffle_pattern = rf"Exchange hashpartitioning\([^\n]*\b{key}#[^\n]*REPARTITION_BY_NUM(.*?)FileScan"
    shuffle_match = re.search(shuffle_pattern, get_executed_plan(df), re.DOTALL)
    assert shuffle_match and "Aggregate" not in shuffle_match[1]


def test_duplicate_count_repartitions_by_row_id(spark, large_dir):
    shape_df = profiling.shape(read_table(spark, large_dir, "retail_lines"), "row_id")
    assert_repartitioned_by_key(shape_df, "row_id")
    assert shape_df.select("n_rows", "n_duplicates").first() == (
        N_LINES + N_REPEATS,
        N_REPEATS,
    )


def test_high_cardinality_column_summary_repartitions_by_value(
    spark, large_dir, monkeypatch
):
    range_dfs = []
    monkeypatch.setattr(
        ordering, "materialize", lambda df: range_dfs.append(df) or materialize(df)
    )
    summary_df = profiles.retail_column_summary(spark, large_dir)
    assert_repartitioned_by_key(summary_df, "value")
    assert_repartitioned_by_key(range_dfs[0].groupBy("_range").sum("copies"), "value")
    assert re.search(
        r"hashpartitioning\(_stretch.*REPARTITION_BY_NUM", get_executed_plan(summary_df)
    )
    assert_matches_sql(summary_df, quality_sql.RETAIL_COLUMN_SUMMARY, large_dir)


def test_order_count_per_period_repartitions_by_order_id(spark, large_dir):
    order_counts_df = aggregates.count_distinct_by_period(
        read_parsed_lines(spark, large_dir), "order_date", "order_id"
    )
    assert_repartitioned_by_key(order_counts_df, "order_id")
    overview_df = dashboard.dashboard_overview(spark, large_dir)
    assert_matches_sql(overview_df, sql.DASHBOARD_OVERVIEW, large_dir)


def test_order_count_per_store_repartitions_by_order_id(spark, large_dir):
    kpi_cards_df = sales.store_kpi_cards(spark, large_dir)
    assert_repartitioned_by_key(kpi_cards_df, "order_id")
    assert_matches_sql(kpi_cards_df, sql.STORE_KPI_CARDS, large_dir)
