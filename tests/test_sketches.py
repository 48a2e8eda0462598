"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallycast.operators.profiling import approximate_text_summary
from tallycast.plans.quality import profiles
from tallycast.plans.quality.sql import RETAIL_TEXT_COLUMNS
from tallycast.plans.retail import sales
from tallycast.plans.retail.sql import LINES_CTE
from tests.helpers import run_sql, to_tuples


def test_order_counts(spark, any_dir):
    exact_sql = f"""WITH {LINES_CTE}
        SELECT sales_region, period, min(order_date), max(order_date), count(DISTINCT order_id)
        FROM (
            SELECT *,
                unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
            FROM lines WHERE sales_region IS NOT NULL AND order_id IS NOT NULL
        ) GROUP BY ALL"""
    expected = {row[:4]: row[4] for row in to_tuples(run_sql(exact_sql, any_dir))}
    actual = {
        row[:4]: row[4] for row in to_tuples(sales.approx_order_counts(spark, any_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_sales_quartiles(spark, any_dir):
    exact_sql = """SELECT sub_category, list(sales_amount::DOUBLE ORDER BY sales_amount)
        FROM retail_lines WHERE sub_category IS NOT NULL AND sales_amount IS NOT NULL
        GROUP BY ALL"""
    amounts = dict(to_tuples(run_sql(exact_sql, any_dir)))
    actual = to_tuples(profiles.approx_sales_quartiles(spark, any_dir))
    assert len(actual) == len(amounts)
    for sub_category, count, min_value, *quartiles, max_value in actual:
        values = amounts[sub_category]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((probability - 0.001) * count), 1)
            max_rank = min(math.ceil((probability + 0.001) * count) + 1, count)
            assert values[min_rank - 1] <= quartile <= values[max_rank - 1]


def assert_profile_within_tolerance(row, values: list) -> None:
    counts = Counter(value for value in values if value is not None)
    assert row.n_values == counts.total()
    assert row.approx_distinct == pytest.approx(len(counts), rel=0.05)
    if not counts:
        assert (row.top_value, row.approx_top_count) == (None, None)
        return
    tolerance = 0.001 * row.n_values
    assert counts[row.top_value] >= max(max(counts.values()) - tolerance, 1)
    assert abs(row.approx_top_count - counts[row.top_value]) <= tolerance


def test_text_profile(spark, any_dir):
    lines = run_sql("SELECT * FROM retail_lines", any_dir)
    rows = profiles.approx_text_profile(spark, any_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(RETAIL_TEXT_COLUMNS)
    for row in rows:
        assert_profile_within_tolerance(row, lines[row.column_name].to_pylist())


def test_text_profile_when_cardinality_exceeds_sketch_capacity(spark):
    text = F.col("id").cast("string")
    df = spark.range(300_000).select(
        text.alias("unique"),
        F.when(F.col("id") % 200 == 7, "").otherwise(text).alias("one_common"),
    )
    arrow_table = df.toArrow()
    for row in approximate_text_summary(df, df.columns).collect():
        assert_profile_within_tolerance(row, arrow_table[row.column_name].to_pylist())
