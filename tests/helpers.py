"""Helpers for collecting results and comparing them with independently computed references."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallycast.plans.retail import sql as retail_sql
from tallycast.runtime import create_local_df
from tests.datasets import month


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the input tables as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def sql_to_pandas(sql: str, data_dir: str, *sort_cols: str) -> pd.DataFrame:
    return (
        run_sql(sql, data_dir)
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""

    def sort_key(row: Sequence) -> tuple:
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_timestamp(
            field.type
        ), f"{field}, {expected_field}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def make_monthly_series(
    spark: SparkSession, histories: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build a DataFrame with one monthly time series per key, each starting in January 2020."""
    rows = [
        (key, month(index), float(value))
        for key, values in histories.items()
        for index, value in enumerate(values)
    ]
    return create_local_df(spark, rows, "key string, period date, value double")


def query_sales_histories(
    data_dir: str, key_col: str, period: str
) -> dict[object, np.ndarray]:
    """Query DuckDB for gap-filled sales per key. Pass `everything` as `key_col` for the grand total."""
    source = "(SELECT *, 0 AS everything FROM lines)"
    sql = f"""WITH {retail_sql.LINES_CTE}, {retail_sql.sales_series_sql(key_col, period, source)}
        SELECT {key_col}, list(total::DOUBLE ORDER BY period) FROM series GROUP BY ALL"""
    return {key: np.array(totals) for key, totals in to_tuples(run_sql(sql, data_dir))}
