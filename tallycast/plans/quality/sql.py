"""Simple DuckDB reference queries for testing the profiling jobs that have exact results."""

from collections.abc import Iterable

from tallycast.plans.retail.sql import parse_date_sql

ANALYSIS_INPUTS = ("retail_lines", "house_listings", "employee_records")
RETAIL_TEXT_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "sales_region",
    "category",
    "sub_category",
    "product_name",
)


def union_all_sql(names: Iterable[str], query_template: str) -> str:
    """Substitute each name for `$name` in the template and combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(
        f"({query_template.replace('$name', name)})" for name in names
    )


NUMERIC_STATISTICS = """count($name) AS n_values, avg($name) AS mean_value,
    stddev_samp($name) AS std_value, min($name)::DOUBLE AS min_value,
    quantile_cont($name::DOUBLE, 0.25) AS q1, quantile_cont($name::DOUBLE, 0.5) AS median,
    quantile_cont($name::DOUBLE, 0.75) AS q3, max($name)::DOUBLE AS max_value"""

_COLUMN_METADATA = """
    SELECT column_name, row_number() OVER ()::INT AS column_position,
        CASE WHEN regexp_matches(column_type, 'INT|DECIMAL|DOUBLE|FLOAT') THEN 'numeric'
            WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'other' END AS column_kind
    FROM (DESCRIBE $name)"""

TABLE_SHAPES = union_all_sql(
    ANALYSIS_INPUTS,
    f"""
    SELECT '$name' AS table_name, (SELECT count(*) FROM $name) AS n_rows,
        count(*)::INT AS n_columns,
        count(*) FILTER (column_kind = 'numeric')::INT AS n_numeric,
        count(*) FILTER (column_kind = 'text')::INT AS n_text,
        (SELECT count(*) FROM (FROM $name EXCEPT ALL SELECT DISTINCT * FROM $name)) AS n_duplicates
    FROM ({_COLUMN_METADATA})""",
)

MISSING_VALUE_PROFILE = union_all_sql(
    ANALYSIS_INPUTS,
    f"""
    WITH counts AS (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $name)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present
    )
    SELECT '$name' AS table_name, column_name, column_position, column_kind, n_present,
        n_rows - n_present AS n_missing,
        100 * (n_rows - n_present) / nullif(n_rows, 0) AS missing_pct,
        row_number() OVER (ORDER BY n_present, column_position)::INT AS missing_rank
    FROM ({_COLUMN_METADATA}) JOIN counts USING (column_name)""",
)

_TEXT_STATISTICS = """
    SELECT '$name' AS column_name, coalesce(sum(copies), 0)::BIGINT AS n_values,
        count(*) AS n_distinct, first($name ORDER BY copies DESC, $name) AS top_value,
        max(copies) AS top_count
    FROM (SELECT $name, count(*) AS copies FROM retail_lines GROUP BY ALL)
    WHERE $name IS NOT NULL"""

_AMOUNT_STATISTICS = (
    f"SELECT '$name' AS column_name, {NUMERIC_STATISTICS} FROM retail_lines"
)

RETAIL_COLUMN_SUMMARY = f"""
({union_all_sql(RETAIL_TEXT_COLUMNS, _TEXT_STATISTICS)})
UNION ALL BY NAME
({union_all_sql(("sales_amount", "profit"), _AMOUNT_STATISTICS)})
"""

SALES_DATE_VALIDATION = union_all_sql(
    ("order_date", "ship_date"),
    f"""
    SELECT '$name' AS column_name, count(parsed) AS n_valid,
        count(*) FILTER (coalesce($name, '') = '') AS n_missing,
        count(*) FILTER (is_invalid) AS n_invalid, min(parsed) AS first_date,
        max(parsed) AS last_date, min(row_id) FILTER (is_invalid) AS first_invalid_row_id,
        arg_min($name, row_id) FILTER (is_invalid) AS first_invalid_text, n_invalid = 0 AS passes
    FROM (
        SELECT *, {parse_date_sql("$name")} AS parsed, parsed IS NULL AND $name <> '' AS is_invalid
        FROM retail_lines
    )""",
)
