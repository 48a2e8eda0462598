"""DuckDB batch queries that define the expected results of the incremental jobs."""

from tallycast.plans.retail.sql import (
    CURRENT_PLANS_CTE,
    KPI_EXPRS,
    LINES_CTE,
    ORDER_MONTH_START,
    ORDER_WEEK_END,
    weekly_anomalies_sql,
)

STREAM_WEEKLY_SALES = f"""
WITH {LINES_CTE}
SELECT product_id, {ORDER_WEEK_END} AS week_end, count(*) AS n_lines,
    sum(amount)::DOUBLE AS total_sales
FROM lines WHERE product_id IS NOT NULL GROUP BY ALL
"""

STREAM_WEEKLY_ALERTS = f"""
WITH {LINES_CTE}, {weekly_anomalies_sql("sales_region")}
SELECT sales_region, period AS week_end, total::DOUBLE AS total_sales, z_score FROM unusual
"""

STREAM_REGION_KPIS = f"""
WITH {LINES_CTE}
SELECT * EXCLUDE (first_date)
FROM (SELECT sales_region, {KPI_EXPRS} FROM lines WHERE sales_region IS NOT NULL GROUP BY ALL)
"""

MONTHLY_SALES_INCREMENTAL_MERGE = f"""
WITH {LINES_CTE}
SELECT store_id, {ORDER_MONTH_START} AS month_start, count(*) AS n_lines,
    sum(amount)::DOUBLE AS total_sales, max(recorded_at) AS last_recorded_at
FROM lines WHERE store_id IS NOT NULL GROUP BY ALL
"""

PLAN_REVISIONS_UPSERT = f"""
WITH {CURRENT_PLANS_CTE}
SELECT store_id, category, plan_month, plan_id, planned_amount, issued_at FROM current_plans
"""
