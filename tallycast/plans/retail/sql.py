"""Reference DuckDB queries used to test the retail jobs that have exact results."""


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a d/M/yyyy string as a date, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND NOT ends_with({column}, '0000') THEN try_strptime({column}, '%d/%m/%Y')::DATE END"""


LINES_CTE = f"""
lines AS (
    SELECT * REPLACE ({parse_date_sql("order_date")} AS order_date,
            {parse_date_sql("ship_date")} AS ship_date),
        coalesce(sales_amount, 0) AS amount
    FROM (SELECT DISTINCT * FROM retail_lines)
    WHERE {parse_date_sql("order_date")} IS NOT NULL
)"""

ORDER_MONTH_START = "date_trunc('month', order_date)::DATE"
ORDER_WEEK_END = "order_date + (7 - isodow(order_date))::INT"


def sales_series_sql(
    keys: str, period: str = ORDER_MONTH_START, source: str = "lines"
) -> str:
    """Return CTEs for sales per key and period (`observed`) and the gap-filled `series`."""
    interval = "1 MONTH" if period == ORDER_MONTH_START else "7 DAY"
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""
observed AS (
    SELECT {keys}, {period} AS period, sum(amount) AS total, count(*) AS n_lines
    FROM {source} WHERE {keys_not_null} GROUP BY ALL
),
calendar AS (
    SELECT {keys},
        unnest(generate_series(min(period), max(period), INTERVAL {interval}))::DATE AS period
    FROM observed GROUP BY {keys}
),
series AS (
    SELECT {keys}, period, coalesce(total, 0) AS total, coalesce(n_lines, 0) AS n_lines,
        row_number() OVER (PARTITION BY {keys} ORDER BY period) AS place,
        count(*) OVER (PARTITION BY {keys}) AS n_periods
    FROM calendar LEFT JOIN observed USING ({keys}, period)
)"""


def weekly_anomalies_sql(key: str) -> str:
    """Return CTEs ending in `unusual`, the weeks whose absolute rolling z-score exceeds 2.

    The threshold check uses integer arithmetic to avoid floating-point error.
    """
    return f"""{sales_series_sql(key, ORDER_WEEK_END)},
windows AS (
    SELECT *, avg(total) OVER recent AS rolling_mean, stddev_samp(total) OVER recent AS rolling_std,
        sum(units) OVER recent AS s, sum(units * units) OVER recent AS q
    FROM (SELECT *, (total * 10000)::HUGEINT AS units FROM series)
    WINDOW recent AS (PARTITION BY {key} ORDER BY period ROWS 7 PRECEDING)
),
unusual AS (
    SELECT *, (total::DOUBLE - rolling_mean) / rolling_std AS z_score FROM windows
    WHERE place >= 8 AND 7 * (8 * units - s) * (8 * units - s) > 32 * (8 * q - s * s)
)"""


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties to even."""
    abs_numerator = f"abs({numerator})::HUGEINT"
    divisor = f"({denominator})::HUGEINT"
    is_tie_above_even = f"(2 * {abs_numerator}) % (4 * {divisor}) = {divisor}"
    return f"sign({numerator}) * ((2 * {abs_numerator} + {divisor}) // (2 * {divisor}) - ({is_tie_above_even})::INT)"


SALES_CALENDAR_ENRICHMENT = f"""
WITH {LINES_CTE}
SELECT row_id, order_date, ship_date, sales_amount, year(order_date)::INT AS order_year,
    quarter(order_date)::INT AS order_quarter, month(order_date)::INT AS order_month,
    monthname(order_date) AS month_name, week(order_date)::INT AS iso_week,
    dayname(order_date) AS day_name,
    CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(order_date) <= 5 THEN 'Spring'
        WHEN month(order_date) <= 8 THEN 'Summer' ELSE 'Autumn' END AS season,
    (ship_date - order_date)::INT AS shipping_days
FROM lines
"""

SALES_CALENDAR_PROFILE = f"""WITH {LINES_CTE}, fields AS (
    SELECT sales_region, category, sales_amount,
        year(order_date)::VARCHAR AS order_year, quarter(order_date)::VARCHAR AS order_quarter,
        monthname(order_date) AS month_name, weekofyear(order_date)::VARCHAR AS iso_week,
        dayname(order_date) AS day_name,
        ['Winter', 'Spring', 'Summer', 'Autumn'][month(order_date) % 12 // 3 + 1] AS season
    FROM lines WHERE sales_region IS NOT NULL AND category IS NOT NULL)
SELECT sales_region, category, calendar_field, field_value, count(*) AS n_lines,
    coalesce(sum(sales_amount), 0)::DOUBLE AS total_sales
FROM fields UNPIVOT (field_value FOR calendar_field
    IN (order_year, order_quarter, month_name, iso_week, day_name, season))
GROUP BY ALL"""

CATEGORY_REVENUE_RANKING = f"""
WITH {LINES_CTE}
SELECT category, sum(amount)::DOUBLE AS total_sales,
    row_number() OVER (ORDER BY sum(amount) DESC, category)::INT AS revenue_rank
FROM lines WHERE category IS NOT NULL GROUP BY category
"""

TOP_PRODUCTS = f"""
WITH {LINES_CTE}
SELECT sub_category,
    row_number() OVER (PARTITION BY sub_category ORDER BY sum(amount) DESC, product_id)::INT
        AS sales_rank,
    product_id, sum(amount)::DOUBLE AS total_sales
FROM lines WHERE sub_category IS NOT NULL AND product_id IS NOT NULL
GROUP BY sub_category, product_id QUALIFY sales_rank <= 10
"""

REGION_GROWTH_CONSISTENCY = f"""
WITH {LINES_CTE},
yearly AS (
    SELECT sales_region, year(order_date)::INT AS order_year, sum(amount)::DOUBLE AS total_sales
    FROM lines WHERE sales_region IS NOT NULL GROUP BY ALL
),
regions AS (
    SELECT sales_region, stddev_samp(total_sales ORDER BY order_year) AS yearly_std
    FROM yearly GROUP BY ALL
)
SELECT *, dense_rank() OVER (ORDER BY yearly_std NULLS LAST, sales_region)::INT AS consistency_rank
FROM yearly JOIN regions USING (sales_region)
"""

SHIPPING_DAYS_BY_REGION = f"""
WITH {LINES_CTE},
shipped AS (SELECT sales_region, ship_date - order_date AS delay FROM lines WHERE delay IS NOT NULL)
SELECT 'region' AS scope, sales_region, count(*) AS n_lines, avg(delay) AS mean_days
FROM shipped WHERE sales_region IS NOT NULL GROUP BY sales_region
UNION ALL
SELECT 'overall', 'all', count(*), avg(delay) FROM shipped
"""

SEASONALITY_MATRIX = f"""
WITH {LINES_CTE},
cells AS (
    SELECT month(order_date)::INT AS order_month, year(order_date)::INT AS order_year,
        sum(amount)::DOUBLE AS total_sales
    FROM lines GROUP BY ALL
),
grid AS (
    SELECT order_month, unnest((SELECT list(DISTINCT order_year) FROM cells)) AS order_year
    FROM (SELECT DISTINCT order_month FROM cells)
)
SELECT * FROM grid LEFT JOIN cells USING (order_month, order_year)
"""

STORE_KPI_CARDS = f"""
WITH {LINES_CTE},
stores AS (
    SELECT store_id, min(order_date) AS first_date, max(order_date) AS last_date,
        count(*) AS n_lines, sum(amount)::DOUBLE AS total_sales,
        count(DISTINCT order_id) AS n_orders, (sum(amount) * 10000)::HUGEINT AS units
    FROM lines WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT * EXCLUDE (units), coalesce(total_sales / nullif(n_orders, 0), 0) AS avg_order_value,
    format('${{:,}}', ({round_half_even_sql("units", "10000")})::BIGINT) AS sales_text,
    format('{{:,}}', n_orders) AS orders_text,
    format('${{:,}}', coalesce({round_half_even_sql("units", "10000 * nullif(n_orders, 0)")}, 0)::BIGINT)
        AS avg_order_text
FROM stores
"""

STORE_WEEKLY_SALES = f"""
WITH {LINES_CTE}, {sales_series_sql("store_id", ORDER_WEEK_END)}
SELECT store_id, period AS week_end, total::DOUBLE AS total_sales, n_lines FROM series
"""

PRODUCT_MONTHLY_SALES = f"""
WITH {LINES_CTE}, {sales_series_sql("product_id")}
SELECT product_id, last_day(period) AS month_end, total::DOUBLE AS total_sales,
    (total - lag(total) OVER (PARTITION BY product_id ORDER BY period))::DOUBLE AS sales_change
FROM series
"""

PRODUCT_RECENT_SALES = f"""
WITH {LINES_CTE}, {sales_series_sql("product_id")}
SELECT recent.product_id, recent.period AS month_start, recent.total::DOUBLE AS total_sales,
    earlier.total::DOUBLE AS year_before
FROM series AS recent LEFT JOIN series AS earlier
    ON earlier.product_id = recent.product_id AND earlier.place = recent.place - 12
WHERE recent.place > recent.n_periods - 3
"""

SEGMENT_MONTHLY_SERIES = f"""
WITH {LINES_CTE},
segment_lines AS (
    SELECT 'category' AS dimension, category AS segment, * FROM lines
    UNION ALL SELECT 'sales_region', sales_region, * FROM lines
),
{sales_series_sql("dimension, segment", source="segment_lines")}
SELECT dimension, segment, period AS month_start, total::DOUBLE AS total_sales FROM series
"""

STORE_FORECAST_CALENDAR = f"""
WITH {LINES_CTE}, {sales_series_sql("store_id")},
months AS (
    SELECT store_id, period, total,
        CASE WHEN place > n_periods - least(3, n_periods // 4) THEN 'test' ELSE 'train' END AS phase
    FROM series
    UNION ALL
    SELECT store_id, (period + to_months(unnest([1, 2, 3])))::DATE, NULL, 'future'
    FROM series WHERE place = n_periods
)
SELECT store_id, period AS month_start, last_day(period) AS month_end, phase,
    row_number() OVER (PARTITION BY store_id, phase ORDER BY period)::INT AS step,
    total::DOUBLE AS total_sales
FROM months
"""

_LAG_EXPRS = """total::DOUBLE AS total_sales, lag(total, 1) OVER in_order::DOUBLE AS lag_1,
    lag(total, 2) OVER in_order::DOUBLE AS lag_2, lag(total, 3) OVER in_order::DOUBLE AS lag_3"""

PRODUCT_LAG_FEATURES = f"""
WITH {LINES_CTE}, {sales_series_sql("product_id")}
SELECT product_id, period AS month_start, {_LAG_EXPRS},
    avg(total) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean,
    month(period)::INT AS month_number, quarter(period)::INT AS quarter_number
FROM series WINDOW in_order AS (PARTITION BY product_id ORDER BY period) QUALIFY place > 3
"""

STORE_SEASONAL_LAG_FEATURES = f"""
WITH {LINES_CTE}, {sales_series_sql("store_id")}
SELECT store_id, last_day(period) AS month_end, {_LAG_EXPRS},
    avg(total) OVER (in_order ROWS 2 PRECEDING) AS rolling_mean,
    month(period)::INT AS month_number, quarter(period)::INT AS quarter_number,
    [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0][month(period)] AS season_code,
    place > n_periods - 3 AS is_test
FROM series WINDOW in_order AS (PARTITION BY store_id ORDER BY period) QUALIFY place > 3
"""

STORE_SEASONAL_DECOMPOSITION = f"""
WITH {LINES_CTE}, {sales_series_sql("store_id")},
trends AS (
    SELECT *, month(period) AS calendar_month, CASE WHEN place BETWEEN 7 AND n_periods - 6 THEN (
        avg(total) OVER (in_order ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
        + avg(total) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2 END AS trend
    FROM series WHERE n_periods >= 24 WINDOW in_order AS (PARTITION BY store_id ORDER BY period)
),
seasons AS (
    SELECT store_id, calendar_month,
        avg(total - trend) - avg(avg(total - trend)) OVER (PARTITION BY store_id) AS seasonal
    FROM trends GROUP BY store_id, calendar_month
)
SELECT store_id, last_day(period) AS month_end, total::DOUBLE AS total_sales, trend, seasonal,
    total - trend - seasonal AS residual
FROM trends JOIN seasons USING (store_id, calendar_month)
"""

STORE_ZSCORE_ANOMALIES = f"""
WITH {LINES_CTE}, {weekly_anomalies_sql("store_id")}
SELECT store_id, period AS week_end, total::DOUBLE AS total_sales, rolling_mean, rolling_std,
    z_score, n_periods::INT AS n_weeks, count(*) OVER (PARTITION BY store_id)::INT AS n_anomalies
FROM unusual
"""

PRODUCT_DEMAND_FEATURES = f"""
WITH {LINES_CTE}, {sales_series_sql("product_id")},
volumes AS (
    SELECT product_id, sum(amount)::DOUBLE AS total_sales, avg(sales_amount) AS avg_line_value
    FROM lines GROUP BY ALL
),
years AS (
    SELECT product_id, count(*)::INT AS n_years, arg_min(total, order_year) AS first_total,
        arg_max(total, order_year) AS last_total
    FROM (
        SELECT product_id, year(period) AS order_year, sum(total) AS total
        FROM observed GROUP BY ALL
    ) GROUP BY ALL
),
months AS (
    SELECT product_id, count(*)::INT AS n_months, stddev_samp(total) AS volatility
    FROM observed GROUP BY ALL
)
SELECT product_id, total_sales, avg_line_value,
    CASE WHEN n_years > 1 AND first_total <> 0
        THEN 100 * (last_total - first_total)::DOUBLE / first_total::DOUBLE END AS growth_pct,
    volatility, n_years, n_months,
    avg_line_value + growth_pct + volatility IS NOT NULL AS is_complete
FROM volumes JOIN years USING (product_id) JOIN months USING (product_id)
"""

CURRENT_PLANS_CTE = """
current_plans AS (
    SELECT * FROM demand_plans
    QUALIFY planned_amount IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY store_id, category, plan_month ORDER BY issued_at DESC, plan_id DESC)
)"""

PLAN_ERRORS = f"""
WITH {LINES_CTE}, {sales_series_sql("store_id, category")}, {CURRENT_PLANS_CTE}
SELECT store_id, category, plan_month, total::DOUBLE AS actual, planned_amount::DOUBLE AS planned,
    (total - planned_amount)::DOUBLE AS error
FROM current_plans JOIN series USING (store_id, category)
WHERE plan_month BETWEEN period AND last_day(period)
"""

PLAN_ACCURACY = f"""
SELECT store_id, category, count(*)::INT AS n_months, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, 100 * avg(abs(error / nullif(actual, 0))) AS mape,
    count(*) FILTER (actual = 0)::INT AS n_zero_actuals
FROM ({PLAN_ERRORS}) GROUP BY ALL
"""

PLAN_TABLE_BY_CATEGORY = f"""
WITH {CURRENT_PLANS_CTE}
SELECT store_id, plan_month, max(planned_amount) FILTER (category = 'Furniture') AS furniture,
    max(planned_amount) FILTER (category = 'Office Supplies') AS office_supplies,
    max(planned_amount) FILTER (category = 'Technology') AS technology
FROM current_plans WHERE category IN ('Furniture', 'Office Supplies', 'Technology') GROUP BY ALL
"""

PLAN_GROWTH_LEADERS = f"""
WITH {CURRENT_PLANS_CTE},
changes AS (
    SELECT store_id, category, min(plan_month) AS first_month, max(plan_month) AS last_month,
        arg_max(planned_amount, plan_month) - arg_min(planned_amount, plan_month) AS change
    FROM current_plans
    WHERE plan_month IN (SELECT DISTINCT plan_month FROM demand_plans ORDER BY 1 DESC LIMIT 3)
    GROUP BY ALL
)
SELECT * EXCLUDE (change), change::DOUBLE AS growth,
    row_number() OVER (PARTITION BY store_id ORDER BY change DESC, category) = 1 AS is_strongest
FROM changes
"""

KPI_EXPRS = """count(row_id) AS n_lines, coalesce(sum(amount), 0)::DOUBLE AS total_sales,
    coalesce(sum(profit), 0)::DOUBLE AS total_profit, count(DISTINCT order_id) AS n_orders,
    coalesce(sum(amount)::DOUBLE / nullif(count(DISTINCT order_id), 0), 0) AS avg_order_value,
    min(order_date) AS first_date, max(order_date) AS last_date"""

DASHBOARD_OVERVIEW = f"""
WITH {LINES_CTE},
months AS (
    SELECT unnest(generate_series(min({ORDER_MONTH_START}), max(order_date), INTERVAL 1 MONTH))::DATE
        AS period
    FROM lines
)
SELECT 'all' AS grain, min(order_date) AS period_start, {KPI_EXPRS} FROM lines HAVING count(*) > 0
UNION ALL
SELECT 'year', date_trunc('year', order_date)::DATE AS period, {KPI_EXPRS} FROM lines GROUP BY period
UNION ALL
SELECT 'month', period, {KPI_EXPRS}
FROM months LEFT JOIN lines ON {ORDER_MONTH_START} = period GROUP BY period
"""

DASHBOARD_BREAKDOWN = f"""
WITH {LINES_CTE}
SELECT 'all' AS selection, sales_region, category, sum(amount)::DOUBLE AS total_sales FROM lines
WHERE sales_region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'chosen', sales_region, category, sum(amount)::DOUBLE FROM lines
WHERE sales_region IN ('West', 'East') AND category IN ('Furniture', 'Technology') GROUP BY ALL
"""

DASHBOARD_FILTER_OPTIONS = f"""
WITH {LINES_CTE}
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY option_value)::INT AS option_rank
FROM (
    SELECT 'category' AS dimension, category AS option_value FROM lines
    UNION SELECT 'sales_region', sales_region FROM lines
) WHERE option_value IS NOT NULL
"""
