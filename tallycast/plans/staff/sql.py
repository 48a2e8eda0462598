"""DuckDB reference queries that tests use to verify the staff jobs with exact results."""

from tallycast.plans.houses.sql import indicators
from tallycast.plans.quality.sql import NUMERIC_STATISTICS, union_all_sql
from tallycast.plans.retail.sql import round_half_even_sql

NUMERIC_FEATURES = (
    "age",
    "distance_from_home",
    "job_level",
    "job_satisfaction",
    "monthly_income",
    "work_life_balance",
    "years_at_company",
)
TEXT_FEATURES = ("business_travel", "department", "job_role", "overtime")

_LABEL_EXPR = "CASE attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"

EMPLOYEE_NUMERIC_SUMMARY = union_all_sql(
    (*NUMERIC_FEATURES, "employee_count", "standard_hours"),
    f"SELECT '$name' AS column_name, {NUMERIC_STATISTICS} FROM employee_records",
)

EMPLOYEE_VALUE_COUNTS = union_all_sql(
    (*TEXT_FEATURES, "attrition", "over18"),
    f"""
    SELECT '$name' AS column_name, $name AS column_value, n_employees,
        ({round_half_even_sql("10000 * n_employees", "n_known")})::DOUBLE / 100 AS pct_of_known,
        ({round_half_even_sql("10000 * n_employees", "n_all")})::DOUBLE / 100 AS pct_of_all
    FROM (
        SELECT $name, count(*) AS n_employees, sum(count($name)) OVER () AS n_known,
            sum(count(*)) OVER () AS n_all
        FROM employee_records GROUP BY $name
    ) WHERE $name IS NOT NULL""",
)

ATTRITION_EXPLORATION = union_all_sql(
    ("department", "job_role", "work_life_balance"),
    """
    SELECT *, row_number() OVER (ORDER BY rate_pct DESC, group_value)::INT AS rate_rank
    FROM (
        SELECT '$name' AS dimension, $name::VARCHAR AS group_value,
            count(*) FILTER (attrition = 'Yes') AS n_left,
            count(*) FILTER (attrition = 'No') AS n_stayed, 100 * n_left / count(*) AS rate_pct
        FROM employee_records WHERE attrition IN ('Yes', 'No') AND $name IS NOT NULL GROUP BY $name
    )""",
)

ATTRITION_CROSSTAB = union_all_sql(
    ("department", "job_role"),
    """
    WITH used AS (SELECT * FROM employee_records WHERE $name IS NOT NULL AND attrition IS NOT NULL),
    grid AS (
        SELECT $name, unnest((SELECT list(DISTINCT attrition) FROM used)) AS attrition
        FROM (SELECT DISTINCT $name FROM used)
    )
    SELECT '$name' AS dimension, $name AS group_value, attrition,
        count(employee_number) AS n_employees
    FROM grid LEFT JOIN used USING ($name, attrition) GROUP BY ALL""",
)

ATTRITION_INCOME_TENURE_SUMMARY = union_all_sql(
    ("monthly_income", "years_at_company"),
    f"""
    SELECT attrition, '$name' AS measure, {NUMERIC_STATISTICS}
    FROM employee_records WHERE attrition IS NOT NULL GROUP BY attrition""",
)

INCOME_BOX_STATS = """
WITH boxes AS (
    SELECT attrition, count(*) AS n_values, quantile_cont(monthly_income, 0.25) AS q1,
        quantile_cont(monthly_income, 0.5) AS median, quantile_cont(monthly_income, 0.75) AS q3
    FROM employee_records WHERE monthly_income IS NOT NULL GROUP BY ALL
)
SELECT attrition, n_values, q1, median, q3,
    least(q1, min(monthly_income) FILTER (monthly_income >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(monthly_income) FILTER (monthly_income <= q3 + 1.5 * (q3 - q1)))
        AS whisker_high,
    count(*) FILTER (monthly_income NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
        AS n_outliers
FROM boxes JOIN employee_records USING (attrition) GROUP BY attrition, n_values, q1, median, q3
"""

_IMPUTED_NUMERIC_FEATURE = """
    SELECT employee_number, '$name' AS feature, coalesce($name, avg($name) OVER ()) AS raw_value
    FROM employee_records"""

ATTRITION_FEATURE_MATRIX = f"""
WITH features AS (
    {union_all_sql(NUMERIC_FEATURES, _IMPUTED_NUMERIC_FEATURE)}
    UNION ALL ({indicators("employee_records", "employee_number", TEXT_FEATURES)})
)
SELECT employee_number, feature, raw_value,
    CASE WHEN min(raw_value) OVER everyone = max(raw_value) OVER everyone THEN 0
        ELSE (raw_value - avg(raw_value) OVER everyone) / stddev_pop(raw_value) OVER everyone
    END AS scaled_value,
    {_LABEL_EXPR} AS label
FROM features JOIN employee_records USING (employee_number) WHERE raw_value IS NOT NULL
WINDOW everyone AS (PARTITION BY feature)
"""

ATTRITION_CLASS_WEIGHTS = f"""
SELECT employee_number, {_LABEL_EXPR} AS label,
    count(*) OVER () / (count(DISTINCT attrition) OVER () * count(*) OVER (PARTITION BY attrition))
        AS weight
FROM employee_records WHERE attrition IN ('Yes', 'No')
"""

_PAIRS_CTE = """
pairs AS (
    SELECT rater, risk_score, attrition AS actual, if(risk_score > 0.5, 'Yes', 'No') AS predicted
    FROM risk_ratings JOIN employee_records USING (employee_number)
    WHERE rater IS NOT NULL AND NOT isnan(risk_score) AND attrition IN ('Yes', 'No')
),
classes AS (
    SELECT rater, entry,
        coalesce(avg((actual = entry)::INT) FILTER (predicted = entry), 0) AS "precision",
        coalesce(avg((predicted = entry)::INT) FILTER (actual = entry), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (actual = entry) AS support, avg((actual = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest(['Yes', 'No']) AS entry FROM pairs) GROUP BY rater, entry
)"""

RISK_CONFUSION_MATRIX = f"""
WITH {_PAIRS_CTE},
grid AS (
    SELECT rater, unnest(['Yes', 'Yes', 'No', 'No']) AS actual,
        unnest(['Yes', 'No', 'Yes', 'No']) AS predicted
    FROM (SELECT DISTINCT rater FROM pairs)
)
SELECT rater, actual, predicted, count(risk_score) AS n_ratings
FROM grid LEFT JOIN pairs USING (rater, actual, predicted) GROUP BY ALL
"""

RISK_CLASSIFICATION_REPORT = f"""
WITH {_PAIRS_CTE}
SELECT * FROM classes
UNION ALL
SELECT rater, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, min(accuracy)
FROM classes GROUP BY rater
UNION ALL
SELECT rater, 'weighted', sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT,
    min(accuracy)
FROM classes GROUP BY rater
"""

RISK_ROC_CURVE = f"""
WITH {_PAIRS_CTE},
scores AS (
    SELECT rater, risk_score, count(*) FILTER (actual = 'Yes') AS leavers,
        count(*) FILTER (actual = 'No') AS stayers
    FROM pairs GROUP BY ALL
)
SELECT rater, row_number() OVER falling AS point, risk_score AS threshold,
    sum(leavers) OVER falling::BIGINT AS tp, sum(stayers) OVER falling::BIGINT AS fp,
    tp / nullif(sum(leavers) OVER (PARTITION BY rater), 0) AS tpr,
    fp / nullif(sum(stayers) OVER (PARTITION BY rater), 0) AS fpr
FROM scores WINDOW falling AS (PARTITION BY rater ORDER BY risk_score DESC)
"""

RISK_RATER_COMPARISON = f"""
WITH {_PAIRS_CTE},
ranks AS (
    SELECT rater, actual, rank() OVER (PARTITION BY rater ORDER BY risk_score)
        + (count(*) OVER (PARTITION BY rater, risk_score) - 1) / 2 AS mid_rank
    FROM pairs
),
rank_sums AS (
    SELECT rater, count(*) AS n_pairs, sum(mid_rank) FILTER (actual = 'Yes') AS rank_sum
    FROM ranks GROUP BY ALL
)
SELECT rater, n_pairs, support AS n_positive, "precision", recall, f1,
    (rank_sum - support * (support + 1) / 2) / nullif(support * (n_pairs - support), 0) AS roc_auc
FROM classes JOIN rank_sums USING (rater) WHERE entry = 'Yes'
"""
