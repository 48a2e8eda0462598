"""Simple DuckDB reference queries for testing the house jobs that have exact results."""

from tallycast.plans.quality.sql import union_all_sql

NUMERIC_COLUMNS = ("price", "area", "bedrooms", "bathrooms", "stories", "parking")
CATEGORICAL_COLUMNS = (
    "mainroad",
    "guestroom",
    "basement",
    "hotwaterheating",
    "airconditioning",
    "prefarea",
    "furnishingstatus",
)


def indicators(table: str, id_col: str, columns: tuple[str, ...]) -> str:
    """Build SQL for a one-hot `indicator` per row and `feature`, dropping each column's lowest level."""
    query_template = f"SELECT {id_col}, '$name' AS source, $name AS text FROM {table}"
    return f"""
    WITH texts AS ({union_all_sql(columns, query_template)}),
    levels AS (
        SELECT DISTINCT source, text AS level FROM texts
        QUALIFY text > min(text) OVER (PARTITION BY source)
    )
    SELECT {id_col}, source || '_' || level AS feature,
        (text IS NOT DISTINCT FROM level)::INT AS indicator
    FROM texts JOIN levels USING (source)"""


_IMPUTE_EXPRS = [
    f"coalesce({name}, (SELECT avg({name}) FROM listings)) AS {name}"
    for name in NUMERIC_COLUMNS
] + [
    f"""coalesce({name}, (
        SELECT {name} FROM listings GROUP BY ALL ORDER BY count({name}) DESC, {name} LIMIT 1
    )) AS {name}""" for name in CATEGORICAL_COLUMNS
]

_LISTINGS_CTE = f"""
listings AS (SELECT DISTINCT * FROM house_listings),
filled AS (SELECT * REPLACE ({", ".join(_IMPUTE_EXPRS)}) FROM listings)"""

HOUSE_CLEANING = f"WITH {_LISTINGS_CTE} SELECT * FROM filled"

HOUSE_ONE_HOT = f"WITH {_LISTINGS_CTE} SELECT * FROM ({indicators('listings', 'listing_id', CATEGORICAL_COLUMNS)})"

HOUSE_CORRELATIONS = f"""
WITH {_LISTINGS_CTE},
variables AS (
    {union_all_sql(NUMERIC_COLUMNS, "SELECT listing_id, '$name' AS feature, $name AS x FROM filled")}
    UNION ALL ({indicators("filled", "listing_id", CATEGORICAL_COLUMNS)})
    UNION ALL SELECT NULL, unnest({list(NUMERIC_COLUMNS)}), NULL
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM variables AS a JOIN variables AS b ON a.listing_id IS NOT DISTINCT FROM b.listing_id
GROUP BY ALL
"""

PRICE_HISTOGRAM = f"""
WITH {_LISTINGS_CTE},
extent AS (
    SELECT if(min(price) = max(price), 0.5, 0) AS margin, min(price) - margin AS low,
        max(price) + margin - low AS width
    FROM filled HAVING count(price) > 0
),
bins AS (SELECT unnest(range(1, 31))::INT AS bin, low, width FROM extent)
SELECT bin, low + (bin - 1) * width / 30 AS lower_edge, low + bin * width / 30 AS upper_edge,
    count(price) AS n_listings
FROM bins LEFT JOIN filled
    ON 30 * (price - low) >= (bin - 1) * width AND (30 * (price - low) < bin * width OR bin = 30)
GROUP BY ALL
"""

APPRAISAL_ACCURACY = f"""
WITH {_LISTINGS_CTE},
pairs AS (
    SELECT appraiser, price, (price - appraised_price)::DOUBLE AS error,
        price - avg(price) OVER (PARTITION BY appraiser) AS deviation
    FROM price_appraisals JOIN listings USING (listing_id)
    WHERE appraiser IS NOT NULL AND error IS NOT NULL
)
SELECT appraiser, count(*) AS n_pairs, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN min(price) < max(price) THEN 1 - sum(error * error) / sum(deviation * deviation) END
        AS r2
FROM pairs GROUP BY ALL
"""
