"""DuckDB reference SQL for the exact results of the `customers` queries with the example centroids."""

from tillwatch.queries import shared_sql as sql
from tillwatch.queries.shared_sql import CLEAN, FRAUD_RATE, FRAUD_COUNT
from tillwatch.schema import PROFILE_MEASURES

_FILLED = f"""filled AS (
    SELECT customer_id, {", ".join(f"coalesce({name}, 0) AS {name}" for name in PROFILE_MEASURES)}
    FROM supplied_profiles
)"""
_SCALED = f"""{_FILLED}, scaled AS (
    SELECT customer_id, {", ".join(map(sql.standardised, PROFILE_MEASURES))} FROM filled
)"""
_SQUARED_DISTANCE = " + ".join(
    f"pow({name} - centre[{axis}], 2)"
    for axis, name in enumerate(PROFILE_MEASURES, start=1)
)
_NEAREST = f"""{_SCALED}, nearest AS (
    SELECT customer_id, cluster_id, {_SQUARED_DISTANCE} AS squared_distance
    FROM scaled, (
        VALUES (0, [0, 0, 0, 0, 0, 0]), (1, [2, 2, 0, 0, 0, 0]), (2, [0, 0, 0, 0, 0, 2]), (3, [0, 0, 0, 2, 0, 0])
    ) AS centres(cluster_id, centre)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY squared_distance, cluster_id) = 1
)"""

SCALED_CUSTOMER_PROFILES = f"WITH {_SCALED} SELECT * FROM scaled"

NEAREST_CENTRE = f"WITH {_NEAREST} SELECT * FROM nearest"

SEGMENT_PROFILES = f"""
WITH {_NEAREST}, segments AS (
    SELECT cluster_id, count(*) AS count,
        {sql.rounded_quotient("100 * count(*)", "(SELECT count(*) FROM filled)")} AS percentage,
        {", ".join(f"{sql.mean(name)} AS {name}" for name in PROFILE_MEASURES)}
    FROM nearest JOIN filled USING (customer_id) GROUP BY cluster_id
), spenders AS (
    SELECT cluster_id FROM segments ORDER BY average_transaction_amount DESC, cluster_id LIMIT 1
), risky AS (
    SELECT cluster_id FROM segments WHERE cluster_id NOT IN (FROM spenders)
    ORDER BY fraud_count DESC, cluster_id LIMIT 1
), wealthy AS (
    SELECT cluster_id FROM segments WHERE cluster_id NOT IN (FROM spenders UNION ALL FROM risky)
    ORDER BY average_balance_before DESC, cluster_id LIMIT 1
)
SELECT cluster_id, CASE
        WHEN cluster_id IN (FROM spenders) THEN 'High Spending / VIP Customers'
        WHEN cluster_id IN (FROM risky) THEN 'High Risk / Fraud Prone Customers'
        WHEN cluster_id IN (FROM wealthy) THEN 'High Balance Customers'
        ELSE 'Standard Retail Customers' END AS label,
    * EXCLUDE (cluster_id)
FROM segments"""

FRAUD_BY_SEGMENT = f"""
WITH {CLEAN}, {_NEAREST}
SELECT cluster_id, count(DISTINCT customer_id) AS customers, count(*) AS count,
    {sql.total("amount")} AS total_amount, {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE} AS fraud_rate
FROM clean LEFT JOIN nearest USING (customer_id) GROUP BY cluster_id"""
