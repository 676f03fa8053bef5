"""DuckDB reference SQL for the queries in `overview` that have exact results."""

from tillwatch.queries import shared_sql as sql
from tillwatch.queries.shared_sql import CLEAN, FRAUD_RATE, FRAUD_COUNT

_MONTH = "left(transaction_date, 7)"
_TOTAL = f"{sql.total('amount')} AS total_amount"
_MEAN = f"{sql.mean('amount')} AS avg_amount"
_FRAUD = f"{FRAUD_COUNT} AS fraud_count, {FRAUD_RATE} AS fraud_rate"


def _aggregate_by(dimension: str, *measures: str) -> str:
    return f"WITH {CLEAN} SELECT {dimension}, count(*) AS count, {', '.join(measures)} FROM clean GROUP BY 1"


SUMMARY_STATS = f"WITH {CLEAN} {sql.summary('clean')}"

FRAUD_RATIO = f"""
WITH {CLEAN}
SELECT 'Fraudulent' AS label, {FRAUD_COUNT} AS count FROM clean
UNION ALL SELECT 'Legitimate', count(*) FILTER (is_fraud IS DISTINCT FROM 1) FROM clean"""

FRAUD_BY_TRANSACTION_TYPE = _aggregate_by("transaction_type", _TOTAL, _MEAN, _FRAUD)
FRAUD_BY_PAYMENT_METHOD = _aggregate_by("payment_method", _TOTAL, _FRAUD)
FRAUD_BY_LOCATION = _aggregate_by("location", _TOTAL, _FRAUD)
FRAUD_BY_DEVICE_TYPE = _aggregate_by("device_type", _FRAUD)

MONTHLY_TRENDS = f"WITH {CLEAN} {sql.trend('clean', _MONTH, 'month')}"
DAILY_TRENDS = (
    f"WITH {CLEAN} {sql.trend('clean', 'transaction_date', 'transaction_date')}"
)

FRAUD_AGGREGATES_ALL = f"WITH {CLEAN} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {_MONTH if name == "month" else name} AS group_value,
        count(*) AS count, {_TOTAL}, {_MEAN}, {_FRAUD} FROM clean GROUP BY 2"""
    for name in (
        "transaction_type",
        "payment_method",
        "location",
        "device_type",
        "month",
        "transaction_date",
    )
)

FRAUD_TRENDS_DOCUMENT = f"""
WITH {CLEAN}, series AS (
    SELECT 'monthly' AS grain, * FROM ({sql.trend("clean", _MONTH, "period")})
    UNION ALL SELECT 'daily', * FROM ({sql.trend("clean", "transaction_date", "period")})
)
SELECT grain, period,
    CAST(row_number() OVER (PARTITION BY grain ORDER BY period NULLS FIRST) AS INTEGER) AS position,
    total_transactions, total_amount, fraud_count
FROM series"""

CUSTOMER_PROFILES = f"WITH {CLEAN} {sql.profiles('clean')}"


def _format_bin_edge(edge_thousandths: str) -> str:
    return f"regexp_replace(CAST(CAST({edge_thousandths} AS DECIMAL(24, 0)) * 0.001 AS VARCHAR), '[.]?0*$', '')"


AMOUNT_HISTOGRAM = f"""
WITH {CLEAN}, amounts AS (
    SELECT {sql.cents("amount")} * 10 AS mills FROM clean WHERE amount IS NOT NULL
), bounds AS (
    SELECT min(mills) - if(min(mills) = max(mills), 500, 0) AS low,
        max(mills) + if(min(mills) = max(mills), 500, 0) AS high
    FROM amounts HAVING count(*) > 0
), bins AS (
    SELECT bin, low + (high - low) // 10 * (bin - 1) AS lower_edge, low + (high - low) // 10 * bin AS upper_edge
    FROM bounds, range(1, 11) AS numbers(bin)
)
SELECT CAST(bin AS INTEGER) AS bin, CAST(lower_edge AS DOUBLE) / 1000 AS bin_start,
    CAST(upper_edge AS DOUBLE) / 1000 AS bin_end, count(mills) AS count,
    {_format_bin_edge("lower_edge")} || ' to ' || {_format_bin_edge("upper_edge")} AS label
FROM bins LEFT JOIN amounts ON mills >= lower_edge AND mills < upper_edge + if(bin = 10, 1, 0)
GROUP BY bins.bin, lower_edge, upper_edge"""

AMOUNT_TAIL_THRESHOLD = f"""
WITH {CLEAN}, sorted AS (
    SELECT count(amount) AS n, list(amount ORDER BY amount) FILTER (amount IS NOT NULL) AS amounts FROM clean
), cutoff AS (
    SELECT n, amounts[(n - 1) // 40 + 1] AS lower, coalesce(amounts[(n - 1) // 40 + 2], lower) AS upper,
        lower + (upper - lower) * ((n - 1) % 40) / 40 AS threshold
    FROM sorted
)
SELECT n AS amount_count, threshold, (SELECT count(*) FROM clean WHERE amount < threshold) AS below_count
FROM cutoff"""
