"""DuckDB reference SQL for the queries in `model_inputs` that have exact results."""

from tillwatch import schema
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.shared_sql import CLEAN
from tillwatch.schema import (
    CATEGORY_COLUMNS,
    DERIVED_FEATURES,
    MONEY_COLUMNS,
    NUMERIC_FEATURES,
)


def _derive_features(source: str) -> str:
    """Build a query that adds derived features to `source`, which needs the money columns, `clock` and `day`."""
    return f"""SELECT *, balance_before - balance_after AS balance_change,
        coalesce(clock, 12) AS hour,
        CAST(coalesce(isodow(day) - 1, 0) AS INTEGER) AS day_of_week,
        CAST(coalesce(dayofmonth(day), 1) AS INTEGER) AS day_of_month,
        if(clock < 5 OR clock > 23, 1, 0) AS is_unusual_time,
        if(balance_after = 0, 1, 0) AS zero_balance_after,
        if(balance_before > 0, amount / (balance_before + 1), amount) AS amount_to_balance_ratio
        FROM {source}"""


def _fill_nulls(columns: tuple[str, ...]) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns)


_FEATURES = f"""{CLEAN}, timed AS (
    SELECT *, {sql.parse_hour("transaction_time")} AS clock, {sql.parse_date("transaction_date")} AS day FROM clean
), features AS ({_derive_features("timed")})"""

TRANSACTION_FEATURES = f"WITH {_FEATURES} SELECT transaction_id, {', '.join(DERIVED_FEATURES)} FROM features"

ANOMALY_FEATURES = f"WITH {_FEATURES} SELECT transaction_id, {_fill_nulls(schema.ANOMALY_FEATURES)} FROM features"

SCALED_FEATURES = f"""
SELECT transaction_id, {", ".join(map(sql.standardised, schema.ANOMALY_FEATURES))} FROM ({ANOMALY_FEATURES})"""

_CODES = "codes AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, category,
            CAST(rank() OVER (ORDER BY category) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT coalesce({name}, 'None') AS category FROM clean WHERE is_fraud IN (0, 1))"""
        for name in CATEGORY_COLUMNS
    )
)


def _category_code(name: str) -> str:
    return f"(SELECT code FROM codes WHERE column_name = '{name}' AND category = coalesce({name}, 'None'))"


_ENCODED = ", ".join(
    f"coalesce({_category_code(name)}, 0) AS {name}_encoded"
    for name in CATEGORY_COLUMNS
)

CATEGORY_CODES = f"WITH {CLEAN}, {_CODES} SELECT * FROM codes"

ENCODE_FEED_CATEGORIES = f"""
WITH {CLEAN}, {_CODES}
SELECT delivery_id, {_ENCODED},
    {" + ".join(f"if({_category_code(name)} IS NULL, 1, 0)" for name in CATEGORY_COLUMNS)} AS unseen_count
FROM transaction_feed"""

FRAUD_FEATURE_MATRIX = f"""
WITH {_FEATURES}, {_CODES}
SELECT transaction_id, {_fill_nulls(NUMERIC_FEATURES)}, {_ENCODED}, is_fraud FROM features WHERE is_fraud IN (0, 1)"""

CLASS_WEIGHTS = f"""
WITH {CLEAN}
SELECT is_fraud, count(*) AS count, CAST(sum(count(*)) OVER () AS DOUBLE) / (count(*) * count(*) OVER ()) AS weight
FROM clean WHERE is_fraud IN (0, 1) GROUP BY is_fraud"""


def _member(key: str, default: str) -> str:
    return f"if(json_exists(members, '$.{key}'), json_extract_string(members, '$.{key}'), '{default}')"


REQUEST_FEATURES = f"""
WITH bodies AS (
    SELECT request_id, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 THEN body END END AS members
    FROM score_requests
), texts AS (
    SELECT *, {", ".join(f"{_member(name, '0')} AS {name}_text" for name in MONEY_COLUMNS)},
        {_member("transaction_date", "2026-01-01")} AS date_text,
        CASE WHEN json_type(members, '$.transaction_time') = 'VARCHAR'
            THEN trim(split_part(json_extract_string(members, '$.transaction_time'), ':', 1)) END AS hour_text
    FROM bodies
), typed AS (
    SELECT *, {", ".join(f"{sql.parse_number(f'{name}_text')} AS {name}" for name in MONEY_COLUMNS)},
        {sql.parse_date("date_text")} AS day,
        CASE WHEN regexp_full_match(hour_text, '[+-]?[0-9]+')
            THEN CAST(greatest(-2147483648, least(2147483647, TRY_CAST(hour_text AS DOUBLE))) AS INTEGER) END AS clock
    FROM texts
), features AS ({_derive_features("typed")}), judged AS (
    SELECT *, CASE WHEN members IS NULL THEN 'invalid_payload'
        WHEN amount IS NULL OR balance_before IS NULL OR balance_after IS NULL THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM features
)
SELECT request_id, status,
    {", ".join(f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in NUMERIC_FEATURES)}
FROM judged"""
