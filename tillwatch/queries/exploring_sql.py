"""DuckDB reference SQL for the `exploring` queries with the example searches."""

from tillwatch.queries.shared_sql import CLEAN, COLUMNS

_SEARCH_TEXT_EXPRESSIONS = (
    "lower(transaction_id)",
    "lower(merchant)",
    "CAST(clean.customer_id AS VARCHAR)",
)
_PATTERN = "^txn[0-9]*777|^vel[a-z]* (fuel|cafe)|^50+10"


def _select_where(condition: str) -> str:
    return f"WITH {CLEAN} SELECT * FROM clean WHERE {condition}"


def _contains(search_expr: str) -> str:
    return " OR ".join(
        f"contains({expr}, lower({search_expr}))" for expr in _SEARCH_TEXT_EXPRESSIONS
    )


EXPLORE_BY_CUSTOMER = _select_where("customer_id = 4200000017")

EXPLORE_BY_CATEGORY = _select_where(
    """lower(transaction_type) = 'bank transfer' AND lower(payment_method) = 'net banking'
    AND lower(location) = 'velekkipur'"""
)

EXPLORE_FRAUD_AMOUNT_RANGE = _select_where(
    "is_fraud = 1 AND amount BETWEEN 1000 AND 50000"
)

EXPLORE_SEARCH_PATTERN = _select_where(
    " OR ".join(
        f"regexp_matches({expr}, '{_PATTERN}')" for expr in _SEARCH_TEXT_EXPRESSIONS
    )
)

EXPLORE_NEXT_PAGE = _select_where(
    "coalesce(transaction_id > 'TXN100001000', true) ORDER BY transaction_id NULLS LAST LIMIT 25"
)

EXPLORE_SEARCH = f"""
WITH {CLEAN}
SELECT search_text, transaction_id, customer_id, merchant, amount
FROM clean, (VALUES ('CAFÉ'), ('(online)'), ('txn10000'), ('00017')) AS searches(search_text)
WHERE {_contains("search_text")}"""

EXPLORE_PAGE = f"""
WITH {CLEAN}, numbered AS (
    SELECT *, row_number() OVER (ORDER BY transaction_id NULLS LAST) - 1 AS place,
        count(*) OVER () AS total_records, (count(*) OVER () + 24) // 25 AS total_pages
    FROM clean
)
SELECT CAST(requested AS BIGINT) AS requested_page, CAST(place % 25 + 1 AS INTEGER) AS position,
    place // 25 + 1 AS page, total_pages, total_records, {COLUMNS}
FROM numbered, (VALUES (0), (40), (100000), (1000000000)) AS pages(requested)
WHERE place // 25 + 1 = greatest(1, least(requested, total_pages))"""

EXPLORE_COMBINED = f"""
WITH {CLEAN}, numbered AS (
    SELECT *, row_number() OVER (ORDER BY transaction_id NULLS LAST) - 1 AS place FROM clean
    WHERE customer_id = 4200000017 AND lower(transaction_type) = 'upi' AND lower(payment_method) = 'upi'
        AND lower(location) = 'velekkipur' AND is_fraud = 0 AND amount BETWEEN 100 AND 20000
        AND ({_contains("'Txn1'")})
), envelope AS (
    SELECT count(*) AS total_records, greatest(1, (count(*) + 19) // 20) AS total_pages FROM numbered
)
SELECT total_records, least(3, total_pages) AS page, 20 AS per_page, total_pages,
    CAST(place % 20 + 1 AS INTEGER) AS position, {COLUMNS}
FROM envelope LEFT JOIN numbered ON place // 20 + 1 = least(3, total_pages)"""

SUSPICIOUS_TRANSACTIONS = f"""
WITH {CLEAN}
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_type, amount,
    merchant, location, payment_method, device_type, transaction_status AS status
FROM clean WHERE is_fraud = 1 ORDER BY transaction_id NULLS LAST LIMIT 20"""

_CATEGORY_FILTERS = " AND ".join(
    f"(coalesce(saved.{name}, '') = '' OR lower(saved.{name}) = lower(clean.{name}))"
    for name in ("transaction_type", "payment_method", "location")
)

ANSWER_EXPLORER_REQUESTS = f"""
WITH {CLEAN}, matches AS (
    SELECT request_id, list(transaction_id ORDER BY transaction_id NULLS LAST) AS ids
    FROM explorer_requests AS saved, clean
    WHERE (saved.customer_id IS NULL OR saved.customer_id = clean.customer_id)
        AND (saved.is_fraud IS NULL OR saved.is_fraud = clean.is_fraud)
        AND (min_amount IS NULL OR amount >= min_amount)
        AND (max_amount IS NULL OR amount <= max_amount)
        AND {_CATEGORY_FILTERS}
        AND (coalesce(search_text, '') = '' OR {_contains("search_text")})
    GROUP BY request_id
), paged AS (
    SELECT request_id, coalesce(ids, []) AS found, len(found) AS total_records,
        coalesce(per_page, 25) AS size, greatest(1, (total_records + size - 1) // size) AS total_pages,
        greatest(1, least(coalesce(page, 1), total_pages)) AS shown
    FROM explorer_requests LEFT JOIN matches USING (request_id)
    WHERE coalesce(per_page, 25) >= 1
)
SELECT request_id, size IS NOT NULL AS is_valid, total_records, shown AS page, size AS per_page, total_pages,
    list_slice(found, (shown - 1) * size + 1, shown * size) AS transaction_ids
FROM explorer_requests LEFT JOIN paged USING (request_id)"""
