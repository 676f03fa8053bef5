"""Shared SQL fragments for the DuckDB queries. Each input table is a view of the same name."""

from tillwatch.schema import TRANSACTION_COLUMNS

COLUMNS = ", ".join(TRANSACTION_COLUMNS)
FRAUD_COUNT = "count(*) FILTER (is_fraud = 1)"


def cents(name: str) -> str:
    """Build an expression that converts a money column to exact integer cents."""
    return f"CAST(CAST({name} AS DECIMAL(24, 2)) * 100 AS HUGEINT)"


def rounded_quotient(numerator: str, denominator: str, decimal_places: int = 2) -> str:
    """Build an expression that divides two integers, rounding half away from zero (null if undefined)."""
    factor = 10**decimal_places
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"nullif({denominator}, 0)"
    return f"CAST(sign({dividend}) * ((2 * {factor} * abs({dividend}) + {divisor}) // (2 * {divisor})) AS DOUBLE) / {factor}"


def total(name: str) -> str:
    """Build an expression for the exact sum of a money column."""
    return f"CAST(sum({cents(name)}) AS DOUBLE) / 100"


def mean(name: str) -> str:
    """Build an expression for the mean of a money column, rounded to the nearest cent."""
    return rounded_quotient(f"sum({cents(name)})", f"100 * count({name})")


def standardised(name: str) -> str:
    """Build an expression for the population z-score of a non-null column (0 if the column is constant)."""
    return f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""


def deduplicate(source: str) -> str:
    """Build a query that deterministically deduplicates `source` by transaction ID."""
    order_by = ", ".join(f"{name} NULLS LAST" for name in TRANSACTION_COLUMNS[1:])
    return f"""SELECT {COLUMNS} FROM {source}
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by}) = 1"""


def summary(source: str) -> str:
    """Build a query for the summary statistics of `source`."""
    return f"""SELECT count(*) AS total_transactions, {total("amount")} AS total_transaction_value,
        count(DISTINCT customer_id) AS total_customers, {FRAUD_COUNT} AS fraudulent_transactions,
        {mean("amount")} AS average_transaction_amount, {FRAUD_RATE} AS fraud_rate FROM {source}"""


def trend(source: str, period_expr: str, name: str) -> str:
    """Build a time series query that groups `source` by `period_expr`, aliased as `name`."""
    return f"""SELECT {period_expr} AS {name}, count(*) AS total_transactions,
        {total("amount")} AS total_amount, {FRAUD_COUNT} AS fraud_count FROM {source} GROUP BY 1"""


def profiles(source: str) -> str:
    """Build a query that aggregates `source` into customer profiles."""
    return f"""SELECT customer_id, {total("amount")} AS total_transaction_amount,
        {mean("amount")} AS average_transaction_amount, count(*) AS transaction_count,
        {mean("balance_before")} AS average_balance_before,
        count(DISTINCT merchant) AS unique_merchants, {FRAUD_COUNT} AS fraud_count
        FROM {source} GROUP BY customer_id"""


def parse_date(expr: str) -> str:
    """Build an expression that parses `expr` as a yyyy-MM-dd date (null if invalid)."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN TRY_CAST({expr} AS DATE) END"""


def parse_hour(expr: str) -> str:
    """Build an expression that extracts the hour from `expr` (null if it is not a valid time of day)."""
    parts = [
        f"TRY_CAST(split_part({expr}, ':', {index}) AS INTEGER)" for index in (1, 2, 3)
    ]
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
        AND {parts[0]} <= 23 AND {parts[1]} <= 59 AND {parts[2]} <= 59 THEN {parts[0]} END"""


def parse_number(expr: str) -> str:
    """Build an expression that parses `expr` as a finite decimal number (null if invalid)."""
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


FRAUD_RATE = rounded_quotient(f"100 * {FRAUD_COUNT}", "count(*)")
CLEAN = f"clean AS ({deduplicate('bank_transactions')})"
LATEST = f"""latest AS (
    SELECT {COLUMNS} FROM transaction_feed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1
)"""
