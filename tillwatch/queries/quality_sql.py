"""DuckDB reference SQL for the queries in `quality`."""

from tillwatch.queries import shared_sql as sql
from tillwatch.queries.shared_sql import CLEAN, COLUMNS, FRAUD_COUNT, LATEST
from tillwatch.schema import MONEY_COLUMNS, TRANSACTION_COLUMNS


def _typed_field(name: str) -> str:
    field = f"fields[{TRANSACTION_COLUMNS.index(name) + 1}]"
    if name in MONEY_COLUMNS:
        return sql.parse_number(field)
    if integer_type := {"customer_id": "BIGINT", "is_fraud": "INTEGER"}.get(name):
        return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {integer_type}) END"
    return field


PARSED_EXPORTS = f"""
headers AS (
    SELECT file_name, bool_or(line_number = 1 AND line_text = '{",".join(TRANSACTION_COLUMNS)}') AS header_ok
    FROM export_lines GROUP BY file_name
), split_lines AS (
    SELECT file_name, header_ok, [
        nullif(CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS fields
    FROM export_lines JOIN headers USING (file_name)
    WHERE line_number > 1 AND trim(line_text, ' ' || chr(9)) <> ''
), parsed AS (
    SELECT *, {", ".join(f"{_typed_field(name)} AS {name}" for name in TRANSACTION_COLUMNS)}
    FROM split_lines
), loaded AS (SELECT * FROM parsed WHERE header_ok)"""

LOAD_TRANSACTIONS_CSV = f"WITH {PARSED_EXPORTS} SELECT {COLUMNS} FROM loaded"

_BAD_NUMBER = " OR ".join(
    f"(fields[{TRANSACTION_COLUMNS.index(name) + 1}] IS NOT NULL AND {name} IS NULL)"
    for name in ("customer_id", *MONEY_COLUMNS, "is_fraud")
)

VALIDATE_CSV_FILES = f"""
WITH {PARSED_EXPORTS}
SELECT file_name, headers.header_ok, count(fields) AS data_lines,
    count(*) FILTER (len(fields) < 15) AS short_lines,
    count(*) FILTER (len(fields) > 15) AS long_lines,
    count(*) FILTER ({_BAD_NUMBER}) AS bad_number_lines,
    count(*) FILTER (len(fields) <> 15 OR {_BAD_NUMBER}) AS faulty_lines
FROM headers LEFT JOIN parsed USING (file_name) GROUP BY 1, 2"""

DEDUPE_TRANSACTIONS = sql.deduplicate("bank_transactions")

_INVALID_VALUE_CONDITIONS = {
    "transaction_date": f"transaction_date <> '' AND {sql.parse_date('transaction_date')} IS NULL",
    "transaction_time": f"transaction_time <> '' AND {sql.parse_hour('transaction_time')} IS NULL",
    "is_fraud": "is_fraud NOT IN (0, 1)",
}

MISSING_VALUE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_count,
        count(*) FILTER (CAST({name} AS VARCHAR) = '') AS empty_count,
        count(*) FILTER ({_INVALID_VALUE_CONDITIONS.get(name, "false")}) AS invalid_count FROM bank_transactions"""
    for name in TRANSACTION_COLUMNS
)

REPEATED_ID_AUDIT = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT row({COLUMNS})) AS versions,
    {FRAUD_COUNT} > 0 AND count(*) FILTER (is_fraud = 0) > 0 AS label_conflict
FROM bank_transactions GROUP BY transaction_id HAVING count(*) > 1"""

EXPORT_CLEAN_TRANSACTIONS = f"""
WITH {CLEAN}
SELECT (SELECT count(*) FROM bank_transactions) AS raw_rows, count(*) AS stored_rows,
    (SELECT count(*) FROM bank_transactions) - count(*) AS dropped_rows,
    {sql.total("amount")} AS stored_amount, {FRAUD_COUNT} AS stored_frauds,
    count(*) - count(transaction_date) AS undated_rows
FROM clean"""

_MERGED = f"""{CLEAN}, {LATEST}, merged AS (
    SELECT clean.*, 'unchanged' AS change_type FROM clean
    ANTI JOIN latest ON clean.transaction_id IS NOT DISTINCT FROM latest.transaction_id
    UNION ALL
    SELECT latest.*, CASE
        WHEN stored.found IS NULL THEN 'inserted'
        WHEN {" AND ".join(f"latest.{name} IS NOT DISTINCT FROM stored.{name}" for name in TRANSACTION_COLUMNS)}
            THEN 'unchanged'
        ELSE 'updated' END
    FROM latest LEFT JOIN (SELECT *, true AS found FROM clean) AS stored
        ON stored.transaction_id IS NOT DISTINCT FROM latest.transaction_id
)"""

UPSERT_FEED_INTO_STORE = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_CUSTOMER_PROFILES = f"WITH {_MERGED} {sql.profiles('merged')}"
