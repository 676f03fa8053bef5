"""Generate a small synthetic dataset in which nearly every value is an edge case."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.csv_lines import HEADER
from tillwatch.schema import TRANSACTION_COLUMNS
from tillwatch.sources.tables import SOURCE_SCHEMAS

MONEY_VALUES = [
    None,
    0.0,
    -0.01,
    -12.35,
    0.01,
    0.05,
    1.15,
    999.99,
    1000.0,
    50000.0,
    50000.01,
    499999.95,
]
COLUMN_VALUES = {
    "customer_id": [
        None,
        17,
        -3,
        4200000017,
        4200000017,
        4200000017,
        5000010001,
        2**63 - 1,
    ],
    "transaction_date": [
        None,
        "",
        "2025-02-30",
        "2024-02-29",
        "2025-1-05",
        " 2025-03-01",
        "2025-03-01",
        "2025-03-02\n",
        "0000-01-01",
        "1582-10-10",
        "9999-12-31",
        "17/03/2025",
        "2025-12-31",
        "202",
    ],
    "transaction_time": [
        None,
        "",
        "4:59:59",
        "05:00:00",
        "23:59:59",
        "24:00:00",
        "9:5:7",
        "02:61:00",
        "14:30",
        "00:00:00 ",
        "003:00:00",
        "00:00:00",
    ],
    "transaction_type": [
        None,
        "",
        "UPI",
        "upi",
        "Bank Transfer",
        "BANK TRANSFER",
        "Bank Transfer ",
        "None",
    ],
    "account_type": [None, "Savings", "Salary", "￮", "😀"],
    "amount": MONEY_VALUES,
    "balance_before": [*MONEY_VALUES, -1.0],
    "balance_after": MONEY_VALUES,
    "merchant": [
        None,
        "",
        "Café Ox",
        "Café Ox",
        "CAFÉ OX",
        'The "Tall", Kettle',
        "Toys (Online)",
        "100%_co.",
        "Velox Fuel",
        "Shop\nVelox Cafe",
        "back\\slash",
    ],
    "location": [None, "", "Velekkipur", "VELEKKIPUR", "Évrosh Bay"],
    "payment_method": [None, "Net Banking", "net banking", "ATM"],
    "device_type": [None, "", "iOS", "Mac"],
    "transaction_status": [None, "Success", "Failed"],
    "is_fraud": [None, -1, 2, 0, 0, 0, 0, 1, 1],
}
CSV_NUMBERS = [
    "",
    "12",
    "+7",
    "-3",
    " 5",
    "1.25e3",
    ".5",
    "5.",
    "1e999",
    "NaN",
    "1d",
    "2,400",
    "9" * 20,
    "2147483648",
]
REQUEST_BODIES = [
    None,
    "",
    "{}",
    "null",
    "[1,2]",
    "7",
    '"text"',
    "{'amount': 1}",
    '{"amount": 1',
    '{"amount": 1} trailing',
    '{"amount": 1}, {"amount": 2}',
    '{"amount": 1}]',
    '{"amount": 01}',
    ' { "channel" : [1, {"a": null}] } ',
    '{"Amount": 5}',
    '[{"amount": 1}]',
]
REQUEST_FIELD_VALUES = {
    "amount": [
        None,
        0,
        12,
        1875.5,
        1e21,
        "1875.50",
        "-1e2",
        "2,400",
        " 5",
        "NaN",
        "",
        True,
        [1],
        {"a": 1},
    ],
    "balance_before": [0, -1, 100.25, "100.25"],
    "balance_after": [0, 0.0, "0", 3.5],
    "transaction_time": [
        None,
        "",
        "7",
        7,
        "25:00:00",
        "-1:00",
        "noon",
        "3:20",
        " 4:00",
        "4.5:00",
        "9" * 12,
        ["3"],
    ],
    "transaction_date": [
        None,
        "",
        "soon",
        "2026-02-30",
        "2026-01-05",
        "2026-1-5",
        20260105,
    ],
    "location": [None, "Velekkipur", "Elsewhere", 5],
}


def _random_transaction(rng):
    """Return a random transaction. About a third of the ids are null; the rest include occasional duplicates."""
    transaction_id = rng.choice(
        [
            None,
            f"TXN{rng.randrange(100_000_900, 100_001_100)}",
            f"txn{rng.randrange(760, 800)}",
        ]
    )
    return {"transaction_id": transaction_id} | {
        name: rng.choice(values) for name, values in COLUMN_VALUES.items()
    }


def _random_csv_line(rng):
    row = _random_transaction(rng)
    row[rng.choice(["customer_id", "amount", "balance_after", "is_fraud"])] = (
        rng.choice(CSV_NUMBERS)
    )
    texts = [
        "" if row[name] is None else str(row[name]).replace("\n", " ")
        for name in TRANSACTION_COLUMNS
    ]
    fields = [
        (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.2
            else text
        )
        for text in texts
    ]
    line = ",".join(fields)
    return rng.choice(
        [line] * 6
        + [
            "",
            " \t ",
            HEADER,
            line + ",",
            ",".join(fields[:4]),
            fields[0] + ',"open, quote',
        ]
    )


def _random_export_lines(rng):
    swapped_header = HEADER.replace("amount,balance_before", "balance_before,amount")
    first_lines = {
        "a.csv": HEADER,
        "b c+d%.csv": HEADER,
        "swapped.csv": swapped_header,
        "bare.csv": _random_csv_line(rng),
    }
    files = {
        name: [first_line, *(_random_csv_line(rng) for _ in range(150))]
        for name, first_line in first_lines.items()
    }
    files["only_header.csv"] = [HEADER]
    return [
        {"file_name": name, "line_number": line_number, "line_text": text}
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def _random_request_body(rng):
    if rng.random() < 0.25:
        return rng.choice(REQUEST_BODIES)
    return json.dumps(
        {
            name: rng.choice(values)
            for name, values in REQUEST_FIELD_VALUES.items()
            if rng.random() < 0.7
        }
    )


def _generate_tables(rng):
    def random_timestamp():
        return datetime(2026, 1, 1) + timedelta(hours=rng.randrange(12))

    def random_row(**choices):
        return {name: rng.choice(values) for name, values in choices.items()}

    transactions = [_random_transaction(rng) for _ in range(500)]
    feed_rows = [*(_random_transaction(rng) for _ in range(200)), *transactions[:60]]
    return {
        "bank_transactions": transactions + transactions[:40],
        "transaction_feed": [
            row | {"delivery_id": n, "received_at": random_timestamp()}
            for n, row in enumerate(feed_rows)
        ],
        "export_lines": _random_export_lines(rng),
        "supplied_profiles": [
            random_row(
                customer_id=[customer_id],
                total_transaction_amount=[None, 0.0, 10.05, 2500.5, 9e6],
                average_transaction_amount=[None, 0.0, 3.33, 4100.01],
                transaction_count=[None, 0, 3, 900],
                average_balance_before=[None, -5.0, 20.0, 7e5],
                unique_merchants=[12],
                fraud_count=[None, 0, 0, 1, 30],
            )
            for customer_id in [17, 4200000017, *range(100, 160)]
        ],
        "score_requests": [
            random_row(
                request_id=[n],
                received_at=[random_timestamp()],
                model_name=[None, "", "Random Forest"],
                body=[_random_request_body(rng)],
            )
            for n in range(400)
        ],
        "legacy_scores": [
            random_row(
                score_id=[n],
                model_name=["a", "B", "b", f"rare {n % 9}"],
                probability=[
                    None,
                    0.0,
                    0.00005,
                    0.0725,
                    0.12345,
                    0.35,
                    0.3501,
                    0.5,
                    0.7,
                    0.70001,
                    0.99995,
                    1.0,
                ],
                predicted_class=[None, 0, 0, 1, 2],
                is_fraud=[None, -1, 0, 0, 1],
            )
            for n in range(300)
        ],
        "explorer_requests": [
            random_row(
                request_id=[n],
                page=[None, -1, 2, 3, 2**31 - 1],
                per_page=[None, 0, 1, 7, 2**31 - 1],
                customer_id=[None, None, None, 4200000017, 0],
                transaction_type=[None, None, "", "bank transfer"],
                location=[None, None, None, "évrosh bay"],
                is_fraud=[None, None, 0, 1],
                min_amount=[None, None, 0.0, 1000.0],
                max_amount=[None, None, 1000.0],
                search_text=[None, None, "", "CAFÉ", "%_", "'", "17", "\\"],
            )
            for n in range(90)
        ],
    }


def write_tables(output_dir, empty=False):
    """Write all source tables to `output_dir` as Parquet, with no rows if `empty`. Requires an active SparkSession."""
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = SOURCE_SCHEMAS[name]
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, arrow_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
