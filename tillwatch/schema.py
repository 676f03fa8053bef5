"""Explicit input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("transaction_date", StringType()),
        StructField("transaction_time", StringType()),
        StructField("transaction_type", StringType()),
        StructField("account_type", StringType()),
        StructField("amount", DoubleType()),
        StructField("balance_before", DoubleType()),
        StructField("balance_after", DoubleType()),
        StructField("merchant", StringType()),
        StructField("location", StringType()),
        StructField("payment_method", StringType()),
        StructField("device_type", StringType()),
        StructField("transaction_status", StringType()),
        StructField("is_fraud", IntegerType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *TRANSACTION_SCHEMA.fields,
    ]
)

PROFILE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("total_transaction_amount", DoubleType()),
        StructField("average_transaction_amount", DoubleType()),
        StructField("transaction_count", LongType()),
        StructField("average_balance_before", DoubleType()),
        StructField("unique_merchants", LongType()),
        StructField("fraud_count", LongType()),
    ]
)

SEGMENT_ASSIGNMENT_SCHEMA = (
    "customer_id bigint, transaction_count bigint, previous_cluster_id int, cluster_id int, label string, "
    "squared_distance double, movement string"
)

EXPORT_LINE_SCHEMA = "file_name string, line_number bigint, line_text string"

SCORE_REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, model_name string, body string"
)

MODEL_OUTPUT_SCHEMA = (
    "score_id bigint, model_name string, transaction_id string, probability double, "
    "predicted_class int, is_fraud int"
)

EXPLORER_REQUEST_SCHEMA = (
    "request_id bigint, page int, per_page int, customer_id bigint, transaction_type string, "
    "payment_method string, location string, is_fraud int, min_amount double, "
    "max_amount double, search_text string"
)

TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)
PROFILE_MEASURES = tuple(PROFILE_SCHEMA.names[1:])
MONEY_COLUMNS = ("amount", "balance_before", "balance_after")

# Model input columns. Saved models depend on the column order within each group.
CATEGORY_COLUMNS = (
    "transaction_type",
    "account_type",
    "payment_method",
    "device_type",
    "location",
)
DERIVED_FEATURES = (
    "balance_change",
    "hour",
    "day_of_week",
    "day_of_month",
    "is_unusual_time",
    "zero_balance_after",
    "amount_to_balance_ratio",
)
NUMERIC_FEATURES = MONEY_COLUMNS + DERIVED_FEATURES
ENCODED_FEATURES = tuple(f"{name}_encoded" for name in CATEGORY_COLUMNS)
FRAUD_FEATURES = NUMERIC_FEATURES + ENCODED_FEATURES
ANOMALY_FEATURES = MONEY_COLUMNS + (
    "balance_change",
    "hour",
    "is_unusual_time",
    "amount_to_balance_ratio",
)
