"""Feature engineering for transactions. No feature is derived from the fraud label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import features, parsing
from tillwatch.schema import MONEY_COLUMNS, NUMERIC_FEATURES

INPUT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_time",
    *MONEY_COLUMNS,
)


def _column_or_null(transactions: DataFrame, name: str) -> Column:
    return F.col(name) if name in transactions.columns else F.lit(None).cast("string")


def with_features(transactions: DataFrame) -> DataFrame:
    """Add the seven derived features. A missing date or time column is treated as unparseable."""
    hour = parsing.clock_hour(_column_or_null(transactions, "transaction_time"))
    date = parsing.calendar_date(_column_or_null(transactions, "transaction_date"))
    return transactions.withColumns(
        features.time_features(hour, date) | features.balance_features()
    )


def with_model_inputs(transactions: DataFrame) -> DataFrame:
    """Apply `with_features`, then fill nulls in the ten numeric features with 0."""
    return with_features(transactions).fillna(0, list(NUMERIC_FEATURES))
