"""Derived feature expressions shared by training, batch scoring and streaming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults for missing or unparseable times and dates.
FALLBACK_HOUR = 12
FALLBACK_DAY_OF_WEEK = 0
FALLBACK_DAY_OF_MONTH = 1

# Inclusive range of hours in which payments are considered normal.
USUAL_HOURS = (5, 23)


def time_features(hour: Column, date: Column) -> dict[str, Column]:
    """Build date and time features for a payment. Day of week starts at Monday = 0."""
    hour = F.coalesce(hour, F.lit(FALLBACK_HOUR))
    return {
        "hour": hour,
        "day_of_week": F.coalesce(F.weekday(date), F.lit(FALLBACK_DAY_OF_WEEK)),
        "day_of_month": F.coalesce(F.dayofmonth(date), F.lit(FALLBACK_DAY_OF_MONTH)),
        "is_unusual_time": (~hour.between(*USUAL_HOURS)).cast("int"),
    }


def balance_features() -> dict[str, Column]:
    """Build balance features from `amount`, `balance_before` and `balance_after`."""
    amount = F.col("amount")
    before = F.col("balance_before")
    after = F.col("balance_after")
    return {
        "balance_change": before - after,
        "zero_balance_after": after.eqNullSafe(0).cast("int"),
        "amount_to_balance_ratio": F.when(before > 0, amount / (before + 1)).otherwise(
            amount
        ),
    }
