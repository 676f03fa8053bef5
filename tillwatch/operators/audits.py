"""Data-quality reports on the raw export, before cleaning and fallback values mask any issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwatch.functions import parsing, risk
from tillwatch.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def _invalid_value_conditions() -> dict[str, Column]:
    date = F.col("transaction_date")
    time = F.col("transaction_time")
    return {
        "transaction_date": (date != "") & parsing.calendar_date(date).isNull(),
        "transaction_time": (time != "") & parsing.clock_hour(time).isNull(),
        "is_fraud": ~risk.is_labelled(),
    }


def audit_missing_values(raw: DataFrame) -> DataFrame:
    """Count the null, empty and invalid values in each column in a single pass."""
    invalid_conditions = _invalid_value_conditions()
    zero = F.lit(0).cast("bigint")

    def profile_column(name: str) -> Column:
        is_string = TRANSACTION_SCHEMA[name].dataType == StringType()
        return F.named_struct(
            F.lit("column_name"),
            F.lit(name),
            F.lit("filled"),
            F.count(name),
            F.lit("empty_count"),
            F.count_if(F.col(name) == "") if is_string else zero,
            F.lit("invalid_count"),
            (
                F.count_if(invalid_conditions[name])
                if name in invalid_conditions
                else zero
            ),
        )

    return (
        raw.agg(
            F.count("*").alias("total_rows"),
            F.array(*map(profile_column, TRANSACTION_COLUMNS)).alias("findings"),
        )
        .select("total_rows", F.inline("findings"))
        .select(
            "column_name",
            "total_rows",
            (F.col("total_rows") - F.col("filled")).alias("null_count"),
            "empty_count",
            "invalid_count",
        )
    )


def audit_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Report each duplicate id with its row count, number of distinct versions and label conflict flag.

    Versions are counted by grouping on all columns first, which spreads a hot key across tasks.
    """
    versions = raw.groupBy(*TRANSACTION_COLUMNS).count()
    labels = F.when(risk.is_labelled(), F.col("is_fraud"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.coalesce(F.min(labels) < F.max(labels), F.lit(False)).alias(
                "label_conflict"
            ),
        )
        .filter(F.col("copies") > 1)
    )
