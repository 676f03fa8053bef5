"""Exact sums and ratios that are independent of aggregation order.

Monetary values are stored as doubles but summed as decimals, and quotients are rounded once using
integer arithmetic. Reports therefore match to the cent regardless of partitioning.
Values with more than 22 integer digits raise an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ADDEND_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"


def to_decimal(col_name: str) -> Column:
    """Cast `col_name` to decimal so it can be summed without floating-point error."""
    return F.col(col_name).cast(_ADDEND_TYPE)


def total(col_name: str) -> Column:
    """Return an aggregate expression for the exact sum of non-null values in `col_name`."""
    return F.sum(to_decimal(col_name))


def round_money(amount: Column) -> Column:
    """Round an exact amount to two decimal places and cast it to double."""
    return F.round(amount, 2).cast("double")


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide by a non-negative `denominator`, rounding half away from zero to `scale` decimal places.

    Returns null if the denominator is 0. Plain decimal division would cause double rounding: it
    rounds to six places first, which turns quotients just below the midpoint into ties.
    """
    scale_factor = 10**scale
    divisor = F.when(denominator > 0, denominator.cast(TOTAL_TYPE))
    dividend = F.abs(numerator.cast(TOTAL_TYPE)) * scale_factor + divisor / 2
    scaled_quotient = (
        (dividend - dividend % divisor) / divisor * F.signum(numerator).cast("int")
    )
    return scaled_quotient.cast("double") / scale_factor


def percentage(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole` to two decimal places, or null if `whole` is 0."""
    return ratio(part * 100, whole)
