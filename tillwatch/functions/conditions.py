"""Helpers for combining any number of filter conditions."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Evaluates to true if there are none."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. Evaluates to false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))
