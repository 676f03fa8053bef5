"""Searches over clean transactions, expressed as Spark filter conditions."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.functions.conditions import all_of, any_of

SUSPICIOUS_LIST_SIZE = 20

# Schema with one column per `Search` filter.
SEARCH_SCHEMA = (
    "customer_id bigint, transaction_type string, payment_method string, location string, "
    "is_fraud int, min_amount double, max_amount double, text string, pattern string"
)

_TEXT_COLUMNS = ("transaction_id", "merchant", "customer_id")

# Filter name -> (columns, predicate). A row matches if any column satisfies the predicate for the filter value.
_FILTERS: dict[str, tuple[tuple[str, ...], Callable[[str, Column], Column]]] = {
    "customer_id": (("customer_id",), lambda name, value: F.col(name) == value),
    "transaction_type": (
        ("transaction_type",),
        lambda name, value: F.lower(name) == F.lower(value),
    ),
    "payment_method": (
        ("payment_method",),
        lambda name, value: F.lower(name) == F.lower(value),
    ),
    "location": (("location",), lambda name, value: F.lower(name) == F.lower(value)),
    "is_fraud": (("is_fraud",), lambda name, value: F.col(name) == value),
    "min_amount": (("amount",), lambda name, value: F.col(name) >= value),
    "max_amount": (("amount",), lambda name, value: F.col(name) <= value),
    "text": (
        _TEXT_COLUMNS,
        lambda name, value: F.contains(_as_lowercase_string(name), F.lower(value)),
    ),
    "pattern": (
        _TEXT_COLUMNS,
        lambda name, value: F.rlike(_as_lowercase_string(name), value),
    ),
}


def _as_lowercase_string(name: str) -> Column:
    return F.expr(f"lower(string({name}))")


def id_order() -> Column:
    """Return the stable sort order for transaction listings: lexicographic by id, nulls last."""
    return F.asc_nulls_last("transaction_id")


def build_filter_condition(filters: Mapping[str, Column]) -> Column:
    """Combine the named `filters` with AND, ignoring any whose value is null."""
    conditions = []
    for name, value in filters.items():
        columns, predicate = _FILTERS[name]
        conditions.append(
            any_of([value.isNull(), *(predicate(column, value) for column in columns)])
        )
    return all_of(conditions)


def _validate_pattern(pattern: str) -> None:
    try:
        SparkSession.active().sql(
            "SELECT '' RLIKE :pattern", {"pattern": pattern}
        ).collect()
    except PySparkException as error:
        raise ValueError(f"Invalid regular expression: {pattern}") from error


@dataclass(frozen=True)
class Search:
    """Filters combined with AND. None or an empty string disables a filter; null column values never match.

    Category comparisons are case-insensitive, and the amount range is inclusive. `text`
    (a case-insensitive substring) and `pattern` (a regular expression) are matched against the
    lower-cased transaction id, the lower-cased merchant and the customer id cast to a string.
    """

    customer_id: int | None = None
    transaction_type: str | None = None
    payment_method: str | None = None
    location: str | None = None
    is_fraud: int | None = None
    min_amount: float | None = None
    max_amount: float | None = None
    text: str | None = None
    pattern: str | None = None

    def filters(self) -> dict[str, Any]:
        """Return the active filter values by name."""
        return {
            name: value for name, value in vars(self).items() if value not in (None, "")
        }

    def condition(self) -> Column:
        """Build the filter condition for this search. Raises ValueError if its pattern is invalid."""
        if self.pattern:
            _validate_pattern(self.pattern)
        return build_filter_condition(
            {name: F.lit(value) for name, value in self.filters().items()}
        )


def searched_columns(searches: Iterable[Search]) -> list[str]:
    """Return `transaction_id` and all other columns referenced by `searches`."""
    names = (
        column
        for search in searches
        for name in search.filters()
        for column in _FILTERS[name][0]
    )
    return list(dict.fromkeys(["transaction_id", *names]))


def with_matched_text(
    transactions: DataFrame, search_terms: Iterable[str]
) -> DataFrame:
    """Return one row per transaction and matching search term, with the term in `search_text`."""
    matches = F.array(
        *(F.when(Search(text=term).condition(), term) for term in search_terms)
    )
    return transactions.withColumn("search_text", F.explode(matches)).filter(
        "search_text IS NOT NULL"
    )


def page_after(
    transactions: DataFrame, last_id: str, page_size: int, ids: DataFrame | None = None
) -> DataFrame:
    """Return the page after `last_id` using keyset pagination, so cost is independent of page depth.

    The page's upper bound is computed from the distinct `ids` only, by default those of `transactions`.
    Full rows are then read only for that id range, using a filter that is pushed down to the scan.
    """
    id_col = F.col("transaction_id")
    ids = transactions if ids is None else ids
    page_ids = (
        ids.filter((id_col > last_id) | id_col.isNull())
        .orderBy(id_order())
        .limit(page_size)
    )
    max_id, has_null = page_ids.agg(F.max(id_col), F.bool_or(id_col.isNull())).first()
    on_page = ((id_col > last_id) & (id_col <= (max_id or last_id))) | (
        id_col.isNull() & bool(has_null)
    )
    return transactions.filter(on_page).orderBy(id_order()).limit(page_size)


def get_suspicious_transactions(
    transactions: DataFrame, limit: int = SUSPICIOUS_LIST_SIZE
) -> DataFrame:
    """Return the first `limit` fraudulent transactions in id order, for display alongside the fraud report."""
    return (
        transactions.filter(risk.is_fraud())
        .orderBy(id_order())
        .limit(limit)
        .withColumnRenamed("transaction_status", "status")
        .drop("account_type", "balance_before", "balance_after", "is_fraud")
    )
