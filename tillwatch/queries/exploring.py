"""Filter, search and paginate the clean transactions. Default arguments are example searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import risk
from tillwatch.functions.conditions import any_of
from tillwatch.operators import explorer, paging
from tillwatch.operators.explorer import Search
from tillwatch.operators.paging import PageRequest
from tillwatch.plans import searching
from tillwatch.schema import TRANSACTION_COLUMNS
from tillwatch.sources import tables

EXAMPLE_SEARCH = Search(
    customer_id=4200000017,
    transaction_type="upi",
    payment_method="Upi",
    location="VELEKKIPUR",
    is_fraud=0,
    min_amount=100,
    max_amount=20000,
    text="Txn1",
)


def explore_by_customer(
    spark: SparkSession, data_dir: str, customer_id: int = 4200000017
) -> DataFrame:
    """Return all transactions for one customer."""
    return searching.search_transactions(
        spark, data_dir, Search(customer_id=customer_id)
    )


def explore_by_category(
    spark: SparkSession,
    data_dir: str,
    transaction_type: str = "bank transfer",
    payment_method: str = "NET BANKING",
    location: str = "velekkipur",
) -> DataFrame:
    """Filter transactions by type, payment method and location, ignoring case."""
    search = Search(
        transaction_type=transaction_type,
        payment_method=payment_method,
        location=location,
    )
    return searching.search_transactions(spark, data_dir, search)


def explore_fraud_amount_range(
    spark: SparkSession,
    data_dir: str,
    min_amount: float = 1000,
    max_amount: float = 50000,
) -> DataFrame:
    """Return fraudulent transactions within an inclusive amount range."""
    return searching.search_transactions(
        spark,
        data_dir,
        Search(is_fraud=1, min_amount=min_amount, max_amount=max_amount),
    )


def explore_search_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "^txn[0-9]*777|^vel[a-z]* (fuel|cafe)|^50+10",
) -> DataFrame:
    """The transactions whose id, merchant or customer matches a regular expression."""
    return searching.search_transactions(spark, data_dir, Search(pattern=pattern))


def explore_search(
    spark: SparkSession,
    data_dir: str,
    texts: Sequence[str] = ("CAFÉ", "(online)", "txn10000", "00017"),
) -> DataFrame:
    """Find the transactions whose id, merchant or customer id contains each search text, in one pass."""
    matches_any = any_of(Search(text=text).condition() for text in texts)
    columns = ["transaction_id", "customer_id", "merchant", "amount"]
    matched_df = explorer.with_matched_text(
        tables.read_transactions_where(spark, data_dir, matches_any, columns), texts
    )
    return matched_df.select("search_text", *columns)


def explore_page(
    spark: SparkSession,
    data_dir: str,
    pages: Sequence[int] = (0, 40, 100_000, 1_000_000_000),
) -> DataFrame:
    """Return the given pages of all transactions in id order, clamping out-of-range page numbers."""
    return (
        searching.fetch_pages(
            spark, data_dir, [PageRequest(request_id=page, page=page) for page in pages]
        )
        .filter("position IS NOT NULL")
        .withColumnRenamed("request_id", "requested_page")
        .select(
            "requested_page",
            "position",
            "page",
            "total_pages",
            "total_records",
            *TRANSACTION_COLUMNS,
        )
    )


def explore_combined(
    spark: SparkSession,
    data_dir: str,
    search: Search = EXAMPLE_SEARCH,
    page: int = 3,
    per_page: int = 20,
) -> DataFrame:
    """Return one page of a search combining all filters, with match and page counts on each row."""
    return searching.fetch_page(spark, data_dir, search, page, per_page)


def explore_next_page(
    spark: SparkSession,
    data_dir: str,
    last_id: str = "TXN100001000",
    per_page: int = paging.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page after `last_id` using keyset pagination, which is cheap on large tables."""
    ids = tables.read_clean_transactions(spark, data_dir, ["transaction_id"])
    return explorer.page_after(
        tables.read_clean_transactions(spark, data_dir, few_ids=True),
        last_id,
        per_page,
        ids,
    )


def suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 fraudulent transactions in id order."""
    return explorer.get_suspicious_transactions(
        tables.read_transactions_where(spark, data_dir, risk.is_fraud())
    )


def answer_explorer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and requested page for each saved search."""
    saved_searches = tables.read_source_table(spark, data_dir, "explorer_requests")
    return searching.run_saved_searches(spark, data_dir, saved_searches)
