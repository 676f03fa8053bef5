"""Transaction explorer: search and paginate the clean transactions in a data directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import explorer, paging
from tillwatch.operators.explorer import Search
from tillwatch.operators.paging import DEFAULT_PAGE_SIZE, PageRequest
from tillwatch.runtime.scratch import materialize
from tillwatch.sources import tables


def search_transactions(
    spark: SparkSession, data_dir: str, search: Search
) -> DataFrame:
    """Return all transactions that match `search`."""
    return tables.read_transactions_where(spark, data_dir, search.condition())


def _fetch_page_ids(
    spark: SparkSession, data_dir: str, requests: Sequence[PageRequest]
) -> DataFrame:
    searches = list({request.search for request in requests})
    if len(searches) == 1 and searches[0].filters():
        # With a single search, filter in one scan and paginate only the matching ids.
        ids = materialize(
            search_transactions(spark, data_dir, searches[0]).select("transaction_id"),
            "matches",
        )
        return paging.get_page_ids(
            ids, [replace(request, search=Search()) for request in requests]
        )
    return paging.get_page_ids(
        tables.materialize_transactions(
            spark, data_dir, explorer.searched_columns(searches)
        ),
        requests,
    )


def fetch_pages(
    spark: SparkSession, data_dir: str, requests: Sequence[PageRequest]
) -> DataFrame:
    """Return the requested pages from `paging.get_page_ids`, joined with all transaction columns.

    Pagination reads only the searched columns. The rest are fetched just for the rows on those pages.
    """
    pages = materialize(_fetch_page_ids(spark, data_dir, requests), "pages")
    return paging.with_transactions(
        pages, tables.read_transactions_for_ids(spark, data_dir, pages)
    )


def fetch_page(
    spark: SparkSession,
    data_dir: str,
    search: Search,
    page: int = 1,
    per_page: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one sorted page of `search` results. Raises ValueError if `per_page` is below 1."""
    request = PageRequest(0, search, page, per_page)
    return (
        fetch_pages(spark, data_dir, [request]).drop("request_id").orderBy("position")
    )


def run_saved_searches(
    spark: SparkSession, data_dir: str, saved_searches: DataFrame
) -> DataFrame:
    """Return one row per saved search with its match count, page metadata and the ids on its page.

    Searches with a page size below 1 are marked invalid and are not run.
    """
    return paging.build_responses(
        saved_searches,
        _fetch_page_ids(spark, data_dir, paging.collect_valid_requests(saved_searches)),
    )
