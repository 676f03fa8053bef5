"""Pagination of search results, supporting deep pages and batches of searches.

`OFFSET` sends all skipped rows through a single task. Instead, randomly sampled ids split the id
range into blocks. One scan counts each search's matches per block to find the few blocks that
overlap a requested page, and a second scan numbers the matches in those blocks only. The full
table is never sorted or shuffled, but it is read several times, so it should be materialized.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators import explorer
from tillwatch.operators.explorer import Search
from tillwatch.operators.joins import broadcast_if_small, null_safe_join
from tillwatch.operators.ordering import block_number
from tillwatch.runtime.frames import collect_records, create_local_dataframe
from tillwatch.runtime.scratch import materialize

DEFAULT_PAGE_SIZE = 25

_REQUESTS_PER_PASS = 64
_PAGE_METADATA_COLUMNS = (
    "request_id",
    "total_records",
    "page",
    "per_page",
    "total_pages",
)
_PAGE_SCHEMA = (
    "request_id bigint, total_records bigint, page bigint, per_page int, total_pages bigint, "
    "position int, transaction_id string"
)


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of search results. Out-of-range pages are clamped to the first or last page."""

    request_id: int
    search: Search = Search()
    page: int = 1
    per_page: int = DEFAULT_PAGE_SIZE

    def __post_init__(self) -> None:
        if self.per_page < 1:
            raise ValueError(f"per_page must be at least 1, not {self.per_page}")


def _locate_pages(blocks_df: DataFrame, requests: Sequence[PageRequest]) -> DataFrame:
    """Return each request's page metadata and `filters`, with one row per block that overlaps its page.

    `start` is the offset of the block's first match relative to the start of the page.
    """
    searches = list(dict.fromkeys(request.search for request in requests))
    requests_df = create_local_dataframe(
        blocks_df.sparkSession,
        (
            vars(r)
            | {"search": searches.index(r.search), "filters": r.search.filters()}
            for r in requests
        ),
        f"request_id bigint, page bigint, per_page int, search int, filters struct<{explorer.SEARCH_SCHEMA}>",
    )
    search_window = Window.partitionBy("search")
    block_offsets = (
        blocks_df.groupBy("block")
        .agg(
            F.array(
                *(F.sum(search.condition().cast("int")) for search in searches)
            ).alias("counts")
        )
        .select("block", F.posexplode("counts").alias("search", "count"))
        .filter("count > 0")
        .withColumn(
            "earlier",
            F.sum("count").over(search_window.orderBy("block")) - F.col("count"),
        )
        .withColumn("total_records", F.sum("count").over(search_window))
    )
    return (
        requests_df.join(block_offsets, "search", "left")
        .fillna(0, ["total_records"])
        .withColumn(
            "total_pages",
            F.expr("greatest(1, (total_records + per_page - 1) div per_page)"),
        )
        .withColumn("page", F.expr("greatest(1, least(page, total_pages))"))
        .withColumn("start", F.expr("earlier - (page - 1) * per_page"))
        .filter("block IS NULL OR (start < per_page AND start + count > 0)")
        .select(*_PAGE_METADATA_COLUMNS, "filters", "block", "start")
    )


def _number_matches(blocks_df: DataFrame, requests: Sequence[PageRequest]) -> DataFrame:
    page_blocks = materialize(_locate_pages(blocks_df, requests), "pages")
    filters = {
        name: F.col(f"filters.{name}")
        for request in requests
        for name in request.search.filters()
    }
    row_number = F.row_number().over(
        Window.partitionBy("request_id", "block").orderBy(explorer.id_order())
    )
    return (
        blocks_df.join(broadcast_if_small(page_blocks), "block")
        .filter(explorer.build_filter_condition(filters))
        .withColumn("position", F.col("start") + row_number)
        .filter("position BETWEEN 1 AND per_page")
        .select(
            *_PAGE_METADATA_COLUMNS, F.col("position").cast("int"), "transaction_id"
        )
        .unionByName(
            page_blocks.filter("block IS NULL").select(*_PAGE_METADATA_COLUMNS),
            allowMissingColumns=True,
        )
    )


def get_page_ids(transactions: DataFrame, requests: Sequence[PageRequest]) -> DataFrame:
    """Return one row per request and `transaction_id` on its page, with a one-based `position`.

    Every row includes the request's `total_records`, `page`, `per_page` and `total_pages`.
    A request with no matches produces a single metadata row with a null position.
    """
    if len({request.request_id for request in requests}) < len(requests):
        raise ValueError("Every page request needs an id of its own")
    if not requests:
        return create_local_dataframe(transactions.sparkSession, [], _PAGE_SCHEMA)
    blocks_df = transactions.withColumn(
        "block", block_number(transactions, "transaction_id")
    )
    page_dfs = (
        _number_matches(blocks_df, batch)
        for batch in batched(requests, _REQUESTS_PER_PASS)
    )
    return functools.reduce(DataFrame.unionByName, page_dfs)


def with_transactions(pages: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join all columns of `transactions` onto the output of `get_page_ids`."""
    joined_df = null_safe_join(
        pages.filter("position IS NOT NULL"), transactions, "transaction_id", "inner"
    )
    return pages.filter("position IS NULL").unionByName(
        joined_df, allowMissingColumns=True
    )


def _has_valid_page_size() -> Column:
    return F.coalesce("per_page", F.lit(DEFAULT_PAGE_SIZE)) >= 1


def collect_valid_requests(saved_searches: DataFrame) -> list[PageRequest]:
    """Collect saved searches as page requests, skipping those with a page size below 1."""
    valid_df = saved_searches.filter(_has_valid_page_size()).fillna(
        {"page": 1, "per_page": DEFAULT_PAGE_SIZE}
    )
    filter_cols = valid_df.drop("request_id", "page", "per_page", "search_text").columns
    requests_df = valid_df.select(
        "request_id",
        "page",
        "per_page",
        F.struct(*filter_cols, F.col("search_text").alias("text")).alias("search"),
    )
    return [
        PageRequest(**request | {"search": Search(**request["search"])})
        for request in collect_records(requests_df, "saved searches")
    ]


def build_responses(saved_searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per saved search with `is_valid`, its page metadata and the ids on its page."""
    entry = F.when(
        F.col("position").isNotNull(), F.struct("position", "transaction_id")
    )
    responses = pages.groupBy(*_PAGE_METADATA_COLUMNS).agg(
        F.sort_array(F.collect_list(entry))["transaction_id"].alias("transaction_ids")
    )
    return saved_searches.select(
        "request_id", _has_valid_page_size().alias("is_valid")
    ).join(responses, "request_id", "left")
