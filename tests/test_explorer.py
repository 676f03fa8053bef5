"""Tests for search and pagination, using a filtered and sliced sorted list as the reference."""

import math

import pytest

from tests.helpers import (
    collect_column,
    collect_records,
    shuffle_rows,
    make_transactions,
)
from tillwatch.operators import explorer, paging
from tillwatch.operators.explorer import Search
from tillwatch.operators.paging import PageRequest
from tillwatch.runtime.scratch import materialize

# Sorted by code point, which differs from UTF-16 order for the last two strings.
IDS = ["", *sorted(f"T{i}" for i in range(1500)), 'q"\\', "\uffee", "\U0001f600", None]
ROWS = [
    {
        "transaction_id": transaction_id,
        "customer_id": i % 7,
        "amount": float(i),
        "merchant": f"Shop {i % 97}",
    }
    for i, transaction_id in enumerate(IDS)
]
SEARCHES = {
    Search(): lambda row: True,
    Search(customer_id=0, location=""): lambda row: row["customer_id"] == 0,
    Search(text="SHOP 96"): lambda row: row["merchant"] == "Shop 96",
    Search(pattern=r"^shop \d$", max_amount=700): lambda row: len(row["merchant"]) == 6
    and row["amount"] <= 700,
    Search(text="Shop ."): lambda row: False,
    Search(min_amount=9, max_amount=8): lambda row: False,
}


def test_pagination_matches_list_slicing_for_each_search(spark):
    combinations = [
        (search, page, size)
        for search in SEARCHES
        for page in (-3, 2, 9, 10**15)
        for size in (1, 7, 400)
    ]
    requests = [
        PageRequest(request_id, *combination)
        for request_id, combination in enumerate(combinations)
    ]
    transactions_df = materialize(shuffle_rows(make_transactions(spark, *ROWS)), "rows")
    results = collect_records(
        paging.get_page_ids(transactions_df, requests).orderBy("position")
    )
    for request in requests:
        matching_ids = [
            row["transaction_id"] for row in filter(SEARCHES[request.search], ROWS)
        ]
        total_pages = max(1, math.ceil(len(matching_ids) / request.per_page))
        page = min(max(request.page, 1), total_pages)
        expected = list(
            enumerate(
                matching_ids[(page - 1) * request.per_page : page * request.per_page],
                start=1,
            )
        )
        page_rows = [row for row in results if row["request_id"] == request.request_id]
        assert [(row["position"], row["transaction_id"]) for row in page_rows] == (
            expected or [(None, None)]
        )
        for row in page_rows:
            assert (row["total_records"], row["page"], row["total_pages"]) == (
                len(matching_ids),
                page,
                total_pages,
            )


def test_keyset_pagination_returns_null_id_last(spark):
    page_df = explorer.page_after(make_transactions(spark, *ROWS), "T999", 10)
    assert collect_column(page_df, "transaction_id") == IDS[-4:]


def test_invalid_requests_are_rejected_before_searching(spark):
    with pytest.raises(ValueError, match="regular expression"):
        Search(pattern="(").condition()
    with pytest.raises(ValueError, match="per_page"):
        PageRequest(1, per_page=0)
    with pytest.raises(ValueError, match="id of its own"):
        paging.get_page_ids(
            make_transactions(spark), [PageRequest(1), PageRequest(1, page=2)]
        )
