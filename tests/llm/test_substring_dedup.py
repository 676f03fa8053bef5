"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_by_key, read_input_rows
from tests.llm import corpora
from tillwatch.llm import induced_sorting, queries, substring_dedup
from tillwatch.llm.support import spill

FRAGMENTS = [b"\0", b"a", b"b", b"\xff", b"aaaaa", b"ababab", b"ba\0ba\0ba\0"]


def brute_force_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in corpora.texts_by_id(rows).items():
        data, spans = text.encode(), []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) not in seen:
                seen.add(window)
            elif spans and spans[-1]["end"] >= start:
                spans[-1]["end"] = start + length
            else:
                spans.append({"start": start, "end": start + length})
        bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
        deduped_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": spans,
            "kept": deduped_bytes,
        }
    return results


@settings(max_examples=120, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60),
    st.integers(1, 3),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(fragments, repeats, memory_items):
    data = b"".join(fragments) * repeats
    suffix_array, lcp_array = induced_sorting.suffix_array(
        np.frombuffer(data, np.uint8), memory_items
    )
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert suffix_array.tolist() == [len(data) - len(suffix) for suffix in suffixes]
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_suffix_sort_spills_to_disk_when_shard_is_100x_memory_limit(monkeypatch):
    data = (corpora.random_text(1, 4000) * 2).encode()
    spill_files = []
    original_spill_file = spill.spill_file
    monkeypatch.setattr(
        spill,
        "spill_file",
        lambda: spill_files.append(original_spill_file()) or spill_files[-1],
    )
    suffix_array, _ = induced_sorting.suffix_array(
        np.frombuffer(data, np.uint8), len(data) // 100
    )
    assert spill_files and sorted(suffix_array) == list(range(len(data)))
    assert all(
        data[start:] < data[next_start:]
        for start, next_start in zip(suffix_array, suffix_array[1:])
    )


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rows = [(1, "ab"), (2, "cd"), (3, "abcd"), (4, "-abcd-abcde"), (5, "zzzzzz")]
    result = collect_by_key(
        substring_dedup.remove_repeats(corpora.table(spark, rows), length=4), "doc_id"
    )
    assert [result[doc_id]["kept"] for doc_id in range(1, 6)] == [
        b"ab",
        b"cd",
        b"abcd",
        b"-e",
        b"z",
    ]


@pytest.mark.parametrize(
    ("length", "pieces_per_salt"), [(100, 1024), (100, 2), (9, 50), (1, 1024)]
)
def test_dedup_matches_brute_force_on_edge_cases(
    spark, monkeypatch, length, pieces_per_salt
):
    monkeypatch.setattr(substring_dedup, "_BATCH_BYTES", 20_000)
    passage = corpora.random_text("passage", 60)
    base_text = corpora.random_text("base", 300)
    rows = [
        (n, f"{corpora.random_text(n, n)} {passage} {corpora.random_text(-n, n % 7)}")
        for n in range(40)
    ]
    rows += [
        (100 + n, corpora.apply_random_edits(base_text, n, n % 4)) for n in range(12)
    ] + corpora.edge_case_rows()
    deduped_df = substring_dedup.remove_repeats(
        corpora.table(spark, rows), length, 200_000, pieces_per_salt, 5000
    )
    assert collect_by_key(deduped_df, "doc_id") == brute_force_dedup(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_repeats(corpora.table(spark, [])).count() == 0


def test_query_counts_and_hashes_match_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        [
            (row["doc_id"], row["text"])
            for row in read_input_rows(small_dir, "documents")
        ],
        100,
    )
    actual = collect_by_key(queries.repeated_passages(spark, small_dir), "doc_id")
    assert {doc_id: tuple(row.values())[1:] for doc_id, row in actual.items()} == {
        doc_id: (
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in map(dict.values, expected.values())
    }
