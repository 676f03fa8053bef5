"""Tests for tokenization (against `tokenizers`) and packing (by round trip and against a sequential reference)."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import read_input_rows, collect_records
from tests.llm import corpora
from tillwatch.llm import packing, queries, tokenizing

SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003"]
FRAGMENTS = [*SPACES, "'s", "'", "word", "é", "я", "日本", "1", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.Encoder(tokenizing.read_tokenizer_file(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(
        tokenizing.read_tokenizer_file(queries.TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sort_and_check_pieces(pieces, window):
    """Return the pieces sorted by position, asserting that they fill the windows contiguously."""
    sorted_pieces = sorted(
        collect_records(pieces),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, window)
        assert 0 < piece["length"] <= window - piece["offset"]
        position += piece["length"]
    return sorted_pieces


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = tokenizing.read_tokenizer_file("word_bpe_49k.json")
    text = "Some  Words, here"
    ids, _ = tokenizing.Encoder(tokenizer_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


def test_distributed_packing_matches_sequential_deficit_round_robin(
    spark, encoder, ids_of
):
    rows = [(n, corpora.random_text(n, 20 + n % 30), "abc"[n % 3]) for n in range(90)]
    weights, window = {"a": 11, "b": 4, "c": 1}, 10
    pieces = packing.pack(
        corpora.table(spark, rows),
        encoder,
        0,
        window,
        weights,
        order_by=F.col("doc_id"),
    )
    pieces = sort_and_check_pieces(pieces, window)
    stream = [
        (piece["source"], token)
        for piece in pieces
        for token in np.frombuffer(piece["ids"], "<u4")
    ]

    queues = {
        name: [
            token
            for _, text, source in rows
            if source == name
            for token in [*ids_of(text), 0]
        ]
        for name in weights
    }
    assert all(
        [token for source, token in stream if source == name] == queues[name]
        for name in weights
    )
    deficits, expected = dict.fromkeys(weights, 0), []
    while all(queues.values()):
        for name, weight in weights.items():
            count, deficits[name] = divmod(
                deficits[name] + Fraction(weight * window, 16), 1
            )
            expected += [(name, token) for token in queues[name][:count]]
            del queues[name][:count]
    assert stream[: len(expected)] == expected
    counts_after_exhaustion = Counter(name for name, _ in stream[len(expected) :][:500])
    assert counts_after_exhaustion == pytest.approx({"b": 400, "c": 100}, abs=2)


@pytest.mark.parametrize(
    "options", [{"max_queues": 3}, {"weights": {None: 1, "s1": 0, "absent": 5}}]
)
def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, encoder, ids_of, options
):
    rows = corpora.edge_case_rows() + [
        (n, corpora.random_text(n, n), f"s{n % 6}") for n in range(30)
    ]
    pieces = sort_and_check_pieces(
        packing.pack(corpora.table(spark, rows), encoder, 7, 64, **options), 64
    )
    ids_by_occurrence = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(
            token_ids := ids_by_occurrence[piece["doc_id"], piece["first_place"]]
        )
        token_ids += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = Counter((row[0], *ids_of(row[1]), 7) for row in rows)
    assert (
        Counter((doc_id, *ids) for (doc_id, _), ids in ids_by_occurrence.items())
        == expected
    )


@pytest.mark.parametrize(
    ("tokens", "last_window"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_pads_last_window_unless_length_is_power_of_two(
    spark, encoder, tokens, last_window
):
    pieces = packing.pack(
        corpora.table(spark, [(n, None) for n in range(tokens)]), encoder, 0, 8
    )
    windows = collect_records(
        packing.build_sequences(pieces, pad_id=9, window=8).orderBy("sequence_id")
    )
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in windows] == [
        [0] * 8,
        last_window,
    ]


def test_empty_input_returns_no_rows(spark, encoder):
    assert packing.pack(corpora.table(spark, []), encoder, 0).count() == 0


def test_query_packs_all_tokens_and_preserves_source_proportions_per_window(
    spark, small_dir, ids_of
):
    ids_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4")
        for row in read_input_rows(small_dir, "documents")
    }
    packed_counts = Counter()
    window_counts = defaultdict(Counter)
    for piece in sort_and_check_pieces(queries.packed_pieces(spark, small_dir), 1024):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
        window_counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    corpus_counts = sum(window_counts.values(), Counter())
    for source_counts in list(window_counts.values())[:-1]:
        assert all(
            abs(source_counts[name] / 1024 - tokens / corpus_counts.total()) < 0.02
            for name, tokens in corpus_counts.items()
        )
