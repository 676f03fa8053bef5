"""Tests that validate each pipeline stage's output against its input."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import collect_by_key, read_input_rows, collect_records
from tests.llm import corpora
from tillwatch.llm import packing, queries, tokenizing
from tillwatch.llm.support.workspace import Workspace


def compute_outputs(spark, docs, data_dir):
    outputs = []
    with Workspace(spark, "test") as workspace:
        for _, stage in corpus_pipeline.STAGES:
            outputs.append(
                collect_records(docs := workspace.store(stage(spark, docs, data_dir)))
            )
    return outputs


def test_drops_injected_documents_at_expected_stage_and_packs_the_rest(spark, data_dir):
    clean_text = corpora.random_text("clean", 200)
    # The insults are synthetic test data.
    injected_texts = [
        clean_text + " idiot moron scum loser",
        clean_text,
        clean_text,
        corpora.apply_random_edits(clean_text, 1, 1),
    ]
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(data_dir, "documents")
    ]
    docs = corpora.table(
        spark, rows + list(enumerate(injected_texts, 10**6)) + corpora.edge_case_rows()
    )
    *filter_outputs, mixed, pieces = compute_outputs(spark, docs, data_dir)

    retained_indices = [
        {row["doc_id"] - 10**6 for row in rows if 0 <= row["doc_id"] - 10**6 < 4}
        for rows in filter_outputs[1:]
    ]
    assert retained_indices == [{2, 3}, {2}] and 10**6 + 1 in {
        row["doc_id"] for row in filter_outputs[0]
    }
    previous_rows = {tuple(row.items()) for row in collect_records(docs)}
    for rows in [*filter_outputs, mixed]:
        assert previous_rows >= (previous_rows := {tuple(row.items()) for row in rows})
    assert len({row["text"] or "" for row in filter_outputs[1]}) == len(
        filter_outputs[1]
    )
    doc_counts = Counter(row["doc_id"] for row in mixed)
    packed_tokens = Counter()
    for piece in pieces:
        packed_tokens[piece["doc_id"], piece["doc_tokens"]] += piece["length"]
    assert {
        doc_id: tokens / size for (doc_id, size), tokens in packed_tokens.items()
    } == doc_counts and max(doc_counts.values()) > 1


def test_all_stages_handle_empty_input(spark, small_dir):
    assert (
        compute_outputs(
            spark, queries.read_table(spark, small_dir, "documents").limit(0), small_dir
        )
        == [[]] * 5
    )


def test_output_survives_workspace_cleanup_and_decodes_to_original_text(
    spark, small_dir
):
    pieces = corpus_pipeline.run(spark, small_dir)
    windows = collect_by_key(
        packing.build_sequences(pieces, queries.END_ID), "sequence_id"
    )
    ids_by_occurrence = {}
    assert windows and windows.keys() == set(range(len(windows)))
    for piece in pieces.orderBy("start").collect():
        ids = np.frombuffer(windows[piece.sequence_id]["ids"], "<u4")[piece.offset :][
            : piece.length
        ]
        ids_by_occurrence.setdefault((piece.doc_id, piece.first_place), []).extend(
            ids.tolist()
        )
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(small_dir, "documents")
    }
    tokenizer = Tokenizer.from_str(
        tokenizing.read_tokenizer_file(queries.TOKENIZER_FILE)
    )
    for (doc_id, _), (*ids, end_id) in ids_by_occurrence.items():
        assert (tokenizer.decode(ids, skip_special_tokens=False), end_id) == (
            texts[doc_id],
            queries.END_ID,
        )
