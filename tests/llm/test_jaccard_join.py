"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random

import pytest

from tests.helpers import (
    collect_by_key,
    collect_column,
    read_input_rows,
    collect_records,
)
from tests.llm import corpora
from tillwatch.llm import jaccard_join, queries, shingles
from tillwatch.llm.jaccard_join import SimilarityConfig
from tillwatch.llm.support.components import connected_components
from tillwatch.llm.support.workspace import Workspace
from tillwatch.runtime.frames import create_local_dataframe


def brute_force_pairs(rows, similarity):
    shingle_sets = {}
    for doc_id, text in corpora.texts_by_id(rows).items():
        words, size = corpora.split_words(text), similarity.words
        shingle_sets[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
    pairs = {}
    for left_id, right_id in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        union = len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        if overlap and overlap >= similarity.ratio * union:
            pairs[left_id, right_id] = overlap / union
    return shingle_sets, pairs


def brute_force_components(rows, similarity=SimilarityConfig()):
    shingle_sets, pairs = brute_force_pairs(rows, similarity)
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for pair in pairs:
        low, high = sorted(labels[doc_id] for doc_id in pair)
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        n: {"doc_id": n, "n_shingles": len(shingle_sets[n]), "component_id": labels[n]}
        for n in shingle_sets
    }


def near_duplicate_rows():
    """Return near-duplicates above and below the threshold, a transitive chain and a large cluster."""
    chain_words = [f"s{n}" for n in range(400)]
    texts = [
        corpora.apply_random_edits(corpora.random_text(n % 8, 120), n, n % 5)
        for n in range(64)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        corpora.apply_random_edits(corpora.random_text("crowd", 150), n, 1 + n % 3)
        for n in range(120)
    ]
    texts += ["Same  WORDS\there", "same words here", "É b", "é b"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + corpora.edge_case_rows()


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(words=2, threshold=0.5, orders=2)],
)
def test_components_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(shingles, "_BATCH_BYTES", 10_000)
    components_df = jaccard_join.find_components(
        corpora.table(spark, near_duplicate_rows()), similarity
    )
    assert collect_by_key(components_df, "doc_id") == brute_force_components(
        near_duplicate_rows(), similarity
    )


def test_salting_posting_lists_preserves_pairs_of_distinct_shingle_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_SALT", 16)
    shingle_sets, expected = brute_force_pairs(
        near_duplicate_rows(), SimilarityConfig()
    )
    pairs_df, members_df = jaccard_join.similar_pairs(
        corpora.table(spark, near_duplicate_rows())
    )
    representatives = {
        row["doc_id"]: row["representative"] for row in collect_records(members_df)
    }
    assert representatives == {
        n: (
            min(
                other
                for other in shingle_sets
                if shingle_sets[other] == shingle_sets[n]
            )
            if shingle_sets[n]
            else n
        )
        for n in shingle_sets
    }
    assert sorted(tuple(row.values()) for row in collect_records(pairs_df)) == sorted(
        (*pair, jaccard)
        for pair, jaccard in expected.items()
        if all(representatives[doc_id] == doc_id for doc_id in pair)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q"),
        (4, "k l m n o p q r"),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        docs := corpora.table(spark, [*rows, (5, ""), (6, "")])
    )
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_column(deduplicated_df, "doc_id")
    ) == [1, 3, 4, 5, 6]


@pytest.mark.parametrize("excerpts", [(), (0, 70)])
def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(
    spark, monkeypatch, excerpts
):
    candidate_counts = []
    original_verify = jaccard_join._JaccardJoin.verify

    def verify_spy(join, candidates):
        candidate_counts.append(
            candidates.select("one.doc_id", "other.doc_id")
            .toDF("one", "other")
            .distinct()
            .count()
        )
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", verify_spy)
    words = corpora.random_text("crowd", 150).split()
    rows = [(n, corpora.apply_random_edits(" ".join(words), n, 1)) for n in range(1000)]
    # Excerpts have no unique shingles, so they are chosen as pivots first, but they match no other document.
    rows += [(1000 + start, " ".join(words[start : start + 80])) for start in excerpts]
    component_ids = set(
        collect_column(
            jaccard_join.find_components(corpora.table(spark, rows)), "component_id"
        )
    )
    assert component_ids == {0, *(1000 + start for start in excerpts)}
    assert sum(candidate_counts) < (5 + len(excerpts)) * len(rows)


def test_long_path_forms_single_component(spark):
    path = random.Random(1).sample(range(40), 40)
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in zip(path, path[1:])], "a long, b long"
    )
    with Workspace(spark, "test") as workspace:
        assert sorted(connected_components(edges_df, workspace).collect()) == [
            (node, 0) for node in range(1, 40)
        ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_components(corpora.table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    assert collect_by_key(
        queries.near_copies(spark, small_dir), "doc_id"
    ) == brute_force_components(rows)
