"""Tests for the positive-unlabelled (PU) toxicity classifier on held-out data."""

import numpy as np
import pytest

from tests.helpers import (
    collect_by_key,
    collect_column,
    read_input_rows,
    collect_records,
)
from tests.llm import corpora
from tillwatch.llm import queries, toxicity
from tillwatch.runtime.frames import create_local_dataframe


def make_text(doc_id):
    """Generate random text, appending synthetic insults with a shared stem to every fifth document."""
    insults = f" Grumble{doc_id}, grumble{doc_id % 7}x!" if doc_id % 5 == 0 else ""
    return corpora.random_text(doc_id, 60) + insults


def labels(spark, *rows):
    return create_local_dataframe(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
        "doc_id long, toxic int",
    )


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = corpora.table(
        spark, [(n, make_text(n)) for n in range(600)] + corpora.edge_case_rows()
    )
    return toxicity.fit(docs_df, spark.range(0, 600, 15).toDF("doc_id"), prior=0.2)


def test_detects_unseen_toxic_documents_with_one_third_of_positives_labelled(
    spark, classifier
):
    filtered_df = toxicity.drop_toxic(
        docs_df := corpora.table(spark, [(n, make_text(n)) for n in range(1000, 1200)]),
        classifier,
    )
    assert filtered_df.columns == docs_df.columns and sorted(
        collect_column(filtered_df, "doc_id")
    ) == [n for n in range(1000, 1200) if n % 5]


def test_edge_cases_score_as_non_toxic_and_long_text_is_not_truncated(
    spark, classifier
):
    rows = [
        *corpora.edge_case_rows(),
        (7, corpora.random_text(7, 20_000) + " grumbler" * 20),
    ]
    scores = collect_column(
        corpora.table(spark, rows).select(classifier.score().alias("score")), "score"
    )
    assert (
        scores[0] == scores[1]
        and all(0 < score < 0.5 for score in scores[:-1])
        and scores[-1] > 0.5
    )


def test_save_load_round_trip_preserves_scores(spark, classifier, tmp_path):
    classifier.save(spark, path := f"{tmp_path}/toxicity.json")
    docs_df = corpora.table(spark, [(n, make_text(n)) for n in range(20)])
    original_scores, loaded_scores = zip(
        *docs_df.select(
            classifier.score(), toxicity.Classifier.load(spark, path).score()
        ).collect()
    )
    assert loaded_scores == original_scores and min(
        loaded_scores
    ) < toxicity.THRESHOLD < max(loaded_scores)


def test_non_negative_pu_risk_gradient_matches_finite_differences():
    is_confirmed = np.array([True, True, False, False, False])
    prior = 0.4

    def compute_risks(margins):
        scores = 1 / (1 + np.exp(-margins))
        return np.array(
            [
                prior * (1 - scores[:2].mean()),
                scores[2:].mean() - prior * scores[:2].mean(),
            ]
        )

    for margins, signs in [
        (np.array([1, 0, 1, -1, 0.5]), (1, 1)),
        (np.array([3, 3, -3, -3, -3.0]), (0, -1)),
    ]:
        numerical_gradient = [
            (compute_risks(margins + 1e-6 * step) - compute_risks(margins))
            @ signs
            / 1e-6
            for step in np.eye(5)
        ]
        assert toxicity.risk_gradient(margins, is_confirmed, prior) == pytest.approx(
            numerical_gradient, abs=1e-6
        )


def test_scores_equal_prior_when_all_texts_are_null(spark):
    docs_df = corpora.table(spark, [(n, None) for n in range(5)])
    labels_df = labels(
        spark, (0, 1), (0, 0), (1, 0), (2, 0), (3, 0), (4, None), (None, 1), (99, 1)
    )
    score = toxicity.fit_from_labels(docs_df, labels_df).score().alias("score")
    assert collect_column(docs_df.select(score), "score") == pytest.approx([0.25] * 5)


def test_classifier_fit_on_empty_input_drops_no_documents(spark):
    classifier = toxicity.fit_from_labels(corpora.table(spark, []), labels(spark))
    assert (
        toxicity.drop_toxic(corpora.table(spark, [(1, "anything")]), classifier).count()
        == 1
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    scored_by_id = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    held_out = [
        row
        for row in read_input_rows(data_dir, "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    predictions_by_label = [
        [
            scored_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    assert len(scored_by_id) == len(read_input_rows(data_dir, "documents"))
    assert (
        np.mean(predictions_by_label[0]) <= 0.03
        and np.mean(predictions_by_label[1]) >= 0.6
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flip_held_out_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = queries.read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = [
        collect_records(queries.toxicity_scores(spark, input_dir).orderBy("doc_id"))
        for input_dir in (small_dir, tmp_path)
    ]
    assert results[0] == results[1]
