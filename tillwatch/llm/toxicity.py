"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic documents but rarely label clean ones. Unlabelled text is therefore
treated as the negative class, and the loss contributed by its toxic fraction is subtracted.
The corrected risk is constrained to be non-negative, since a negative value indicates
overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import draws
from tillwatch.llm.support import arrays, documents, hashing
from tillwatch.llm.support.workspace import Workspace
from tillwatch.runtime import files

THRESHOLD = 0.5

_STEM_BYTES = range(4, 13)
_TYPICAL_WORDS, _FEW_WORDS = 300, 50
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_BATCH_BYTES = 2 * 2**20
_MIN_PRIOR = 1e-6
# Cap the term frequency per document so that a single spam text cannot get a feature selected.
_MAX_TERM_FREQUENCY = 4
_COUNT_COLUMNS = ("confirmed", "unlabelled", "witnesses")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first three limit the sample size, as training runs in one process."""

    max_confirmed: int = 10_000
    max_unlabelled: int = 30_000
    max_features: int = 1024
    # Feature selection thresholds: the G-statistic (twice the log-likelihood ratio) for over-representation
    # in confirmed documents, and the fraction of occurrences in toxic documents, estimated from the prior.
    min_evidence: float = 10.0
    min_precision: float = 0.3
    weight_decay: float = 0.1
    steps: int = 300
    step_size: float = 0.1


def _term_counts(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and count of each text's features, plus the word count per text.

    A feature is a lower-cased word or one of its stems, which let related words share a weight.
    If `vocabulary` is given, only those features are counted.
    """
    data, offsets = arrays.byte_view(pc.utf8_lower(texts))
    starts, lengths, word_counts = hashing.find_words(_IS_WORD_BYTE[data], offsets)
    encoded = pa.array(hashing.hash_ranges(data, starts, lengths)).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    token_index = np.empty(len(encoded.dictionary), np.int64)
    token_index[word_ids] = np.arange(len(word_ids))

    num_terms = (
        np.clip(lengths[token_index] - _STEM_BYTES.start + 1, 0, len(_STEM_BYTES)) + 1
    )
    parent_ids = arrays.parent_indices(num_terms)
    stem_bytes = arrays.concat_ranges(_STEM_BYTES.start - 1, num_terms)
    is_stem = stem_bytes >= _STEM_BYTES.start
    hashes = ~encoded.dictionary.to_numpy()[parent_ids]
    hashes[is_stem] = hashing.hash_ranges(
        data, starts[token_index[parent_ids[is_stem]]], stem_bytes[is_stem]
    )
    if vocabulary is not None:
        in_vocabulary = pc.is_in(hashes, pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
        hashes = hashes[in_vocabulary]
        num_terms = np.bincount(parent_ids[in_vocabulary], minlength=len(num_terms))

    rows = np.repeat(arrays.parent_indices(word_counts), num_terms[word_ids])
    hashes = hashes[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(num_terms)[word_ids], num_terms[word_ids]
        )
    ]
    unique_indices, counts = arrays.sum_by_key(
        hashes + rows.view(np.uint64), np.ones(len(rows), np.int64)
    )
    return rows[unique_indices], hashes[unique_indices], counts, word_counts


def _vectorise(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Encode each text as a sparse vector of (`index`, `value`) entries over the sorted `features`.

    Counts are log-scaled and partially normalised by length, so that incidental matches do not
    accumulate in a long text but a toxic passage within it is still detected.
    """
    chunks = []
    for chunk_slice in arrays.chunk_slices(arrays.byte_view(texts)[1], _BATCH_BYTES):
        rows, hashes, counts, word_counts = _term_counts(texts[chunk_slice], features)
        order = np.lexsort((hashes, rows))
        values = np.log1p(
            counts * np.sqrt(_TYPICAL_WORDS / (word_counts[rows] + _FEW_WORDS))
        )
        entries = pa.StructArray.from_arrays(
            [features.searchsorted(hashes[order]), values[order]], ["index", "value"]
        )
        offsets = rows[order].searchsorted(np.arange(len(word_counts) + 1))
        chunks.append(pa.ListArray.from_arrays(offsets.astype(np.int32), entries))
    return pa.concat_arrays(chunks)


def _to_coo(vectors: pa.Array) -> tuple[np.ndarray, ...]:
    """Convert the output of `_vectorise` to COO format: row indices, feature indices and values."""
    rows = arrays.parent_indices(vectors.value_lengths().to_numpy())
    return rows, *(field.to_numpy() for field in vectors.flatten().flatten())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over word and word-stem features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the whole text from 0 (likely clean) to 1 (likely toxic). Null is scored as an empty string."""

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            rows, indices, values = _to_coo(_vectorise(texts, self.features))
            return pa.array(
                _sigmoid(
                    self.bias
                    + np.bincount(rows, self.weights[indices] * values, len(texts))
                )
            )

        return score_toxicity(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a single JSON file for reuse on unlabelled corpora."""
        payload = {
            "features": [f"{feature:016x}" for feature in self.features],
            "weights": self.weights.tolist(),
        }
        files.write_json(spark, path, payload | {"bias": self.bias})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier from `path`. Raises FileNotFoundError if it does not exist."""
        payload = files.read_json(spark, path)
        features = np.array(
            [int(feature, 16) for feature in payload["features"]], np.uint64
        )
        return cls(features, np.array(payload["weights"], np.float64), payload["bias"])


def risk_gradient(
    margins: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk with respect to each margin, using sigmoid loss.

    The risk is `prior * loss(confirmed as toxic) + max(0, clean_risk)`. If the estimated clean-class
    risk is negative, the gradient of `-clean_risk` is returned instead, to push it back to zero.
    """
    toxic_weights = is_confirmed * (prior / np.count_nonzero(is_confirmed))
    clean_weights = ~is_confirmed / np.count_nonzero(~is_confirmed) - toxic_weights
    scores = _sigmoid(margins)
    score_gradient = (
        clean_weights - toxic_weights if clean_weights @ scores >= 0 else -clean_weights
    )
    return score_gradient * scores * (1 - scores)


def _minimise_risk(
    confirmed: pa.Array,
    unlabelled: pa.Array,
    num_features: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam. Weights stay non-negative so benign words cannot offset toxic ones."""
    rows, indices, values = _to_coo(pa.concat_arrays([confirmed, unlabelled]))
    is_confirmed = np.arange(len(confirmed) + len(unlabelled)) < len(confirmed)
    params = np.append(np.ones(num_features), np.log(prior / (1 - prior)))
    moment1 = np.zeros(num_features + 1)
    moment2 = np.zeros(num_features + 1)
    decay = config.weight_decay / len(unlabelled)
    for step in range(1, config.steps + 1):
        margins = params[-1] + np.bincount(
            rows, params[indices] * values, len(is_confirmed)
        )
        margin_grad = risk_gradient(margins, is_confirmed, prior)
        grad = np.append(
            np.bincount(indices, margin_grad[rows] * values, num_features)
            + decay * params[:-1],
            margin_grad.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        params -= (
            config.step_size
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's confirmed and unlabelled term counts and confirmed document frequency, per batch."""
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        rows, hashes, counts, _ = _term_counts(batch["text"])
        confirmed, unlabelled = (
            batch[name].to_numpy()[rows].astype(np.int64)
            for name in ("confirmed", "unlabelled")
        )
        capped_counts = np.minimum(counts, _MAX_TERM_FREQUENCY)
        unique_indices, *sums = arrays.sum_by_key(
            hashes, confirmed * capped_counts, unlabelled * capped_counts, confirmed
        )
        yield pa.record_batch(
            [hashes[unique_indices].view(np.int64), *sums], ["feature", *_COUNT_COLUMNS]
        )


def _select_features(
    sample: DataFrame, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select the top features by G-statistic among those that meet the thresholds in `config`."""
    sizes = sample.agg(F.sum("confirmed"), F.sum("unlabelled")).first()
    if not all(sizes):
        return np.empty(0, np.uint64)
    counts = sample.mapInArrow(
        _count_features,
        ", ".join(f"{name} long" for name in ("feature", *_COUNT_COLUMNS)),
    )
    counts = (
        counts.groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter("witnesses > 1")
    )
    confirmed = F.col("confirmed") / sizes[0]
    unlabelled = F.col("unlabelled") / sizes[1]
    pooled_rate = (F.col("confirmed") + F.col("unlabelled")) / sum(sizes)
    g_statistic = 2 * sum(
        size * rate * F.zeroifnull(F.log(rate / pooled_rate))
        for size, rate in zip(sizes, (confirmed, unlabelled))
    )
    candidates = counts.filter(
        (prior * confirmed >= config.min_precision * unlabelled)
        & (confirmed > unlabelled)
    )
    ranked = candidates.filter(g_statistic >= config.min_evidence).orderBy(
        g_statistic.desc(), "feature"
    )
    return np.sort(
        ranked.limit(config.max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _sample_ids(ids: DataFrame, flag_col: str, limit: int) -> DataFrame:
    return (
        ids.distinct()
        .orderBy(draws.uniform_hash(flag_col, "doc_id"), "doc_id")
        .limit(limit)
        .withColumn(flag_col, F.lit(1))
    )


def fit(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train with the `docs` whose `doc_id` is in `confirmed` as positives and all `docs` as unlabelled.

    `prior` is the toxic fraction of `docs`. Both sets are sampled by id hash, up to the limits in
    `config`, and sampled texts are not truncated. Null and duplicate ids are handled as in
    `documents.deduplicate_by_id`. If no features are selected (e.g. empty input), every text scores `prior`.
    """
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    texts = documents.select_texts(docs)
    ids = texts.select("doc_id")
    sampled_ids = _sample_ids(
        ids.join(confirmed.select(documents.doc_id()), "doc_id", "semi"),
        "confirmed",
        config.max_confirmed,
    )
    sampled_ids = sampled_ids.join(
        _sample_ids(ids, "unlabelled", config.max_unlabelled), "doc_id", "full"
    ).fillna(0)
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = workspace.store(
            texts.join(F.broadcast(sampled_ids), "doc_id").withColumn(
                "text", F.make_valid_utf8("text")
            )
        )
        features = _select_features(sample, prior, config)
        if not len(features):
            return Classifier(features, np.empty(0), float(np.log(prior / (1 - prior))))

        @F.arrow_udf("array<struct<index: long, value: double>>")
        def vectorise_texts(column: pa.Array) -> pa.Array:
            return _vectorise(column, features)

        table = (
            sample.withColumn("vector", vectorise_texts("text"))
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
    vectors = [
        table.filter(pc.field(flag_col) == 1)["vector"].combine_chunks()
        for flag_col in ("confirmed", "unlabelled")
    ]
    return Classifier(features, *_minimise_risk(*vectors, len(features), prior, config))


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Call `fit` with the `toxic` = 1 rows as positives. Other labels are used only to estimate the prior.

    Null labels and labels without a matching document are ignored. If duplicates conflict, toxic takes precedence.
    """
    reviewed = labels.select(
        documents.doc_id(), (F.col("toxic").cast("int") == 1).cast("int").alias("toxic")
    )
    reviewed = reviewed.join(docs.select(documents.doc_id()), "doc_id", "semi")
    reviewed = reviewed.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit(
        docs,
        reviewed.filter("toxic = 1"),
        reviewed.agg(F.avg("toxic")).first()[0] or 0.0,
        config,
    )


def drop_toxic(
    docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, with all columns. A row's score depends only on its text."""
    return docs.filter(classifier.score() < threshold)
