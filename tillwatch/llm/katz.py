"""A word-level Katz backoff language model with Good-Turing discounting (Katz, 1987).

    P(w | h) = discounted count(h w) / total(h)      if h w was seen
             = backoff(h) * P(w | h without its first word)      otherwise

Each backoff weight redistributes exactly the discounted probability mass to the words not seen
after h. Below the unigrams that mass goes to a single unknown-word class, so every distribution
sums to 1. No n-grams are pruned, and only the small discount table is broadcast.

Words are split on ASCII whitespace, with A to Z case-folded, and every text ends in a boundary
token; a null text is treated as empty and has only that token. N-grams are identified by 64-bit
hashes. Null and duplicate ids are handled as in `documents.deduplicate_by_id`.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import ngrams
from tillwatch.llm.support import arrays, documents, enquiries, hashing, parcels
from tillwatch.llm.support.workspace import Workspace
from tillwatch.runtime import files

MAX_DISCOUNTED_COUNT = 5

_BATCH_BYTES = 4 * 2**20
_BUCKET_TEXT_BYTES = 8 * 2**20
_MIN_PASS_BYTES = 64 * 2**20
_NGRAM_LAYOUT = parcels.RecordLayout(
    "order", context=np.uint64, suffix=np.uint64, middle=np.uint64, count=np.int64
)
# Per-context sums of the n-gram counts, the amounts discounted, and the lower-order probabilities.
_CONTEXT_SUM_LAYOUT = parcels.RecordLayout(
    context=np.uint64, count=np.int64, freed=np.float64, lower=np.float64
)


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Return the amount to subtract from each count r, given how many n-grams occur r times, for r from 0 to k + 1.

    Counts above k are not discounted. If the discount ratios are not all between 0 and 1, k is
    lowered until they are. As a last resort, singletons are discounted by 0.5.
    """
    frequencies, cuts = frequencies.astype(np.float64), np.zeros(len(frequencies))
    for k in range(len(frequencies) - 2, 1, -1):
        counts = np.arange(1, k + 1)
        if (
            frequencies[counts].all()
            and (correction := (k + 1) * frequencies[k + 1] / frequencies[1]) < 1
        ):
            adjusted = (counts + 1) * frequencies[counts + 1] / frequencies[counts]
            discount_ratios = (adjusted / counts - correction) / (1 - correction)
            if np.all((discount_ratios > 0) & (discount_ratios < 1)):
                cuts[counts] = counts * (1 - discount_ratios)
                return cuts
    cuts[1] = 0.5
    return cuts


def _apply_discounts(counts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return counts - cuts.take(counts, mode="clip")


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, buckets: int, wave: int, waves: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        for n, grams in enumerate(
            ngrams.ngrams_by_order(*ngrams.tokenise(batch["text"]), order), 1
        ):
            bucket_ids = parcels.assign_buckets(grams.key, buckets)
            selected = np.flatnonzero(bucket_ids % waves == wave)
            unique_idx, counts = arrays.sum_by_key(
                grams.key[selected], np.ones(len(selected), np.int64)
            )
            fields = {
                name: getattr(grams, name)[selected[unique_idx]]
                for name in ("context", "suffix", "middle")
            }
            yield _NGRAM_LAYOUT.deal(
                bucket_ids[selected[unique_idx]], order=n, count=counts, **fields
            )


def _merge_counts(labels: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Merge the partial n-gram counts for one bucket and order. The first row also holds the counts of counts."""
    grams, (bucket, order) = _NGRAM_LAYOUT.open(rows), (
        label.as_py() for label in labels
    )
    unique_idx, counts = arrays.sum_by_key(
        hashing.combine_hashes(grams["context"], grams["suffix"]), grams.pop("count")
    )
    fields = {name: values[unique_idx] for name, values in grams.items()}
    merged = ngrams.pack_entries(
        _NGRAM_LAYOUT, len(counts), bucket=bucket, order=order, count=counts, **fields
    )
    frequencies = [np.bincount(counts[counts <= MAX_DISCOUNTED_COUNT + 1]).tolist()] + [
        None
    ] * (len(merged) - 1)
    return merged.append_column(
        "frequencies", pa.array(frequencies, pa.list_(pa.int64()))
    )


def _keyed_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "context", _BATCH_BYTES):
        grams = _NGRAM_LAYOUT.open(batch)
        labels = {name: batch[name].to_numpy() for name in ("bucket", "order")}
        keys = hashing.combine_hashes(grams["context"], grams["suffix"])
        yield ngrams.COUNT_LAYOUT.rows(
            _NGRAM_LAYOUT.lengths(batch), key=keys, count=grams["count"], **labels
        )


def _context_sums(
    contexts: np.ndarray,
    counts: np.ndarray,
    lower_probs: np.ndarray,
    cuts: np.ndarray,
    buckets: int,
) -> pa.Table:
    unique_idx, *sums = arrays.sum_by_key(
        contexts, counts, cuts.take(counts, mode="clip"), lower_probs
    )
    fields = dict(zip(_CONTEXT_SUM_LAYOUT.fields, (contexts[unique_idx], *sums)))
    return pa.Table.from_batches(
        [
            _CONTEXT_SUM_LAYOUT.deal(
                parcels.assign_buckets(fields["context"], buckets), **fields
            )
        ]
    )


def _unigram_sums(grams: DataFrame, cuts: np.ndarray, buckets: int) -> DataFrame:
    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        fields = _NGRAM_LAYOUT.open(rows)
        return _context_sums(
            fields["context"],
            fields["count"],
            np.zeros(len(fields["count"])),
            cuts,
            buckets,
        )

    return grams.groupBy("bucket").applyInArrow(
        aggregate_bucket, _CONTEXT_SUM_LAYOUT.schema
    )


def _higher_order_sums(
    grams: DataFrame, lower_order: DataFrame, cuts: np.ndarray, buckets: int
) -> DataFrame:
    """Compute each bucket's partial context sums. `cuts` has a row of discounts for the lower order, then this one."""

    def build_requests(rows: pa.Table) -> pa.Table:
        memo = _NGRAM_LAYOUT.open(rows)
        keys, inverse = np.unique(
            np.stack((memo.pop("suffix"), memo.pop("middle"))), return_inverse=True
        )
        memo["places"], origin = inverse.astype(np.int32), rows["bucket"][0].as_py()
        return pa.Table.from_batches(
            enquiries.build_requests(
                ngrams.REQUEST_LAYOUT, buckets, origin, memo, key=keys
            )
        )

    def aggregate_bucket(
        memo: dict[str, np.ndarray], answers: dict[str, np.ndarray]
    ) -> pa.Table:
        suffix_idx, middle_idx = memo["places"]
        lower_probs = (
            _apply_discounts(answers["count"][suffix_idx], cuts[0])
            / answers["total"][middle_idx]
        )
        return _context_sums(
            memo["context"], memo["count"], lower_probs, cuts[1], buckets
        )

    requests = grams.groupBy("bucket").applyInArrow(
        build_requests, enquiries.schema(ngrams.REQUEST_LAYOUT)
    )
    responses = ngrams.look_up(requests, lower_order)
    return responses.applyInArrow(
        enquiries.make_response_handler(ngrams.RESPONSE_LAYOUT, aggregate_bucket),
        _CONTEXT_SUM_LAYOUT.schema,
    )


def _backoff_weights(rows: pa.Table) -> pa.Table:
    sums = _CONTEXT_SUM_LAYOUT.open(rows)
    unique_idx, totals, reserved, lower_mass = arrays.sum_by_key(*sums.values())
    # A context with no discounted counts leaves no mass for unseen words, so reserve one extra count.
    totals = totals + (reserved == 0)
    reserved = reserved + (reserved == 0)
    weights = {
        "context": sums["context"][unique_idx],
        "total": totals,
        "backoff": reserved / totals / (1 - lower_mass),
    }
    return ngrams.pack_entries(
        ngrams.CONTEXT_LAYOUT, len(totals), bucket=rows["bucket"][0].as_py(), **weights
    )


def _batch_keys(grams: list[ngrams.NGrams]) -> np.ndarray:
    return np.concatenate(
        [[ngrams.EMPTY_CONTEXT], *(order_grams.key for order_grams in grams)]
    )


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], order: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        tokens, lengths = ngrams.tokenise(batch["text"])
        keys = np.sort(
            _batch_keys(list(ngrams.ngrams_by_order(tokens, lengths, order)))
        )
        encoded = pa.array(tokens).dictionary_encode()
        ids = batch["doc_id"].to_numpy()
        words = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        memo = {"doc_id": ids, "lengths": lengths, "words": words, "codes": codes}
        yield from enquiries.build_requests(
            ngrams.REQUEST_LAYOUT,
            buckets,
            ids[0],
            memo,
            key=keys[arrays.is_run_start(keys)],
        )


def _score_batch(
    memo: dict[str, np.ndarray],
    answers: dict[str, np.ndarray],
    cuts: np.ndarray,
    baseline_total: float,
) -> pa.Table:
    tokens = memo["words"][memo["codes"]]
    lengths = memo["lengths"]
    grams = list(ngrams.ngrams_by_order(tokens, lengths, len(cuts)))
    _, inverse = np.unique(_batch_keys(grams), return_inverse=True)
    # Response index of the n-gram ending at each token, per order; -1 selects the zeros appended below.
    response_idx = np.full((len(cuts) + 1, len(tokens)), -1)
    response_idx[0], offset = inverse[0], 1
    for n, order_grams in enumerate(grams, 1):
        response_idx[n, order_grams.at] = inverse[
            offset : (offset := offset + len(order_grams.at))
        ]
    count, total, backoff = (
        np.append(answers[name], 0) for name in ("count", "total", "backoff")
    )
    history_len = arrays.concat_ranges(1, lengths)

    def compute_probs(n: int, pos: np.ndarray) -> np.ndarray:
        """Return the probabilities of the tokens at `pos`, each given up to `n - 1` preceding tokens."""
        if n == 0:
            return np.ones(len(pos))
        counts = count[response_idx[n, pos]]
        context = np.where(history_len[pos] >= n - 1, response_idx[n - 1, pos - 1], -1)
        probs = _apply_discounts(counts, cuts[n - 1]) / np.maximum(total[context], 1)
        unseen = np.flatnonzero(counts == 0)
        weight = np.where(total[context[unseen]] > 0, backoff[context[unseen]], 1)
        probs[unseen] = weight * compute_probs(n - 1, pos[unseen])
        return probs

    word_counts = count[response_idx[1]]
    per_token = {
        "n_known": (word_counts > 0).astype(np.int64),
        "log10_probability": np.log10(compute_probs(len(cuts), np.arange(len(tokens)))),
        "log10_baseline": np.log10((word_counts + 0.5) / baseline_total),
    }
    sums = {
        name: np.add.reduceat(values, arrays.lengths_to_offsets(lengths)[:-1])
        for name, values in per_token.items()
    }
    return pa.table({"doc_id": memo["doc_id"], "n_tokens": lengths} | sums)


def _pass_count(text_bytes: int, max_passes: int) -> int:
    return max(1, min(max_passes, math.ceil(text_bytes / _MIN_PASS_BYTES)))


def _materialise_in_passes(
    workspace: Workspace, waves: int, build_pass: Callable[[int], DataFrame]
) -> DataFrame:
    """Materialise the passes sequentially, so only one pass's shuffle files are on disk at a time."""
    return functools.reduce(
        DataFrame.union, [workspace.store(build_pass(wave)) for wave in range(waves)]
    )


def _is_in_pass(key: Column, wave: int, waves: int) -> Column:
    return F.pmod(key, F.lit(waves)) == wave


@dataclass(frozen=True)
class KatzModel:
    """Counts and backoff weights in a hash-bucketed `ngrams.union_tables` table, with per-order discounts in `cuts`."""

    table: DataFrame
    buckets: int
    cuts: np.ndarray
    tokens: int
    vocabulary: int

    def score(self, docs: DataFrame, max_passes: int = 4) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens`, `n_known` (seen in training) and `log10_probability`.

        For comparison, `log10_baseline` is the score under a unigram model with add-half smoothing.
        A model fitted on no documents has only the unknown class, with probability 1. More passes
        reduce peak disk usage, but each rereads the model; the pass count does not affect the scores.
        """
        texts = documents.select_texts(docs)
        waves = _pass_count(documents.text_bytes(texts), max_passes)
        build_requests = partial(
            _build_lookup_requests, order=len(self.cuts), buckets=self.buckets
        )
        score_batch = partial(
            _score_batch,
            cuts=self.cuts,
            baseline_total=self.tokens + 0.5 * (self.vocabulary + 1),
        )

        def score_pass(wave: int) -> DataFrame:
            # Sort so that a retried task produces the same batches.
            pass_texts = texts.filter(
                _is_in_pass(F.xxhash64("doc_id"), wave, waves)
            ).sortWithinPartitions("doc_id")
            requests = pass_texts.mapInArrow(
                build_requests, enquiries.schema(ngrams.REQUEST_LAYOUT)
            )
            return ngrams.look_up(requests, self.table).applyInArrow(
                enquiries.make_response_handler(ngrams.RESPONSE_LAYOUT, score_batch),
                "doc_id long, n_tokens long, n_known long, log10_probability double, log10_baseline double",
            )

        return _materialise_in_passes(
            Workspace(docs.sparkSession, "scores"), waves, score_pass
        )

    def save(self, path: str) -> None:
        """Write the model to the new directory `path`. Metadata is written last, so a partial model is never loaded."""
        self.table.write.parquet(f"{path}/table", compression="zstd")
        metadata = {
            "buckets": self.buckets,
            "tokens": self.tokens,
            "vocabulary": self.vocabulary,
        }
        files.write_json(
            self.table.sparkSession,
            f"{path}/model.json",
            metadata | {"cuts": self.cuts.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model from `path` and re-bucket it without a shuffle. Raises FileNotFoundError if it is missing."""
        metadata = files.read_json(spark, f"{path}/model.json")
        rows = spark.read.parquet(f"{path}/table")
        table = Workspace(spark, "katz").store_bucketed(
            rows, "bucket", metadata["buckets"]
        )
        return cls(
            table,
            metadata["buckets"],
            np.array(metadata["cuts"]),
            metadata["tokens"],
            metadata["vocabulary"],
        )


def _estimate_discounts(grams: DataFrame, order: int) -> np.ndarray:
    frequencies = np.zeros((order, MAX_DISCOUNTED_COUNT + 2), np.int64)
    counts_of_counts = (
        grams.select("order", F.posexplode("frequencies"))
        .groupBy("order", "pos")
        .agg(F.sum("col"))
    )
    for n, count, frequency in counts_of_counts.collect():
        frequencies[n - 1, count] = frequency
    return np.array(
        [good_turing_discounts(order_frequencies) for order_frequencies in frequencies]
    )


def _corpus_size(unigrams: DataFrame) -> tuple[int, int]:
    """Return the total token count and the vocabulary size."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = ngrams.COUNT_LAYOUT.open(batch)["count"]
            yield pa.record_batch(
                {"tokens": [int(counts.sum())], "words": [len(counts)]}
            )

    n_tokens, vocab_size = (
        unigrams.mapInArrow(count_tokens, "tokens long, words long")
        .groupBy()
        .sum()
        .first()
    )
    return n_tokens or 0, vocab_size or 0


def fit(docs: DataFrame, order: int = 2, max_passes: int = 2) -> KatzModel:
    """Count all n-grams in `docs` up to `order`, and compute the backoff weights one order at a time.

    Unless saved, the tables remain in the shared directory only until the application ends. Each order
    adds tables about the size of the compressed corpus. For `max_passes`, see `KatzModel.score`.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = documents.select_texts(docs).select("text")
    text_bytes = documents.text_bytes(texts)
    buckets = parcels.bucket_count(spark, text_bytes, _BUCKET_TEXT_BYTES)
    waves = _pass_count(text_bytes, max_passes)

    def compute_counts(wave: int) -> DataFrame:
        count_fn = partial(
            _count_ngrams, order=order, buckets=buckets, wave=wave, waves=waves
        )
        grouped = texts.mapInArrow(count_fn, _NGRAM_LAYOUT.schema).groupBy(
            "bucket", "order"
        )
        return grouped.applyInArrow(
            _merge_counts, f"{_NGRAM_LAYOUT.schema}, frequencies array<long>"
        )

    def to_keyed_counts(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(_keyed_counts, ngrams.COUNT_LAYOUT.schema)

    def compute_weights(sums: DataFrame) -> DataFrame:
        return workspace.store(
            sums.groupBy("bucket").applyInArrow(
                _backoff_weights, ngrams.CONTEXT_LAYOUT.schema
            )
        )

    def compute_sums(n: int, wave: int) -> DataFrame:
        pass_grams = grams.filter(
            (F.col("order") == n) & _is_in_pass(F.col("bucket"), wave, waves)
        )
        lower_order = ngrams.union_tables(
            to_keyed_counts(grams.filter(F.col("order") == n - 1)), contexts[n - 2]
        )
        return _higher_order_sums(pass_grams, lower_order, cuts[n - 2 : n], buckets)

    with Workspace(spark, "ngrams") as workspace:
        grams = _materialise_in_passes(workspace, waves, compute_counts)
        cuts = _estimate_discounts(grams, order)
        contexts = [
            compute_weights(
                _unigram_sums(grams.filter(F.col("order") == 1), cuts[0], buckets)
            )
        ]
        for n in range(2, order + 1):
            with Workspace(spark, "context-sums") as sums_workspace:
                contexts.append(
                    compute_weights(
                        _materialise_in_passes(
                            sums_workspace, waves, partial(compute_sums, n)
                        )
                    )
                )
        table = Workspace(spark, "katz").store_bucketed(
            ngrams.union_tables(to_keyed_counts(grams), *contexts), "bucket", buckets
        )
    return KatzModel(
        table, buckets, cuts, *_corpus_size(table.filter(F.col("order") == 1))
    )
