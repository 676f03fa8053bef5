"""Pack tokenised documents into fixed-length sequences with a weighted mix of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995).
In each round, a queue is credited with its share of one sequence, emits as many whole tokens as its
credit allows, and carries over the remainder. An exhausted queue's share is redistributed to the rest.

Credits are exact integers that grow linearly until a queue is exhausted, so any task can compute the
deficits for any round. The combined output of all partitions matches that of a sequential packer.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import draws
from tillwatch.llm.support import arrays, documents
from tillwatch.llm.support.running_totals import with_exclusive_prefix_sum
from tillwatch.llm.support.workspace import Workspace
from tillwatch.llm.tokenizing import Encoder
from tillwatch.operators.joins import null_safe_join
from tillwatch.runtime.frames import create_local_dataframe

WINDOW = 1024
MAX_QUEUES = 256

_CREDIT_PER_TOKEN = 2**16
_BATCH_BYTES = 8 * 2**20
_PIECES_SCHEMA = (
    "doc_id long, source string, first_place long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class WeightedRoundRobin:
    """Precomputed schedule for queues of `sizes` tokens, emitting one window per round split by `weights`.

    Zero-weight queues are scheduled once all others are exhausted, in proportion to their size.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        self.sizes = np.array(sizes, np.int64)
        weights = np.array(weights, np.float64)
        phases = []
        first_round = 0
        credit = np.zeros(len(sizes), np.int64)
        while np.any((remaining := self.sizes * _CREDIT_PER_TOKEN - credit) > 0):
            shares = (
                weights * (remaining > 0)
                if weights[remaining > 0].any()
                else np.maximum(remaining, 0)
            )
            quanta = np.ceil(shares / shares.sum() * window * _CREDIT_PER_TOKEN).astype(
                np.int64
            )
            phases.append((first_round, credit, quanta))
            num_rounds = np.min(-(-remaining[quanta > 0] // quanta[quanta > 0]))
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        phases.append((first_round, credit, 0 * credit))
        self._first_rounds, self._credits, self._quanta = map(np.array, zip(*phases))

    def _phase(self, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phase = self._first_rounds.searchsorted(rounds, side="right") - 1
        return phase, rounds - self._first_rounds[phase]

    def _sent(
        self, queues: np.ndarray | int, phase: np.ndarray, elapsed_rounds: np.ndarray
    ) -> np.ndarray:
        credit = (
            self._credits[phase, queues] + elapsed_rounds * self._quanta[phase, queues]
        )
        return np.minimum(credit // _CREDIT_PER_TOKEN, self.sizes[queues])

    def sent_before(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given round."""
        return self._sent(queues, *self._phase(rounds))

    def round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given offset."""
        rounds = np.zeros(len(queues), np.int64)
        for bit in reversed(range(int(self._first_rounds[-1]).bit_length())):
            rounds += (
                self.sent_before(queues, rounds + 2**bit) <= token_offsets
            ) * 2**bit
        return rounds

    def turn_start(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the global token offset at which each queue's turn starts in the given round."""
        phase, elapsed_rounds = self._phase(rounds)
        return sum(
            self._sent(other, phase, elapsed_rounds + (other < queues))
            for other in range(len(self.sizes))
        )

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rounds that may emit part of each token span, with the corresponding span indices."""
        first = self.round_of(queues, starts)
        last = self.round_of(queues, starts + lengths - 1)
        counts = np.minimum(last - first + 1, lengths)
        span_idx = arrays.parent_indices(counts)
        step = arrays.concat_ranges(0, counts)
        rounds = first[span_idx] + step
        # If a queue is credited less than one token per round, enumerate its tokens instead of its rounds.
        sparse_idx = np.flatnonzero((last - first >= lengths)[span_idx])
        rounds[sparse_idx] = self.round_of(
            queues[span_idx[sparse_idx]],
            starts[span_idx[sparse_idx]] + step[sparse_idx],
        )
        is_distinct = arrays.is_run_start(span_idx, rounds)
        return rounds[is_distinct], span_idx[is_distinct]


def _tokenise(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, kind: type
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        ids, counts = encoder.encode(batch["text"])
        packed_ids = arrays.binary_column(
            np.insert(ids.astype(kind), np.cumsum(counts), end_id), counts + 1
        )
        yield batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(counts + 1)
        ).append_column("ids", packed_ids)


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch],
    course: WeightedRoundRobin,
    window: int,
    kind: type,
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "ids", _BATCH_BYTES // 4):
        queues, queue_offsets, doc_tokens = (
            batch[name].to_numpy() for name in ("queue", "before", "doc_tokens")
        )
        rounds, doc_idx = course.turns(queues, queue_offsets, doc_tokens)
        turn_starts, turn_ends = (
            course.sent_before(queues[doc_idx], rounds + step) - queue_offsets[doc_idx]
            for step in (0, 1)
        )
        starts = np.maximum(turn_starts, 0)
        lengths = np.minimum(turn_ends, doc_tokens[doc_idx]) - starts
        positions = course.turn_start(queues[doc_idx], rounds) + starts - turn_starts

        sequence_counts = (
            (positions + lengths - 1) // window - positions // window + 1
        ) * (lengths > 0)
        turn_idx = arrays.parent_indices(sequence_counts)
        sequence_ids = arrays.concat_ranges(positions // window, sequence_counts)
        piece_positions = np.maximum(positions[turn_idx], sequence_ids * window)
        piece_lengths = (
            np.minimum((positions + lengths)[turn_idx], (sequence_ids + 1) * window)
            - piece_positions
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx[turn_idx]),
                "source": batch["source"].take(doc_idx[turn_idx]),
                "first_place": positions[arrays.is_run_start(doc_idx)][
                    doc_idx[turn_idx]
                ],
                "start": (starts - positions)[turn_idx] + piece_positions,
                "length": piece_lengths,
                "doc_tokens": doc_tokens[doc_idx[turn_idx]],
                "sequence_id": sequence_ids,
                "offset": piece_positions - sequence_ids * window,
                "ids": arrays.binary_column(
                    arrays.byte_view(batch["ids"])[0].view(kind).astype("<u4"),
                    piece_lengths,
                ),
            }
        )


def _assign_queues(
    tokenised: DataFrame,
    weights: Mapping[str | None, float] | None,
    window: int,
    max_queues: int,
) -> tuple[DataFrame, WeightedRoundRobin]:
    """Return the `source` to `queue` mapping and the schedule. Unmapped sources share the last queue."""
    source_totals = tokenised.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if weights is None:
        mapped_sources = (
            source_totals.orderBy(F.desc("tokens"), "source")
            .limit(max_queues - 1)
            .collect()
        )
    else:
        has_weight = F.coalesce(
            F.col("source").isin([name for name in weights if name is not None]),
            F.lit(False),
        )
        mapped_sources = (
            source_totals.filter(
                has_weight | (F.col("source").isNull() & F.lit(None in weights))
            )
            .orderBy("source")
            .collect()
        )
    sizes = [row.tokens for row in mapped_sources]
    sizes.append((tokenised.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(sizes))
    queue_weights = (
        sizes
        if weights is None
        else [*(weights[row.source] for row in mapped_sources), 0]
    )
    assignments = [
        {"source": row.source, "queue": queue}
        for queue, row in enumerate(mapped_sources)
    ]
    return create_local_dataframe(
        tokenised.sparkSession, assignments, "source string, queue long"
    ), WeightedRoundRobin(sizes, queue_weights, window)


def pack(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    window: int = WINDOW,
    weights: Mapping[str | None, float] | None = None,
    order_by: Column | None = None,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Pack documents (`doc_id`, `text`, `source`), each terminated by `end_id`, into sequences of `window` tokens.

    Each output row is a piece of document `doc_id`: `length` of its `doc_tokens` tokens, beginning at
    `start`, placed at `offset` in sequence `sequence_id`. `ids` holds them as little-endian 32-bit integers.
    Every token belongs to exactly one piece, and every sequence except the last is full.

    `weights` sets the source mix; unlisted sources are packed last. By default, each sequence follows
    the corpus's source distribution, and the smallest sources share one queue to stay within `max_queues`.
    Documents within a queue are sorted by `order_by`, which defaults to a hash of the id.

    Each input row is a separate document, even if its id is null or duplicated. Such rows can be
    distinguished by `first_place`, the global offset of their first token. Null text is treated as
    empty, a null source is treated as a regular source, and empty input produces no pieces.
    """
    if window < 1 or not all(
        0 <= weight < float("inf") for weight in (weights or {}).values()
    ):
        raise ValueError(
            "The window must hold a token, and weights must be finite and not negative"
        )
    spark = docs.sparkSession
    token_dtype = np.min_scalar_type(max(encoder.largest_id, end_id))
    prepared_docs = docs.select(
        documents.doc_id(),
        F.col("source").cast("string"),
        (
            draws.uniform_hash("packing", "doc_id") if order_by is None else order_by
        ).alias("turn"),
        F.struct(
            F.xxhash64("text").alias("content"),
            F.monotonically_increasing_id().alias("number"),
        ).alias("row"),
        F.make_valid_utf8(documents.text()).alias("text"),
    )
    tokenise = partial(_tokenise, encoder=encoder, end_id=end_id, kind=token_dtype)
    workspace = Workspace(spark, "packing")
    passthrough_schema = prepared_docs.drop("text").schema.toDDL()
    tokenised = workspace.store(
        prepared_docs.mapInArrow(
            tokenise, f"{passthrough_schema}, doc_tokens long, ids binary"
        )
    )

    queue_lookup, schedule = _assign_queues(tokenised, weights, window, max_queues)
    with_queues = null_safe_join(
        tokenised.drop("ids"), F.broadcast(queue_lookup), "source", "left"
    )
    with_queues = with_queues.drop("source").fillna({"queue": len(schedule.sizes) - 1})
    with_offsets = with_exclusive_prefix_sum(
        with_queues, "queue", ["turn", "doc_id", "row"], "doc_tokens", workspace
    )
    scheduled_docs = (
        tokenised.drop("turn")
        .join(with_offsets.select("row", "queue", "before"), "row")
        .drop("row")
    )
    return scheduled_docs.mapInArrow(
        partial(_split_into_pieces, course=schedule, window=window, kind=token_dtype),
        _PIECES_SCHEMA,
    )


def build_sequences(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Concatenate the pieces from `pack` into sequences with columns `sequence_id`, `n_tokens` and `ids`.

    A short sequence is padded with `pad_id`, unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded_ids = F.rpad("ids", 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )
