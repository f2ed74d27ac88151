"""Pack documents into training sequences with a configurable mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In
each cycle, a queue is credited with its share of one sequence and emits as many whole tokens as its
credit covers. The remaining credit (the deficit) carries over to the next cycle.

Because documents can be split at any token, the credit and deficit at any cycle can be derived from
the queue sizes alone. Each task therefore resumes the same global schedule, including deficits, at
the offsets of its own documents, and the result is independent of how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    map_from_entries,
    octet_length,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerlens.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    pack_binary,
    concat_ranges,
    text_slices,
    unpack_binary,
)
from offerlens.llm.frames import group_count, make_text_udf, materialize
from offerlens.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, WordEncoder

SEQUENCE_LENGTH = 2048
MAX_QUEUES = 256
# Credit uses fixed-point arithmetic with this scale so that all tasks compute identical values.
CREDIT_PER_TOKEN = 1 << 16
TOKENS_PER_BLOCK = 1 << 18

PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class DeficitRoundRobinSchedule:
    """Deficit round-robin schedule for queues of known size, stored as phases with constant quanta.

    A phase ends when a queue is exhausted. Its share is then redistributed to the remaining queues.
    """

    sizes: np.ndarray
    first_cycle: np.ndarray
    # Indexed by [phase, queue]: credit accumulated before the phase, and credit added per cycle.
    credit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, weights: np.ndarray, tokens_per_cycle: int
    ) -> DeficitRoundRobinSchedule:
        """Build a schedule. Zero-weight queues are served last, in proportion to their sizes."""
        required_credit = sizes * CREDIT_PER_TOKEN
        credit = np.zeros_like(sizes)
        cycle = 0
        first_cycles, credits, quanta = [], [], []
        while (is_pending := credit < required_credit).any():
            shares = is_pending * (weights if weights[is_pending].any() else sizes)
            exact_quantum = shares / shares.sum() * tokens_per_cycle * CREDIT_PER_TOKEN
            quantum = np.maximum(exact_quantum.round(), shares > 0).astype(np.int64)
            first_cycles.append(cycle)
            credits.append(credit)
            quanta.append(quantum)
            n_cycles = (
                -((credit - required_credit)[shares > 0] // quantum[shares > 0])
            ).min()
            cycle = cycle + n_cycles
            credit = credit + n_cycles * quantum
        return cls(sizes, np.array(first_cycles), np.array(credits), np.array(quanta))

    def sent(self, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens sent per queue before each cycle (credit minus deficit)."""
        phase = np.searchsorted(self.first_cycle, cycles, "right") - 1
        elapsed = (cycles - self.first_cycle[phase])[:, None]
        credit = self.credit[phase] + elapsed * self.quantum[phase]
        return np.minimum(credit // CREDIT_PER_TOKEN, self.sizes)

    def cycle_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the first cycle in which the queue's credit covers the token at ``token_idx``."""
        required_credit = (token_idx + 1) * CREDIT_PER_TOKEN
        phase = (self.credit[:, queue] < required_credit).sum(axis=0) - 1
        missing_credit = required_credit - self.credit[phase, queue]
        return (
            self.first_cycle[phase] + (missing_credit - 1) // self.quantum[phase, queue]
        )

    def turns(
        self, queue: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split token spans into turns; return each turn's span index, output offset and length."""
        first_cycle = self.cycle_of(queue, start)
        n_cycles = self.cycle_of(queue, start + length - 1) - first_cycle + 1
        n_turns = np.minimum(n_cycles, length)
        span_idx = row_indices(n_turns)
        step = concat_ranges(0, n_turns)
        cycle = first_cycle[span_idx] + step
        # A queue credited less than one token per cycle has idle cycles, so step by token instead.
        is_sparse = (n_cycles > length)[span_idx]
        cycle[is_sparse] = self.cycle_of(
            queue[span_idx[is_sparse]], start[span_idx[is_sparse]] + step[is_sparse]
        )

        sent_before = self.sent(cycle)
        sent_after = self.sent(cycle + 1)
        turn_queue_idx = np.arange(len(cycle)), queue[span_idx]
        turn_start = np.maximum(sent_before[turn_queue_idx], start[span_idx])
        turn_end = np.minimum(sent_after[turn_queue_idx], (start + length)[span_idx])
        is_served = np.arange(len(self.sizes)) < queue[span_idx, None]
        output_offset = (
            np.where(is_served, sent_after, sent_before).sum(axis=1)
            + turn_start
            - sent_before[turn_queue_idx]
        )
        is_valid = run_start_mask(span_idx, cycle) & (turn_end > turn_start)
        return (
            span_idx[is_valid],
            output_offset[is_valid],
            (turn_end - turn_start)[is_valid],
        )


def pack_mixture(
    docs: DataFrame,
    encoder: WordEncoder,
    end_id: int,
    weights: Mapping[str, float] | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill every sequence except the last.

    Returns one row per piece: ``doc_id``, ``source``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` within that sequence, and
    ``ids`` packed as ``ID_TYPE``.

    ``weights`` sets the target proportion of each source, which holds until a source is exhausted.
    Unlisted sources share one queue that is packed last. By default, every sequence follows the
    source distribution of the corpus: the ``max_queues`` largest sources each get a dedicated queue
    and the rest share one. Null sources always go to the shared queue.

    Each queue is ordered by a hash of id and text, giving a deterministic shuffle. Every document
    ends with ``end_id``, so null or empty text produces only that token. Long documents span
    multiple sequences. Null ids and duplicate rows are packed like any other row, and empty input
    produces no pieces. Other columns are ignored.
    """
    if weights and not all(0 <= weight < np.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    encoder = encoder.for_job(docs.sparkSession)
    encode_udf = make_text_udf(
        lambda texts: pack_binary(*encoder(texts, end_id)),
        "binary",
        ENCODING_SLICE_BYTES,
    )
    tokenized = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), "text"
    ).select(
        "doc_id",
        "source",
        xxhash64("doc_id", "text").alias("draw"),
        encode_udf("text").alias("ids"),
    )
    doc_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    encoded = materialize(tokenized.withColumn("doc_tokens", doc_tokens), "tokens")

    sources, sizes = _compute_queue_sizes(encoded, weights, max_queues)
    queue_weights = np.array([*map(weights.get, sources), 0.0]) if weights else sizes
    schedule = DeficitRoundRobinSchedule.of(sizes, queue_weights, sequence_length)
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    queue = when(position > 0, position - 1).otherwise(len(sources))
    queued_docs = _with_queue_offsets(
        encoded.withColumn("queue", queue), int(sizes.sum())
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["ids"]):
                yield _split_into_pieces(batch[row_slice], schedule, sequence_length)

    return queued_docs.mapInArrow(split_batches, PIECES_SCHEMA)


def _compute_queue_sizes(
    encoded: DataFrame, weights: Mapping[str, float] | None, max_queues: int
) -> tuple[list[str], np.ndarray]:
    """Return the sources with dedicated queues and each queue's token count (shared queue last)."""
    total_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    source_filter = (
        col("source").isin(*weights) if weights else col("source").isNotNull()
    )
    sizes = dict(
        encoded.filter(source_filter)
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
        .orderBy(desc("size"), "source")
        .take(len(weights) if weights else max_queues)
    )
    return list(sizes), np.array(
        [*sizes.values(), total_tokens - sum(sizes.values())], np.int64
    )


def _with_queue_offsets(docs: DataFrame, n_tokens: int) -> DataFrame:
    """Add ``first``, the token offset of each document within its queue.

    The prefix sum is computed in blocks of the ordering hash. This avoids skew from large sources,
    and the window over a whole queue only processes one subtotal per block.
    """

    def sum_preceding_tokens(partition_cols: list[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("doc_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_bits = group_count(docs.sparkSession, n_tokens, TOKENS_PER_BLOCK).bit_length()
    docs = docs.withColumn("block", shiftright("draw", 64 - block_bits))
    block_offsets = (
        docs.groupBy("queue", "block")
        .agg(F.sum("doc_tokens").alias("doc_tokens"))
        .withColumn("first", zeroifnull(sum_preceding_tokens(["queue"], "block")))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("queue", "first"))).alias("firsts"))
    )
    offset_in_block = zeroifnull(
        sum_preceding_tokens(["block", "queue"], "draw", "doc_id", "source")
    )
    return (
        docs.repartition("block")
        .join(block_offsets, "block")
        .withColumn("first", col("firsts")[col("queue")])
        .drop("firsts")
        .withColumn("first", col("first") + offset_in_block)
    )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: DeficitRoundRobinSchedule, sequence_length: int
) -> pa.RecordBatch:
    queue, queue_offset, doc_tokens = (
        docs[name].to_numpy() for name in ("queue", "first", "doc_tokens")
    )
    doc_idx, output_offset, length = schedule.turns(queue, queue_offset, doc_tokens)

    # A turn is never longer than a sequence, so it crosses at most one sequence boundary.
    head_length = np.minimum(length, sequence_length - output_offset % sequence_length)
    length = np.column_stack([head_length, length - head_length]).ravel()
    output_offset = np.column_stack(
        [output_offset, output_offset + head_length]
    ).ravel()[length > 0]
    doc_idx = np.repeat(doc_idx, 2)[length > 0]
    length = length[length > 0]

    ids, doc_offsets = unpack_binary(docs["ids"], ID_TYPE)
    offsets = lengths_to_offsets(length)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": offsets[:-1] - doc_offsets[doc_idx],
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": output_offset // sequence_length,
            "offset": output_offset % sequence_length,
            "ids": pack_binary(ids, offsets),
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            n_tokens,
            col("pieces.offset").alias("offsets"),
            rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
                "ids"
            ),
        )
    )
