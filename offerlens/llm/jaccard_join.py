"""Group near-duplicate documents by exact Jaccard similarity of word shingles.

Shingles are ordered by corpus-wide document frequency for adaptive prefix filtering. The prefix
length is chosen per document: each extra token must be compared against all of its candidates,
but allows requiring one more prefix match before a pair is verified.

Tasks process chunks of documents without exploding shingles into rows. Counts are pre-aggregated
per chunk before the shuffle, so even a shingle that occurs in every document causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from offerlens.llm import arrays
from offerlens.llm.frames import (
    group_count,
    temp_column_name,
    materialize,
    with_struct_fields,
    workspace,
)
from offerlens.llm.set_similarity import group_similar_sets
from offerlens.llm.union_find import unite

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MAX_MATCHES = 8

CHUNK_BYTES = 2 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
TEXT_BYTES_PER_COUNTER = 6 * 1024 * 1024

COUNTS = "counter long, chunk long, slots binary, counts binary"
SETS = "node long, doc_id long, size long, identity binary, matches long, tokens array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Add or replace ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set
    holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter document
    has one shingle of all its words. Two documents are linked if
    ``100 * intersection >= percent * union``, and ``component_id`` is the lowest id in the
    connected component. There are no false negatives.

    A null text or one without words has an empty set and forms a singleton group. Duplicate rows
    are treated like any other duplicates. ``is_first`` marks exactly one row per group: the one
    with the lowest id (nulls last), with ties broken by the lowest shingle set hash.
    """
    spark = docs.sparkSession
    chunked_docs = materialize(_assign_chunks(docs), "documents")
    texts = chunked_docs.selectExpr(
        "chunk", "node", "bigint(row.doc_id) AS doc_id", "row.text"
    )
    n_counters = group_count(
        spark, chunked_docs.agg(F.sum("size")).first()[0], TEXT_BYTES_PER_COUNTER
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in zip(*arrays.runs(batch["chunk"].to_numpy())):
                yield _count_chunk_shingles(
                    batch.slice(start, length), shingle_words, n_counters
                )

    def build_chunk_sets(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_ordered_sets(chunk, totals, shingle_words, n_counters, percent)

    with workspace(spark) as store:
        partial_counts = texts.select("chunk", "text").mapInArrow(
            emit_partial_counts, COUNTS
        )
        totals = store(
            partial_counts.groupBy("counter").applyInArrow(_sum_shared_counts, COUNTS)
        )
        cogrouped = texts.groupBy("chunk").cogroup(totals.groupBy("chunk"))
        ordered_sets = store(cogrouped.applyInArrow(build_chunk_sets, SETS))
        groups = materialize(
            group_similar_sets(ordered_sets, percent, store, unite), "groups"
        )

    result_col = temp_column_name()
    fields = expr("struct(size AS n_shingles, component_id, component_size, is_first)")
    joined = chunked_docs.join(groups.select("node", fields.alias(result_col)), "node")
    return with_struct_fields(joined.select("row.*", result_col), col(result_col)).drop(
        result_col
    )


def _assign_chunks(docs: DataFrame) -> DataFrame:
    """Assign each ``row`` a unique ``node`` id and a ``chunk`` id shared by consecutive rows."""

    @arrow_udf("long")
    def assign_chunk_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_chunk_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for sizes in batches:
            offsets = bytes_seen + arrays.lengths_to_offsets(sizes.to_numpy())
            yield pa.array(first_chunk_id + offsets[:-1] // CHUNK_BYTES)
            bytes_seen = offsets[-1]

    row_bytes = zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES
    sized_docs = docs.select(struct("*").alias("row"), row_bytes.alias("size"))
    return sized_docs.withColumns(
        {"chunk": assign_chunk_ids("size"), "node": monotonically_increasing_id()}
    )


def shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hashes and (text index, hash index) pairs, both sorted and distinct."""
    data, offsets = arrays.unpack_binary(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words, word_offsets = arrays.split_words(
        data | is_upper.view(np.uint8) * 32, offsets
    )
    lengths = np.diff(word_offsets)

    # Zero padding stops shingles from spanning texts and fills out a short text's only shingle.
    starts = word_offsets[:-1] + n_words * np.arange(len(lengths))
    hashes = np.zeros(word_offsets[-1] + n_words * len(lengths), np.uint64)
    word_hashes = arrays.hash_rows(words.dictionary)
    hashes[arrays.concat_ranges(starts, lengths)] = word_hashes[
        words.indices.to_numpy()
    ]
    ngram_hashes = np.zeros(len(hashes) - n_words + 1, np.uint64)
    for shift, multiplier in enumerate(arrays.hash_multipliers(n_words)):
        ngram_hashes += hashes[shift : shift + len(ngram_hashes)] * multiplier

    counts = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
    shingles, shingle_idx = np.unique(
        ngram_hashes[arrays.concat_ranges(starts, counts)], return_inverse=True
    )
    pairs = np.sort(arrays.row_indices(counts) << 32 | shingle_idx)
    pairs = pairs[arrays.run_start_mask(pairs)]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _counter_slots(
    shingles: np.ndarray, n_counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition shingle hashes, returning each one's counter id and 32-bit slot within it.

    Slot collisions inflate counts equally in every chunk, so the global order stays consistent.
    """
    return ((shingles >> 32) * n_counters >> 32).view(np.int64), shingles.astype(
        np.uint32
    )


def _count_chunk_shingles(
    chunk: pa.RecordBatch, shingle_words: int, n_counters: int
) -> pa.RecordBatch:
    """Compute shingle document frequencies within a chunk, packed into one row per counter."""
    shingles, _, shingle_idx = shingle_sets(chunk["text"], shingle_words)
    counter_ids, slots = _counter_slots(shingles, n_counters)
    starts, lengths = arrays.runs(counter_ids)
    offsets = arrays.lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "counter": counter_ids[starts],
            "chunk": pa.repeat(chunk["chunk"][0], len(starts)),
            "slots": arrays.pack_binary(slots, offsets),
            "counts": arrays.pack_binary(
                np.bincount(shingle_idx).astype(np.float32), offsets
            ),
        }
    )


def _sum_shared_counts(sent: pa.Table) -> pa.Table:
    """Sum partial counts by slot and return each chunk's slots whose global total exceeds one."""
    slots, offsets = arrays.unpack_binary(sent["slots"], np.uint32)
    sorted_keys = np.sort(slots.astype(np.int64) << 31 | np.arange(len(slots)))
    order, (starts, lengths) = sorted_keys & (2**31 - 1), arrays.runs(sorted_keys >> 31)
    counts = arrays.unpack_binary(sent["counts"], np.float32)[0]
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.float64), lengths
    )

    shared_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    result = sent.select(["counter", "chunk"])
    result = result.append_column(
        "slots", arrays.pack_binary(slots[shared_idx], offsets)
    )
    result = result.append_column(
        "counts", arrays.pack_binary(totals[shared_idx], offsets)
    )
    return result.filter(np.diff(offsets) > 0)


def _build_ordered_sets(
    chunk: pa.Table, totals: pa.Table, shingle_words: int, n_counters: int, percent: int
) -> pa.Table:
    """Build a chunk's frequency-ordered shingle sets as input for ``group_similar_sets``."""
    shingles, doc_idx, shingle_idx = shingle_sets(chunk["text"], shingle_words)
    size = np.bincount(doc_idx, minlength=len(chunk))
    prefix_sums = np.zeros((len(doc_idx) + 1, 2), np.uint64)
    np.cumsum(shingles[shingle_idx], out=prefix_sums[1:, 0])
    np.cumsum(arrays.mix64(shingles)[shingle_idx], out=prefix_sums[1:, 1])
    fingerprints = np.diff(prefix_sums[arrays.lengths_to_offsets(size)], axis=0)

    doc_freq = _document_frequencies(shingles, totals, n_counters)
    is_shared = doc_freq[shingle_idx] > 1
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(chunk))
    # Prune documents with too few shared shingles to reach the similarity threshold.
    n_shared[n_shared < _min_overlap(size, percent)] = 0
    keep_mask = is_shared & (n_shared[doc_idx] > 0)
    doc_idx = doc_idx[keep_mask]
    shingle_idx = shingle_idx[keep_mask]
    shingle_idx = shingle_idx[np.lexsort((doc_freq[shingle_idx], doc_idx))]
    return pa.table(
        {
            "node": chunk["node"],
            "doc_id": chunk["doc_id"],
            "size": size,
            "identity": arrays.pack_binary(
                fingerprints.ravel(), 2 * np.arange(len(chunk) + 1)
            ),
            "matches": choose_min_prefix_matches(
                doc_freq[shingle_idx], n_shared, size, percent
            ),
            "tokens": arrays.to_lists(
                shingles[shingle_idx].view(np.int64),
                arrays.lengths_to_offsets(n_shared),
            ),
        }
    )


def _min_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap a set of this size needs to reach the similarity threshold."""
    return (size * percent + 99) // 100


def _document_frequencies(
    shingles: np.ndarray, totals: pa.Table, n_counters: int
) -> np.ndarray:
    """Look up each shingle's document frequency in ``totals``, defaulting to one if absent."""
    doc_freq = np.ones(len(shingles), np.float32)
    if len(totals):
        slots, offsets = arrays.unpack_binary(totals["slots"], np.uint32)
        shared_keys = (
            np.repeat(totals["counter"].to_numpy(), np.diff(offsets)) << 32 | slots
        )
        counter_ids, shingle_slots = _counter_slots(shingles, n_counters)
        match_idx = pc.index_in(
            pa.array(counter_ids << 32 | shingle_slots), pa.array(shared_keys)
        )
        match_idx = match_idx.fill_null(-1).to_numpy()
        doc_freq[match_idx >= 0] = arrays.unpack_binary(totals["counts"], np.float32)[
            0
        ][match_idx[match_idx >= 0]]
    return doc_freq


def choose_min_prefix_matches(
    doc_freq: np.ndarray, n_shared: np.ndarray, size: np.ndarray, percent: int
) -> np.ndarray:
    """Choose the required number of prefix matches that minimises each document's estimated cost.

    ``doc_freq`` holds the frequencies of each document's ``n_shared`` tokens in ascending order.
    Cost is measured in token comparisons: the prefix against every candidate, plus the full set
    against candidates that pass the filter. With ``m`` required matches, each passing candidate
    accounts for ``m`` occurrences of the prefix tokens in other documents.
    """
    matches = np.arange(1, MAX_MATCHES + 1)
    min_overlap = _min_overlap(size, percent)[:, None]
    starts = arrays.lengths_to_offsets(n_shared)[:-1, None]
    prefix_len = (n_shared[:, None] - min_overlap + matches).clip(0, n_shared[:, None])
    cumulative_postings = np.concatenate(
        [[0], np.cumsum(doc_freq - 1, dtype=np.float64)]
    )
    occurrences = cumulative_postings[starts + prefix_len] - cumulative_postings[starts]
    n_candidates = occurrences[:, :1]
    cost = (
        n_candidates * prefix_len
        + np.minimum(n_candidates, occurrences / matches) * size[:, None]
    )
    return 1 + np.where(matches <= min_overlap, cost, np.inf).argmin(axis=1)
