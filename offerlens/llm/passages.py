"""Find candidate passages that may contain duplicate substrings of a given length.

A window is a substring of that length. Its anchor (fingerprint) is the minimum hash of its k-grams,
where k is two thirds of the window length (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Identical windows have the same anchor and adjacent windows usually share one, so a few anchors
cover all windows. A window whose anchor occurs only once in the corpus is guaranteed to be unique;
the remaining windows are merged into passages.

Strings are sequences of ``BYTE_DTYPE`` or ``WORD_DTYPE`` symbols. All lengths and positions are
measured in symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length, sort_array, struct

from offerlens.llm import arrays
from offerlens.llm.frames import Store, document_key
from offerlens.primitives.joins import join_aggregates

MAX_WINDOW_BYTES = 1 << 16
WINDOWS_PER_STEP = 1 << 16
POSITION_MASK = np.uint64(MAX_WINDOW_BYTES + WINDOWS_PER_STEP - 1)
HASH_BASE = 0x9E3779B97F4A7C15
SEGMENT_BYTES_PER_BATCH = 1 << 20

BYTE_DTYPE = np.dtype(np.uint8)
WORD_DTYPE = np.dtype(np.uint64)

# A segment is a run of consecutive windows with the same anchor. The anchor occurs ``weight`` times
# in the segment and ``total`` times in the corpus.
SEGMENT_DTYPE = np.dtype(
    [("n_windows", "<i8"), ("anchor", "<i8"), ("weight", "<i8"), ("total", "<i8")]
)


def read_symbols(
    texts: pa.Array, symbol_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat array of bytes or 64-bit word hashes, plus per-text offsets."""
    if symbol_dtype == BYTE_DTYPE:
        return arrays.unpack_binary(texts)
    words, offsets = arrays.split_words(*arrays.unpack_binary(texts))
    return arrays.hash_rows(words.dictionary)[words.indices.to_numpy()], offsets


def candidate_passages(
    docs: DataFrame, window_size: int, symbol_dtype: np.dtype, store: Store
) -> DataFrame:
    """Return one row per candidate passage, with its document ``key``, ``start`` and ``data``.

    ``segments`` is a packed ``SEGMENT_DTYPE`` array. ``home`` is the passage's anchor with the
    highest corpus frequency, which related passages tend to share, and ``home_total`` is that
    frequency. Long passages are split into overlapping chunks, with each window in exactly one.
    """

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_finder = AnchorFinder(window_size, symbol_dtype)
        segment_batches = (
            segments
            for batch in batches
            for row_slice in arrays.text_slices(batch["text"], WINDOWS_PER_STEP)
            for segments in anchor_finder.segments(batch[row_slice])
        )
        return arrays.coalesce_batches(segment_batches, SEGMENT_BYTES_PER_BATCH)

    def extract_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.text_slices(batch["text"], 4 * arrays.SLICE_BYTES):
                yield _extract_passages(batch[row_slice], window_size, symbol_dtype)

    texts = docs.select(document_key().alias("key"), "text").filter(
        octet_length("text") >= window_size
    )
    schema = "key binary, start long, n_windows long, anchor long, weight long"
    segments = store(texts.mapInArrow(find_segments, schema))
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
    )
    segments_by_doc = store(
        join_aggregates(segments, repeated_anchors, "anchor")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("start", *SEGMENT_DTYPE.names))).alias(
                "segments"
            )
        )
    )
    schema = "key binary, start long, data binary, segments binary, home long, home_total long"
    return texts.join(segments_by_doc, "key").mapInArrow(
        extract_passage_batches, schema
    )


class AnchorFinder:
    """Finds the anchors of fixed-length windows using a polynomial rolling hash."""

    def __init__(self, window_size: int, symbol_dtype: np.dtype):
        self._window = window_size
        self._symbol = symbol_dtype
        self._choices = max(1, window_size // 3)
        size = WINDOWS_PER_STEP + window_size
        self._powers = np.full(size, HASH_BASE, np.uint64).cumprod()
        self._inverses = (
            np.full(size, pow(HASH_BASE, -1, 2**64), np.uint64).cumprod() * HASH_BASE
        )
        self._positions = np.arange(size, dtype=np.uint64)

    def segments(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of segments that together cover every window in ``docs``."""
        data, offsets = read_symbols(docs["text"], self._symbol)
        boundaries = np.concatenate([offsets, offsets - self._window + 1])
        for chunk_start in range(0, len(data) - self._window + 1, WINDOWS_PER_STEP):
            hashes, min_hashes = self._lowest(
                data[chunk_start : chunk_start + WINDOWS_PER_STEP + self._window - 1]
            )
            is_start = arrays.run_start_mask(min_hashes)
            is_start[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(min_hashes))
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_start)
            lengths = np.diff(starts, append=len(min_hashes))
            anchors = arrays.mix64(hashes[min_hashes[starts] & POSITION_MASK]).view(
                np.int64
            )
            doc_idx = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + self._window <= offsets[doc_idx + 1]

            # Merge consecutive segments with the same anchor, which occur in periodic text.
            run_starts, weight = arrays.runs(doc_idx[in_bounds], anchors[in_bounds])
            doc_idx = doc_idx[in_bounds][run_starts]
            yield pa.record_batch(
                {
                    "key": docs["key"].take(doc_idx),
                    "start": chunk_start
                    + starts[in_bounds][run_starts]
                    - offsets[doc_idx],
                    "n_windows": np.add.reduceat(lengths[in_bounds], run_starts),
                    "anchor": anchors[in_bounds][run_starts],
                    "weight": weight,
                }
            )

    def _lowest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all k-gram hashes, and each window's minimum with its position in the low bits."""
        kgram_size = self._window - self._choices + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[kgram_size:] - prefix_sums[:-kgram_size]
        hashes *= self._inverses[: len(hashes)]
        min_hashes = hashes & ~POSITION_MASK | self._positions[: len(hashes)]
        n_covered = 1
        while n_covered < self._choices:
            step = min(n_covered, self._choices - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return hashes, min_hashes


def _extract_passages(
    docs: pa.RecordBatch, window_size: int, symbol_dtype: np.dtype
) -> pa.RecordBatch:
    """Merge each document's adjacent segments into passages and extract their symbols."""
    data, offsets = read_symbols(docs["text"], symbol_dtype)
    flat_segments, list_offsets = arrays.from_lists(docs["segments"])
    doc_idx = arrays.row_indices(np.diff(list_offsets))
    start = flat_segments.field("start").to_numpy()
    segments = np.rec.fromarrays(
        [flat_segments.field(name).to_numpy() for name in SEGMENT_DTYPE.names],
        SEGMENT_DTYPE,
    )

    window_offsets = arrays.lengths_to_offsets(segments["n_windows"])
    run_starts, run_lengths = arrays.runs(
        doc_idx, start - window_offsets[:-1], start // WINDOWS_PER_STEP
    )
    passage_lengths = (
        window_offsets[run_starts + run_lengths]
        - window_offsets[run_starts]
        + window_size
        - 1
    )
    top_anchor_idx = np.lexsort(
        (segments["anchor"], -segments["total"], arrays.row_indices(run_lengths))
    )[run_starts]
    return pa.record_batch(
        {
            "key": docs["key"].take(doc_idx[run_starts]),
            "start": start[run_starts],
            "data": arrays.extract_byte_ranges(
                data, offsets[doc_idx[run_starts]] + start[run_starts], passage_lengths
            ),
            "segments": arrays.pack_binary(
                segments, arrays.lengths_to_offsets(run_lengths)
            ),
            "home": segments["anchor"][top_anchor_idx],
            "home_total": segments["total"][top_anchor_idx],
        }
    )
