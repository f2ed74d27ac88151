"""Exact substring deduplication: remove every long substring that is repeated in a corpus.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). ``passages``
filters out text that cannot contain a duplicate, ``shards`` searches the rest with suffix arrays,
and this module removes the resulting spans from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    inline,
    length,
    monotonically_increasing_id,
    struct,
)

from offerlens.llm import arrays, frames
from offerlens.llm.passages import (
    BYTE_DTYPE,
    MAX_WINDOW_BYTES,
    WORD_DTYPE,
    candidate_passages,
)
from offerlens.llm.shards import MAX_ANCHOR_TOTAL, SHARD_BYTES, repeated_spans

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
# Near-duplicates compress so well that a small partition can expand into a very large Arrow batch.
BATCH_BYTES = "4m"
REMOVAL_SCHEMA = "removed: array<struct<start: long, stop: long>>, n_removed: long, kept_bytes: binary"
PASSAGE_REMOVAL_SCHEMA = f"{REMOVAL_SCHEMA}, n_passage_bytes: long, clean_text: string"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    max_anchor_total: int = MAX_ANCHOR_TOTAL,
    min_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings from each document.

    Adds or replaces ``removed`` (maximal byte spans), ``n_removed`` and ``kept_bytes``.

    A byte of the UTF-8 ``text`` is removed if it belongs to a substring of ``min_bytes`` bytes that
    also occurs at another position, in the same document or another. All occurrences are removed,
    so no tie-breaking is needed, and duplicate rows count as separate occurrences. Substrings never
    span documents. With ``whole_characters``, a character is removed if any of its bytes is, so
    ``kept_bytes`` is valid UTF-8. Null text is treated as empty, and ids may be null or duplicated.

    A passage of many short words can be shorter than ``min_bytes``. With ``min_words``, the input
    is also searched for duplicate passages of that many words, ignoring whitespace differences.
    This leaves the three columns above unchanged and adds ``n_passage_bytes`` (the number of bytes
    in those passages) and ``clean_text`` (the characters that overlap neither kind of duplicate).

    ``shard_bytes`` and ``max_anchor_total`` limit the work per task and do not affect the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW_BYTES}.")
    if min_words is not None and not 1 <= min_words <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_words must be between 1 and {MAX_WINDOW_BYTES}.")

    @arrow_udf(f"struct<{REMOVAL_SCHEMA}>")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in arrays.text_slices(texts, 4 * arrays.SLICE_BYTES):
                yield remove_spans(texts[row_slice], spans[row_slice], whole_characters)

    @arrow_udf(f"struct<{PASSAGE_REMOVAL_SCHEMA}>")
    def remove_byte_and_word_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, byte_spans, word_spans in batches:
            for row_slice in arrays.text_slices(texts, 4 * arrays.SLICE_BYTES):
                yield remove_byte_and_word_spans(
                    texts[row_slice],
                    byte_spans[row_slice],
                    word_spans[row_slice],
                    whole_characters,
                )

    byte_repeats = _find_repeats(
        docs, min_bytes, BYTE_DTYPE, shard_bytes, max_anchor_total
    )
    if min_words is None:
        return frames.join_document_results(
            docs, byte_repeats, lambda spans: remove_spans_udf("text", spans)
        )
    word_repeats = _find_repeats(
        docs, min_words, WORD_DTYPE, shard_bytes, max_anchor_total
    )
    all_repeats = byte_repeats.join(word_repeats.toDF("key", "words"), "key", "full")
    return frames.join_document_results(
        docs,
        all_repeats.select("key", struct("spans", "words")),
        lambda repeats: remove_byte_and_word_spans_udf(
            "text", repeats["spans"], repeats["words"]
        ),
    )


def _find_repeats(
    docs: DataFrame,
    window_size: int,
    symbol_dtype: np.dtype,
    shard_bytes: int,
    max_anchor_total: int,
) -> DataFrame:
    """Return the ``key`` and duplicate symbol ``spans`` of each document with a repeated window."""
    with (
        frames.setting(docs.sparkSession, frames.BATCH_BYTES_SETTING, BATCH_BYTES),
        frames.workspace(docs.sparkSession) as store,
    ):
        candidates = candidate_passages(docs, window_size, symbol_dtype, store)
        candidates = store(
            candidates.withColumn("digest", frames.digest(concat("segments", "data")))
        )
        content_cols = ("data", "segments", "home", "home_total")
        size = (length("data") / symbol_dtype.itemsize).cast("int")
        distinct_passages = store(
            candidates.groupBy("digest")
            .agg(
                count("*").alias("copies"),
                *[first(name).alias(name) for name in content_cols],
            )
            .withColumns({"passage": monotonically_increasing_id(), "size": size})
        )
        spans = repeated_spans(
            distinct_passages,
            window_size,
            symbol_dtype,
            store,
            shard_bytes,
            max_anchor_total,
        )
        spans_by_digest = (
            spans.groupBy("passage")
            .agg(collect_list(struct("start", "stop")).alias("spans"))
            .join(distinct_passages.select("passage", "digest"), "passage")
        )
        spans_by_document = (
            candidates.select("digest", "key", col("start").alias("offset"))
            .join(spans_by_digest, "digest")
            .select("key", "offset", inline("spans"))
            .selectExpr(
                "key", "struct(offset + start AS start, offset + stop AS stop) AS span"
            )
            .groupBy("key")
            .agg(collect_set("span").alias("spans"))
        )
        return frames.materialize(spans_by_document, "repeats")


def remove_byte_and_word_spans(
    texts: pa.Array, byte_spans: pa.Array, word_spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Apply ``remove_spans`` to the byte spans and append two fields to the result.

    ``n_passage_bytes`` counts the bytes covered by the word spans, and ``clean_text`` is the text
    with both kinds of span removed.
    """
    passage_spans = _to_byte_spans(texts, word_spans)
    clean_bytes = remove_spans(
        texts, _concat_list_columns(byte_spans, passage_spans), True
    ).field("kept_bytes")
    return (
        pa.RecordBatch.from_struct_array(
            remove_spans(texts, byte_spans, whole_characters)
        )
        .append_column(
            "n_passage_bytes",
            remove_spans(texts, passage_spans, False).field("n_removed"),
        )
        .append_column("clean_text", clean_bytes.view(pa.string()))
        .to_struct_array()
    )


def _to_byte_spans(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    """Convert word spans to byte spans, from the start of the first word to the end of the last."""
    data, offsets = arrays.unpack_binary(texts)
    word_starts, word_ends = arrays.word_bounds(~arrays.is_space(data), offsets)
    flat_spans, list_offsets = arrays.from_lists(word_spans)
    text_starts = offsets[arrays.row_indices(np.diff(list_offsets))]
    starts, stops = (
        np.searchsorted(word_starts, text_starts) + bounds.to_numpy()
        for bounds in flat_spans.flatten()
    )
    byte_spans = pa.record_batch(
        {
            "start": word_starts[starts] - text_starts,
            "stop": word_ends[stops - 1] - text_starts,
        }
    )
    return arrays.to_lists(byte_spans.to_struct_array(), list_offsets)


def _concat_list_columns(*columns: pa.Array) -> pa.Array:
    """Concatenate list columns row by row."""
    values, offsets = zip(*map(arrays.from_lists, columns))
    row_indices = np.concatenate(
        [arrays.row_indices(np.diff(column_offsets)) for column_offsets in offsets]
    )
    return arrays.to_lists(
        pa.concat_arrays(values).take(np.argsort(row_indices)), sum(offsets)
    )


def remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Remove a list of byte spans from each text. Spans may overlap and need not be sorted."""
    data, offsets = arrays.unpack_binary(texts)
    flat_spans, list_offsets = arrays.from_lists(spans)
    text_indices = arrays.row_indices(np.diff(list_offsets))
    starts, stops = (
        np.sort(offsets[text_indices] + bounds.to_numpy())
        for bounds in flat_spans.flatten()
    )
    if whole_characters:
        is_continuation = np.append(arrays.is_continuation(data), False)
        is_continuation[offsets] = False
        while is_continuation[starts].any() or is_continuation[stops].any():
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]

    # Merge overlapping spans. With starts and stops sorted separately, a new span begins wherever
    # a start exceeds the previous stop.
    is_new_span = arrays.run_start_mask(text_indices)
    is_new_span[1:] |= starts[1:] > stops[:-1]
    text_indices, starts, stops = (
        text_indices[is_new_span],
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))

    span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    cumulative_removed = arrays.lengths_to_offsets(stops - starts)[span_offsets]
    removed_spans = pa.record_batch(
        {"start": starts - offsets[text_indices], "stop": stops - offsets[text_indices]}
    )
    return pa.record_batch(
        {
            "removed": arrays.to_lists(removed_spans.to_struct_array(), span_offsets),
            "n_removed": np.diff(cumulative_removed),
            "kept_bytes": arrays.pack_binary(
                data[keep_mask], offsets - cumulative_removed
            ),
        }
    ).to_struct_array()
