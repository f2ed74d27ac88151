"""Task-local helpers for ragged arrays, stored as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all columns are constant."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_multipliers(count: int) -> np.ndarray:
    """Return pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def as_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into ``dtype`` values and offsets. Nulls are empty rows."""
    column = as_single_array(column).cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and offsets. Inverse of ``unpack_binary``."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    buffers = [None, *map(pa.py_buffer, buffers)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build a binary column from the given byte ranges, which may overlap."""
    ranges = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(data))
    return pack_binary(ranges.flatten().to_numpy(), lengths_to_offsets(lengths))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Unpack a list column into values and offsets. Nulls are empty rows."""
    column = as_single_array(column)
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary column into row slices of about ``slice_bytes`` bytes each."""
    return slice_by_size(np.diff(unpack_binary(texts)[1]) + 1, slice_bytes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their combined size reaches ``target_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            combined = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def hash_rows(column: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in a string or binary column."""
    data, offsets = unpack_binary(column)
    positions = concat_ranges(1, np.diff(offsets)).view(np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(positions << 8 | data), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def word_bounds(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, given a mask of word bytes."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return starts, ends


def split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace. Return dictionary-encoded words and per-text word offsets."""
    word_mask = ~is_space(data)
    starts, ends = word_bounds(word_mask, offsets)
    words = pack_binary(data[word_mask], lengths_to_offsets(ends - starts))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)
