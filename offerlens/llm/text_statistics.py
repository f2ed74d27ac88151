"""Vectorized word, character, line and repetition counts for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlens.llm.arrays import (
    is_continuation,
    is_space,
    factorize,
    row_indices,
    pack_binary,
    row_counts,
    split_words,
    unpack_binary,
)
from offerlens.llm.stop_words import STOP_WORDS

SYMBOLS = b"#*$%&|<>"
# Must be a power of two, since windows are compared by doubling their length.
REPEAT_WINDOW_WORDS = 8


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts for each text. Words are delimited by ASCII whitespace."""
    data, offsets = unpack_binary(texts)
    words, word_offsets = split_words(data, offsets)
    word_ids = words.indices.to_numpy()
    text_indices = row_indices(np.diff(word_offsets))
    is_stop_word = pc.is_in(words.dictionary, pa.array(STOP_WORDS, pa.binary()))
    word_counts, word_codes = _factorize_pairs(text_indices, word_ids)
    text_index_by_code = np.zeros(len(word_counts), np.int64)
    text_index_by_code[word_codes] = text_indices
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, text_index_by_code, word_counts)

    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    byte_values = np.arange(256)

    def count_chars(chars: bytes) -> np.ndarray:
        return histogram[:, list(chars)].sum(axis=1)

    return {
        "n_words": np.diff(word_offsets),
        "word_chars": histogram[
            :, ~is_space(byte_values) & ~is_continuation(byte_values)
        ].sum(axis=1),
        "n_symbols": count_chars(SYMBOLS),
        "n_capitals": count_chars(bytes(range(ord("A"), ord("Z") + 1))),
        "n_digits": count_chars(b"0123456789"),
        "n_exclamations": count_chars(b"!"),
        "n_stop_words": row_counts(np.asarray(is_stop_word)[word_ids], word_offsets),
        "n_distinct_words": np.bincount(text_index_by_code, minlength=len(texts)),
        "top_word_count": top_word_count,
        "n_repeat_words": row_counts(
            _repeated_window_mask(word_codes, text_indices), word_offsets
        ),
        **_line_counts(data, offsets),
    }


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode pairs as integer codes, returning the count per code and the code of each pair."""
    codes = factorize(first.astype(np.int64) << 32 | second)
    return np.bincount(codes), codes


def _repeated_window_mask(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text.

    Identical words in the same text share a code. A window can repeat only if both its halves do,
    so each doubling step has fewer candidates to check.
    """
    starts = np.arange(len(codes))
    codes = codes.copy()
    window_size = 1
    while window_size < REPEAT_WINDOW_WORDS:
        is_candidate = np.zeros(len(codes) + window_size, bool)
        is_candidate[starts] = True
        starts = starts[is_candidate[starts + window_size]]
        starts = starts[text_indices[starts] == text_indices[starts + window_size]]
        counts, codes[starts] = _factorize_pairs(
            codes[starts], codes[starts + window_size]
        )
        starts = starts[counts[codes[starts]] > 1]
        window_size = 2 * window_size
    is_covered = np.zeros(len(codes), bool)
    for offset in range(window_size):
        is_covered[starts + offset] = True
    return is_covered


def _line_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    is_newline = data == ord("\n")
    newline_positions = np.flatnonzero(is_newline)
    boundaries = np.union1d(
        offsets, np.concatenate([newline_positions, newline_positions + 1])
    )
    has_word = np.logical_or.reduceat(~is_space(data), boundaries[:-1])
    text_indices = np.searchsorted(offsets, boundaries[:-1][has_word], "right") - 1
    line_ids = (
        pack_binary(data, boundaries)
        .filter(has_word)
        .dictionary_encode()
        .indices.to_numpy()
    )
    n_lines = np.bincount(text_indices, minlength=len(offsets) - 1)
    n_distinct = np.bincount(
        np.unique(text_indices << 32 | line_ids) >> 32, minlength=len(n_lines)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
