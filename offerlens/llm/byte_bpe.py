"""Vectorized byte-level BPE over batches of pre-tokenized text pieces.

Pieces are bucketed by length into padded matrices, one piece per row. Each step merges the leftmost
lowest-ranked pair in every row, shrinks the matrix by one column and drops fully merged rows.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from offerlens.llm.arrays import (
    from_lists,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    slice_by_size,
    to_lists,
    unpack_binary,
)
from offerlens.llm.frames import make_text_udf, with_struct_fields
from offerlens.llm.tokenizing import ENCODING_SLICE_BYTES, Encoded, WordEncoder

# Pre-tokenization pattern of the GPT-2 family of vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both as the padding id and as the rank of a pair that cannot be merged.
NO_RANK = 2**31 - 1
MATRIX_CELLS = 1 << 20
# Each merge takes one pass over the row, so the cost is quadratic in row length.
MAX_ROW_BYTES = 512
DECODING_SLICE_IDS = 1 << 19


class PairRankTable:
    """Open-addressing hash table from token id pairs to merge ranks, with vectorized probing."""

    EMPTY = np.uint64(2**64 - 1)

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._mask = (4 << len(ranks).bit_length()) - 1
        self._keys = np.full(self._mask + 1, self.EMPTY)
        self._ranks = np.full(self._mask + 1, NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] == self.EMPTY
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << 32 | right.astype(np.uint64)).ravel()
        return keys, mix64(keys).view(np.int64) & self._mask

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, which is also its merged token id, or ``NO_RANK`` if absent."""
        keys, slots = self._locate(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self.EMPTY)]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._ranks[slots].reshape(left.shape)


class Vocabulary:
    """BPE vocabulary of ranked byte strings. Two tokens merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with a base64-encoded token, a space and its rank on each line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def encode(self, texts: list[str]) -> Encoded:
        """Encode texts as token ids. Each match of ``SPLIT_PATTERN`` is encoded independently."""
        pieces = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        piece_dict = pa.array(
            chain.from_iterable(pieces), pa.binary()
        ).dictionary_encode()
        encoded = pack_binary(*self._encode_pieces(piece_dict.dictionary))
        ids, offsets = unpack_binary(encoded.take(piece_dict.indices), np.int32)
        return ids, offsets[lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids, offsets = from_lists(ids)
        tokens = self._tokens.take(flat_ids)
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary.")
        data, token_offsets = unpack_binary(tokens)
        return pack_binary(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> Encoded:
        """Encode pieces by writing their ids at their byte offsets, then removing the padding."""
        data, offsets = unpack_binary(pieces)
        lengths = np.diff(offsets)
        values = pieces.to_numpy(zero_copy_only=False)
        ids = np.full(len(data), NO_RANK, np.int32)
        # A piece found in the vocabulary maps to that token, even if merging would not produce it.
        ids[offsets[:-1]] = np.fromiter(
            map(self._ranks.get, values, repeat(NO_RANK)), np.int32
        )
        needs_merging = ids[offsets[:-1]] == NO_RANK
        use_matrix = needs_merging & (lengths <= MAX_ROW_BYTES)

        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths[use_matrix]):
            bucket = np.flatnonzero(use_matrix & (widths == width))
            for row_slice in slice_by_size(widths[bucket], MATRIX_CELLS):
                rows = bucket[row_slice]
                token_mask = np.arange(width + 1) < lengths[rows, None]
                positions = concat_ranges(offsets[rows], lengths[rows])
                matrix = np.full(token_mask.shape, NO_RANK, np.int32)
                matrix[token_mask] = self._byte_ids[data[positions]]
                ids[positions] = self._merge_rows(matrix)[token_mask]
        for row in np.flatnonzero(needs_merging & ~use_matrix):
            merged = self._merge_long_piece(values[row])
            ids[offsets[row] : offsets[row] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != NO_RANK)
        return ids[token_positions], np.searchsorted(token_positions, offsets)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. The last column must be padding."""
        result = np.full_like(ids, NO_RANK)
        source_rows = np.arange(len(ids))
        ranks = self._pairs.rank(ids, np.roll(ids, -1, axis=1))
        while len(source_rows):
            width = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged != NO_RANK
            result[source_rows[~active], :width] = ids[~active]

            keep_mask = active[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            source_rows = source_rows[active]
            merge_pos = merge_pos[active]
            merged = merged[active]
            ids = ids[keep_mask].reshape(len(source_rows), width - 1)
            ranks = ranks[keep_mask].reshape(len(source_rows), width - 1)
            rows = np.arange(len(source_rows))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos] = self._pairs.rank(merged, ids[rows, merge_pos + 1])
            # For a merge in the first column, index -1 wraps around to the padding column.
            ranks[rows, merge_pos - 1] = self._pairs.rank(
                ids[rows, merge_pos - 1], merged
            )
        return result

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply merges in the same order as ``_merge_rows``, using a heap for O(n log n) time."""
        size = len(piece)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            middle = token_ends[start]
            if start >= 0 and middle < size:
                rank = self._ranks.get(piece[start : token_ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_ends[:size])
            if end
        ]


def _make_list_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    encoder = WordEncoder(vocabulary.encode).for_job(spark)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder(texts)
        return to_lists(ids.view(np.int32), offsets)

    return encode_texts


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text``, without special tokens.

    Null or empty text yields an empty array. Rank ties are broken by merging the leftmost pair.
    Rows are encoded independently, so duplicate rows get identical ids. No shuffle is required.
    """
    encode_texts = _make_list_encoder(docs.sparkSession, vocabulary)
    encode_udf = make_text_udf(encode_texts, "array<int>", ENCODING_SLICE_BYTES)
    return docs.withColumn("ids", encode_udf("text"))


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of ``ids`` (empty if null). Unknown ids raise."""

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                np.diff(from_lists(id_lists)[1]), DECODING_SLICE_IDS
            ):
                yield vocabulary.decode(id_lists[row_slice])

    return docs.withColumn("decoded", arrow_udf(decode_ids, "binary")("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse ``encode`` and ``decode`` into a single UDF, so each task needs one Python worker."""
    encode_texts = _make_list_encoder(docs.sparkSession, vocabulary)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    schema = "struct<ids: array<int>, decoded: binary>"
    return with_struct_fields(
        docs, make_text_udf(encode_decode, schema, ENCODING_SLICE_BYTES)("text")
    )
