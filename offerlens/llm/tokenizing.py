"""Batch tokenization that encodes each distinct word once and caches its token IDs."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from offerlens.llm.arrays import hash_rows, pack_binary, unpack_binary

# A flat array of token IDs and each text's offsets into that array.
Encoded = tuple[np.ndarray, np.ndarray]

# Token IDs are serialized as binary with this dtype; decode with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")
# Larger slices contain more duplicate words, so they benefit more from deduplication.
ENCODING_SLICE_BYTES = 2 * 1024 * 1024
CACHE_BYTES = 64 * 1024 * 1024

# UTF-8 lead bytes of all non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
BEGINS_WORD = np.array(
    [byte > 0x20 and byte not in WIDE_SPACE_LEADS for byte in range(256)]
)
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Punctuation, excluding the brackets, pipes and underscores used in special tokens.
IS_MARK = np.array([byte in b'!"#$%&()*+,./:;=?@' for byte in range(256)])

# Cannot occur inside a word, because the text would be split at the separator's space.
WORD_SEPARATOR = "\0 !"
WORDS_PER_CALL = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class _BinaryColumnBuilder:
    """An append-only binary column that grows in place without copying existing values."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def append(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (len(self._data) + offsets[1:] * values.itemsize).tobytes()
        self._data += values.tobytes()

    def take(self, indices: pa.Array | np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class WordCache:
    """A cache of token IDs by word, indexed by a sorted array of word hashes."""

    def __init__(self):
        self._words = _BinaryColumnBuilder()
        self._ids = _BinaryColumnBuilder()
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.array([-1], np.int32)

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return sum(
            part.nbytes
            for part in (self._words, self._ids, self._hashes, self._entries)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], Encoded]
    ) -> pa.Array:
        """Return the token IDs of distinct ``words``, encoding and storing any cache misses."""
        hashes = hash_rows(words)
        sort_order = np.argsort(hashes)
        positions = np.empty_like(sort_order)
        positions[sort_order] = np.searchsorted(self._hashes, hashes[sort_order])
        entries = self._entries[positions]
        cached_words = self._words.take(pa.array(entries, mask=entries < 0))
        misses = sort_order[
            np.asarray(pc.not_equal(cached_words, words).fill_null(True))[sort_order]
        ]
        if len(misses):
            new_words = words.take(misses)
            ids, offsets = encode(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            entries[misses] = len(self._words) + np.arange(len(misses))
            self._words.append(*unpack_binary(new_words))
            self._ids.append(ids.astype(ID_TYPE), offsets)
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return self._ids.take(entries)


@dataclass
class WordEncoder:
    """Splits texts into words and calls ``encode`` only on uncached words.

    Texts are split at a space or newline before a word, and at punctuation after a letter. This is
    equivalent to encoding whole texts for any tokenizer that starts a new token at those boundaries.
    The cache is reset once it exceeds ``cache_bytes``; its state never affects the results.
    """

    encode: Callable[[list[str]], Encoded]
    cache_bytes: int = CACHE_BYTES
    cache: WordCache = field(default_factory=WordCache, init=False, repr=False)

    def for_job(self, spark: SparkSession) -> Callable[..., Encoded]:
        """Return an encode function for tasks that reuses one encoder and cache per Python worker.

        This relies on a worker retaining a broadcast value for as long as its tasks use it.
        """
        broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(self)})

        def encode(texts: pa.Array, end_id: int | None = None) -> Encoded:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = cloudpickle.loads(
                    broadcast.value["pickled"]
                )
            return broadcast.value["encoder"](texts, end_id)

        return encode

    def __call__(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """Encode each text, appending ``end_id`` to its token IDs if provided."""
        data, offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data[1:-1] < ord("A"))
        prev_byte = data[candidates]
        byte = data[1:][candidates]
        next_byte = data[2:][candidates]
        precedes_word = ((byte == ord(" ")) | (byte == ord("\n"))) & BEGINS_WORD.take(
            next_byte
        )
        is_boundary[1:][candidates] = precedes_word | (
            IS_MARK.take(byte) & IS_LETTER.take(prev_byte)
        )
        # Do not split at trailing whitespace: the following byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = pack_binary(data, boundaries).dictionary_encode()
        if self.cache.nbytes > self.cache_bytes:
            self.cache = WordCache()
        word_ids = self.cache.ids_of(words.dictionary, self.encode)
        ids, word_offsets = unpack_binary(word_ids.take(words.indices), ID_TYPE)
        id_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )


class _BatchedWordTokenizer:
    """Tokenizes a batch of words as one text, which is much cheaper than one call per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.add_special_tokens([WORD_SEPARATOR])
        self._separator = tokenizer.token_to_id(WORD_SEPARATOR)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def __call__(self, words: list[str]) -> Encoded:
        is_plain = np.fromiter(
            map(str.isalpha, map(str.lstrip, words)), bool, len(words)
        )
        is_plain &= self._ends_word.any()
        plain_words, other_words = (
            list(compress(words, mask.tolist())) for mask in (is_plain, ~is_plain)
        )
        encoded = pa.concat_arrays(
            [
                pack_binary(*self._by_ends(plain_words)),
                pack_binary(*self._by_separator(other_words)),
            ]
        )
        positions = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        return unpack_binary(encoded.take(positions), ID_TYPE)

    def _by_ends(self, words: list[str]) -> Encoded:
        """Encode words and split the IDs at end-of-word tokens.

        Every word must produce at least one. Falls back to separators if any word produces more.
        """
        ids = self._ids(words, " ")
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, end_offsets))
            if len(end_offsets) == len(words)
            else self._by_separator(words)
        )

    def _by_separator(self, words: list[str]) -> Encoded:
        """Encode words delimited by a special separator token.

        Slower, but correct for any word, as spans between special tokens are encoded independently.
        """
        ids = self._ids(words, WORD_SEPARATOR)
        separator_indices = np.flatnonzero(ids == self._separator)
        return ids[ids != self._separator], np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )

    def _ids(self, words: list[str], delimiter: str) -> np.ndarray:
        def encode_batch(start: int) -> list[int]:
            text = delimiter.join([*words[start : start + WORDS_PER_CALL], ""])
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        batch_starts = range(0, len(words), WORDS_PER_CALL)
        return np.fromiter(
            chain.from_iterable(map(encode_batch, batch_starts)), ID_TYPE
        )


def load_encoder(path: str) -> WordEncoder:
    """Load an encoder from a ``tokenizers`` file. The encoder adds no special tokens.

    The file is read on the driver and the tokenizer is shipped with the tasks. Raises
    ``ValueError`` if the tokenizer pads, truncates, or has tokens that span word boundaries.
    """
    tokenizer = Tokenizer.from_file(path)
    added_tokens = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    sample_text = (
        f"One of the  words,\n and in the U.S. 2 lines.\n\nWhy? {added_tokens} too"
    )
    expected_ids = tokenizer.encode(sample_text, add_special_tokens=False).ids
    encoder = WordEncoder(_BatchedWordTokenizer(tokenizer))
    truncates_or_pads = tokenizer.truncation or tokenizer.padding
    if (
        truncates_or_pads
        or encoder(pa.array([sample_text]))[0].tolist() != expected_ids
    ):
        raise ValueError(f"{path} cannot be applied word by word.")
    return encoder
