from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offerlens.llm import queries, tokenizing
from offerlens.llm.tokenizing import load_encoder, tokenizer_file
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("cache_bytes", [0, 5000, 10**7])
def test_cache_does_not_change_token_ids(spark, encoder, library_ids, cache_bytes):
    cached_encoder = replace(encoder, cache_bytes=cache_bytes).for_job(spark)
    for seed in (1, 2, 1, 3, 2):
        assert cached_encoder(pa.array([generate_text(seed, 150)]))[
            0
        ].tolist() == library_ids(generate_text(seed, 150))


def test_encoder_handles_word_hash_collisions(spark, encoder, library_ids, monkeypatch):
    monkeypatch.setattr(
        tokenizing, "hash_rows", lambda words: np.ones(len(words), np.uint64)
    )
    cached_encoder = encoder.for_job(spark)
    for text in ("one two", "two three one"):
        assert cached_encoder(pa.array([text]))[0].tolist() == library_ids(text)


def test_rejects_tokenizer_with_truncation_enabled(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    tokenizer.enable_truncation(77)
    tokenizer.save(str(tmp_path / "short.json"))
    with pytest.raises(ValueError, match="word by word"):
        load_encoder(str(tmp_path / "short.json"))
