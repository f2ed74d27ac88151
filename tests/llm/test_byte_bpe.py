from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given
from hypothesis import strategies as st

from offerlens.llm import byte_bpe, queries
from offerlens.llm.tokenizing import WordEncoder, tokenizer_file
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_records

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,!\0aeS1é́🙂日",
    "'s",
    "'ll",
    " the",
    "ing",
    "  ",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=8
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(tokenizer_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = Path(tokenizer_file(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def encode_to_lists(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@given(texts=TEXTS_STRATEGY)
@example(texts=["\n\n", "0", "\xa0 ", "a"])
def test_encoding_matches_reference_tokenizers(
    vocabulary, tiktoken_ids, encoder, library_ids, texts
):
    assert encode_to_lists(WordEncoder(vocabulary.encode), texts) == list(
        map(tiktoken_ids, texts)
    )
    assert encode_to_lists(encoder, texts) == list(map(library_ids, texts))


@pytest.mark.parametrize("length", [3, 16, 17, 512, 513, 20_000])
def test_long_pieces_and_tied_ranks_match_tiktoken(vocabulary, tiktoken_ids, length):
    texts = [
        "a" * length,
        "=" * length,
        "".join(random.Random(0).choices("aeht", k=length)),
    ]
    assert encode_to_lists(WordEncoder(vocabulary.encode), texts) == list(
        map(tiktoken_ids, texts)
    )


def test_edge_case_rows_round_trip(spark, vocabulary, tiktoken_ids):
    docs = corpora.add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    records = collect_records(
        byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    )
    assert len(records) == len(EDGE_CASE_ROWS)
    corpora.assert_other_columns_preserved(records, "ids")
    for row in records:
        assert row["ids"] == tiktoken_ids(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[1, 60_000]]))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_records(byte_bpe.round_trip(documents(spark, []), vocabulary)) == []


def test_query_matches_tiktoken_on_sample(spark, sample_dir, sample_sql, tiktoken_ids):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(row["text"]))
        for row in sample_sql("FROM documents").to_pylist()
        for ids in [tiktoken_ids(row["text"])]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
