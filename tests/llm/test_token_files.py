from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerlens.llm import pfor, queries
from offerlens.llm.arrays import lengths_to_offsets
from offerlens.llm.token_files import TokenFile, read_corpus, write_corpus
from offerlens.llm.tokenizing import ID_TYPE
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, collect_records

UINT32_STRATEGY = st.integers(0, 3) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1)


@given(
    st.lists(UINT32_STRATEGY, min_size=1, max_size=400),
    st.sampled_from([1, 50, 95, 100]),
)
def test_blocks_round_trip(values, percentile):
    data, sizes = pfor.encode_blocks(np.array(values), percentile)
    assert (
        pfor.decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[[5, 77]] += 50_000
    data, _ = pfor.encode_blocks(values)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE)[0].tolist() == (
        1_000_000,
        3,
        2,
        2,
    )
    assert len(data) == 7 + 3 * 16 + 2 * 3


def test_block_index_supports_arbitrary_range_reads():
    ids = np.random.default_rng(0).zipf(1.3, 300_000).clip(0, 2**32 - 1).astype(ID_TYPE)
    token_file = TokenFile.parse(
        bytes(TokenFile.of(pa.array([1]), ids, np.array([0, len(ids)])))
    )
    for start, stop in [
        (0, 1),
        (127, 129),
        (256, 384),
        (131_000, 132_000),
        (299_999, 300_000),
    ]:
        assert np.array_equal(token_file.ids(start, stop), ids[start:stop])


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, encoder, library_ids, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n, generate_text(n, 30)) for n in range(60)] + EDGE_CASE_ROWS
    path = tmp_path / "a corpus"
    docs_df = corpora.add_conflicting_columns(documents(spark, rows))
    write_corpus(docs_df, str(path), encoder, 2, tokens_per_file=200)
    assert len(list(path.glob("files/*.pfor"))) > 15
    # Simulate a partial file left by a task whose executor was lost.
    (path / "files" / "0000000-000000-999999.pfor").write_bytes(b"TOKP")

    records = sorted(
        collect_records(read_corpus(spark, str(path))), key=lambda row: row["start"]
    )
    assert [row["start"] for row in records] == list(
        lengths_to_offsets([r["n_tokens"] for r in records])[:-1]
    )
    expected_order = sorted(
        (doc_id for doc_id, _ in rows), key=lambda x: (x is None, x)
    )
    assert [row["doc_id"] for row in records] == expected_order
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], ID_TYPE).tolist()) for row in records
    ]
    assert_same_rows(
        actual, [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    )
    with pytest.raises(FileExistsError):
        write_corpus(docs_df, str(path), encoder, 2)


def test_empty_corpus_round_trips(spark, tmp_path, encoder):
    write_corpus(documents(spark, []), str(tmp_path), encoder, 2)
    assert collect_records(read_corpus(spark, str(tmp_path))) == []


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, sample_dir, sample_sql, library_ids
):
    expected, start = [], 0
    for row in sample_sql("FROM documents ORDER BY doc_id").to_pylist():
        ids = np.array([*library_ids(row["text"]), 2], ID_TYPE)
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)
