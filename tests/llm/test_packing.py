from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerlens.llm import queries
from offerlens.llm.arrays import lengths_to_offsets, concat_ranges
from offerlens.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobinSchedule,
    assemble_sequences,
    pack_mixture,
)
from offerlens.llm.tokenizing import ID_TYPE
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, collect_records

QUEUE_STRATEGY = st.tuples(st.integers(1, 200), st.sampled_from([0, 0.01, 0.3, 1, 7]))


def deficit_round_robin(
    sizes: np.ndarray, weights: np.ndarray, cycle_tokens: int
) -> list[int]:
    """Simulate deficit round robin turn by turn and return each emitted token's queue index."""
    remaining = sizes.copy()
    deficit = np.zeros_like(sizes)
    emitted = []
    while remaining.any():
        shares = (remaining > 0) * (weights if weights[remaining > 0].any() else sizes)
        for queue, share in enumerate(shares / shares.sum()):
            deficit[queue] += round(share * cycle_tokens * CREDIT_PER_TOKEN)
            while remaining[queue] and deficit[queue] >= CREDIT_PER_TOKEN:
                emitted.append(queue)
                remaining[queue] -= 1
                deficit[queue] -= CREDIT_PER_TOKEN
    return emitted


def assert_contiguous(pieces: list[dict], sequence_length: int) -> None:
    pieces.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))
    global_offsets = [
        piece["sequence_id"] * sequence_length + piece["offset"] for piece in pieces
    ]
    assert (
        global_offsets
        == lengths_to_offsets([piece["length"] for piece in pieces])[:-1].tolist()
    )
    assert all(0 < p["length"] <= sequence_length - p["offset"] for p in pieces)


@given(st.lists(QUEUE_STRATEGY, min_size=1, max_size=6))
def test_schedule_matches_reference_deficit_round_robin(queues):
    sizes, weights = map(np.array, zip(*queues))
    schedule = DeficitRoundRobinSchedule.of(sizes, weights, 16)
    actual = np.full(sizes.sum(), -1)
    queue_ids, offsets, lengths = schedule.turns(
        np.arange(len(sizes)), np.zeros_like(sizes), sizes
    )
    actual[concat_ranges(offsets, lengths)] = np.repeat(queue_ids, lengths)
    assert lengths.sum() == len(actual) and actual.tolist() == deficit_round_robin(
        sizes, weights, 16
    )


def test_sequences_match_mixture_weights_regardless_of_partitioning(
    spark, encoder, configure
):
    weights = {"web": 0.61, "books": 0.38, "rare": 0.01}
    sources = [*weights, "unlisted"]
    docs = documents(
        spark, [(n, generate_text(n, 60), sources[n % 4]) for n in range(200)], "source"
    )
    pieces = collect_records(pack_mixture(docs, encoder, 1, weights, 64))
    assert_contiguous(pieces, 64)
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    for source in sources:
        counts = np.array([token_counts[n][source] for n in range(120)])
        share = weights.get(source, 0)
        assert abs(counts - 64 * share).max() < 3
        assert abs(counts.cumsum() - 64 * share * np.arange(1, 121)).max() < 3

    configure("spark.sql.shuffle.partitions", 3)
    coalesced_result = pack_mixture(docs.coalesce(1), encoder, 1, weights, 64)
    assert_same_rows(coalesced_result, [tuple(piece.values()) for piece in pieces])


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, encoder, library_ids):
    rows = [(*row, [None, "", "a", "b"][n % 4]) for n, row in enumerate(EDGE_CASE_ROWS)]
    rows += [rows[8]]
    docs = corpora.add_conflicting_columns(documents(spark, rows, "source"))
    result = pack_mixture(docs, encoder, 1, max_queues=2)
    pieces = collect_records(result)
    assert_contiguous(pieces, 2048)
    packed_tokens = Counter(
        (piece["doc_id"], piece["source"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], ID_TYPE).tolist(), piece["start"]
        )
    )
    assert packed_tokens == Counter(
        (doc_id, source, len(ids), position, token)
        for doc_id, text, source in rows
        for ids in [[*library_ids(text), 1]]
        for position, token in enumerate(ids)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    pieces = spark.createDataFrame(
        [
            (n, offset, len(ids), np.array(ids, ID_TYPE).tobytes())
            for n, offset, ids in rows
        ],
        "sequence_id long, offset long, length long, ids binary",
    )
    sequences = collect_records(assemble_sequences(pieces, 9, 8).orderBy("sequence_id"))
    actual = [
        (s["offsets"], np.frombuffer(s["ids"], ID_TYPE).tolist()) for s in sequences
    ]
    assert actual == [([0, 2], [5, 6, 7, 9, 9, 9, 9, 9]), ([0], [1, 2, 3, 4])]


def test_handles_empty_input_and_rejects_negative_weights(spark, encoder):
    docs = documents(spark, [], "source")
    assert collect_records(pack_mixture(docs, encoder, 1)) == []
    with pytest.raises(ValueError, match="Weights"):
        pack_mixture(docs, encoder, 1, {"web": -1})


def test_query_preserves_token_counts_on_sample(
    spark, sample_dir, sample_sql, library_ids
):
    pieces = collect_records(queries.packed_pieces(spark, sample_dir))
    token_counts = Counter()
    assert_contiguous(pieces, 2048)
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["length"]
    docs = sample_sql("FROM documents").to_pylist()
    assert token_counts == {
        doc["doc_id"]: len(library_ids(doc["text"])) + 1 for doc in docs
    }
