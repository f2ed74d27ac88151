from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerlens.llm import queries
from offerlens.llm.arrays import lengths_to_offsets
from offerlens.llm.substring_dedup import remove_repeats
from offerlens.llm.suffix_array import lcp_array, merge_sorted_runs, suffix_array
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
)

BYTE_FRAGMENTS = [b"\0", b"a", b"\xff", b"abababab"]
REPETITIVE_BYTES_STRATEGY = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=80).map(
    b"".join
)


def brute_force_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""

    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[pos : pos + window_size])
            for pos in range(len(data) - window_size + 1)
        ]

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(key for data in encoded for key in hash_windows(data))
    results = []
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for pos, key in enumerate(hash_windows(data)):
            if counts[key] > 1:
                removed[pos : pos + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), kept_bytes))
    return results


def brute_force_passages(
    texts: list[str | None], window_size: int, n_words: int
) -> list[tuple]:
    """Return each document's duplicate-passage byte count and fully deduplicated text."""

    def extract_ngrams(data: bytes) -> list[tuple[bytes, int, int]]:
        words = list(re.finditer(rb"\S+", data))
        bounds = [
            (first.start(), last.end())
            for first, last in zip(words, words[n_words - 1 :])
        ]
        return [
            (b" ".join(data[start:stop].split()), start, stop) for start, stop in bounds
        ]

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(key for data in encoded for key, _, _ in extract_ngrams(data))
    results = []
    for data, (spans, _) in zip(encoded, brute_force_dedup(texts, window_size)):
        removed = np.zeros(len(data), bool)
        for key, start, stop in extract_ngrams(data):
            if counts[key] > 1:
                removed[start:stop] = True
        n_passage_bytes = int(removed.sum())
        for start, stop in spans:
            removed[start:stop] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append((n_passage_bytes, kept_bytes.decode(errors="ignore")))
    return results


def assert_passages_match_brute_force(
    rows: list[dict], window_size: int, n_words: int
) -> None:
    assert_matches_brute_force(rows, window_size)
    expected = brute_force_passages([row["text"] for row in rows], window_size, n_words)
    assert [(row["n_passage_bytes"], row["clean_text"]) for row in rows] == expected


def assert_matches_brute_force(rows: list[dict], window_size: int) -> None:
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_dedup([row["text"] for row in rows], window_size)
    ):
        assert [(span["start"], span["stop"]) for span in row["removed"]] == spans
        assert row["kept_bytes"] == kept_bytes
        assert row["n_removed"] == sum(stop - start for start, stop in spans)


@given(REPETITIVE_BYTES_STRATEGY, st.sampled_from([1, 7, 8, 20, 1000]))
def test_suffix_and_lcp_arrays_match_reference_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[pos : pos + depth] for pos in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert lcp_array(data, order, depth).tolist() == expected_lcp


@given(
    st.lists(st.sampled_from([0, 1, 256, 2**64 - 1]), max_size=200),
    st.sampled_from([1, 3, 51]),
)
def test_suffix_array_sorts_uint64_symbols_bytewise(symbols, depth):
    data = np.array(symbols * 2, np.uint64)
    order = suffix_array(data, depth)
    prefixes = [
        [symbol.tobytes() for symbol in data[pos : pos + depth]] for pos in order
    ]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *prefixes], prefixes)]
    assert lcp_array(data, order, depth).tolist() == expected_lcp


@given(
    st.lists(
        st.sets(st.binary(min_size=2, max_size=2), min_size=1), min_size=1, max_size=6
    )
)
def test_merge_flags_duplicate_keys_across_runs(runs):
    keys = [key for run in runs for key in sorted(run)]
    offsets = lengths_to_offsets([len(run) for run in runs])
    is_duplicate = merge_sorted_runs(
        np.array(keys, "S2"), np.arange(len(keys)), offsets
    )
    assert is_duplicate.tolist() == [keys.count(key) > 1 for key in keys]


@pytest.mark.parametrize("max_anchor_total", [3, 1000], ids=["digests", "suffixes"])
def test_removes_duplicate_substrings_across_small_shards(spark, max_anchor_total):
    rng = random.Random(1)
    blocks = ["".join(rng.choices("ab\0é", k=rng.randint(3, 40))) for _ in range(25)]
    rows = [(n, "".join(rng.choices(blocks, k=rng.randint(1, 9)))) for n in range(120)]
    result_df = remove_repeats(documents(spark, rows), 45, False, 300, max_anchor_total)
    records = collect_records(result_df)
    assert_matches_brute_force(records, 45)
    assert sum(bool(row["kept_bytes"] and row["removed"]) for row in records) > 30


def test_dedup_handles_boundaries_and_edge_case_rows(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    other_text = generate_text(2, 200)
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"({passage[:400]})"),
        (3, f"<{passage[400:799]}>"),
        (4, f"({passage[400:799]})"),
        (5, other_text[:500]),
        (6, other_text[:250]),
        (7, other_text[250:500]),
        (8, f"{generate_text(3, 80)}|{generate_text(3, 80)}"),
        (9, "ab" * 100_000),
        (10, replace_random_words(generate_text(906, 25_000), 150, 1)),
        *EDGE_CASE_ROWS,
    ]
    records = collect_records(
        remove_repeats(corpora.add_conflicting_columns(documents(spark, rows)))
    )
    assert len(records) == len(rows)
    assert_matches_brute_force(records, 400)
    corpora.assert_other_columns_preserved(records, "n_removed")
    removed_counts = {row["doc_id"]: row["n_removed"] for row in records}
    assert [removed_counts[n] for n in (1, 2, 3, 4, 5, 9, 900)] == [
        400,
        400,
        0,
        0,
        0,
        200_000,
        0,
    ]


def test_whole_characters_option_preserves_valid_utf8(spark):
    # Each pair of accented letters shares a byte, so the duplicate starts and ends mid-character.
    rows = [(1, "1é0123456789ä1"), (2, "2ĩ0123456789ö2")]
    records = collect_records(
        remove_repeats(documents(spark, rows), 10, whole_characters=True)
    )
    assert sorted(row["kept_bytes"] for row in records) == [b"11", b"22"]


def test_dedup_handles_empty_input(spark):
    assert collect_records(remove_repeats(documents(spark, []))) == []


@pytest.mark.parametrize("max_anchor_total", [3, 1000], ids=["digests", "suffixes"])
def test_removes_duplicate_passages_across_small_shards(spark, max_anchor_total):
    rng = random.Random(2)
    blocks = [
        rng.choices(["a", "b", "é", "\0c"], k=rng.randint(1, 11)) for _ in range(25)
    ]
    texts = [sum(rng.choices(blocks, k=rng.randint(1, 9)), []) for _ in range(120)]
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in texts
    ]
    docs_df = documents(spark, enumerate(texts))
    records = collect_records(
        remove_repeats(docs_df, 20, False, 600, max_anchor_total, min_words=12)
    )
    assert_passages_match_brute_force(records, 20, 12)
    assert (
        sum(
            bool(row["clean_text"].strip() and row["n_passage_bytes"])
            for row in records
        )
        > 30
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, "a b " * 40_000),
            (2, replace_random_words(generate_text(906, 25_000), 400, 1)),
            *EDGE_CASE_ROWS,
        ],
    ],
    ids=["empty", "odd"],
)
def test_passage_dedup_handles_edge_cases(spark, rows):
    records = collect_records(remove_repeats(documents(spark, rows), min_words=51))
    assert len(records) == len(rows)
    assert_passages_match_brute_force(records, 400, 51)


def test_query_removes_duplicate_passages_over_fifty_short_words(spark, tmp_path):
    passage = " ".join(f"a{n}" for n in range(51))
    fifty_words = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"one {passage} two",
        f"three {passage} four",
        f"five {fifty_words}",
        f"six {fifty_words}",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.removed_repeats(spark, str(tmp_path))
    assert_same_rows(
        result_df.select(
            "doc_id", "n_removed", "kept_text", "n_passage_bytes", "clean_text"
        ),
        [
            (0, 0, texts[0], len(passage), "one  two"),
            (1, 0, texts[1], len(passage), "three  four"),
            (2, 0, texts[2], 0, texts[2]),
            (3, 0, texts[3], 0, texts[3]),
        ],
    )


def test_query_decodes_remaining_bytes_with_replacement_characters(spark, tmp_path):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()[:400]
    # The two accented letters share their first byte, so the duplicate ends mid-character.
    rows = [(1, f"<{passage}ä>"), (2, f"({passage}ö)"), (3, passage[:399]), (4, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.removed_repeats(spark, str(tmp_path)).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(
        result_df, [(1, "<\ufffd>"), (2, "(\ufffd)"), (3, passage[:399]), (4, "")]
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_sql):
    docs = sample_sql("SELECT doc_id, text FROM documents").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            kept_text,
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            *docs.values(), brute_force_dedup(docs["text"], 400)
        )
        for size, kept_text in [
            (len(text.encode()), kept_bytes.decode(errors="replace"))
        ]
    ]
    passage_results = brute_force_passages(docs["text"], 400, 51)
    expected = [
        row + passage_fields
        for row, passage_fields in zip(expected, passage_results, strict=True)
    ]
    assert_same_rows(queries.removed_repeats(spark, sample_dir), expected)
