from __future__ import annotations

import random

import numpy as np
import pytest

from offerlens.llm import jaccard_join, queries, set_similarity
from offerlens.llm.jaccard_join import choose_min_prefix_matches, near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def assert_matches_brute_force(
    rows: list[dict], shingle_size: int = 5, threshold_percent: int = 75
) -> None:
    rows.sort(
        key=lambda row: (row["doc_id"] is None, row["doc_id"], not row["is_first"])
    )
    shingle_sets = [get_shingles(row["text"], shingle_size) for row in rows]
    labels = corpora.brute_force_components(shingle_sets, threshold_percent)
    for index, (row, label) in enumerate(zip(rows, labels)):
        assert row["n_shingles"] == len(shingle_sets[index])
        assert row["component_id"] == rows[label]["doc_id"]
        assert row["component_size"] == labels.count(label)
        assert row["is_first"] == (index == label)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    def make_words(start: int, stop: int, prefix: str) -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, stop))

    rows = [
        (1, make_words(0, 104, "a")),
        (2, make_words(0, 79, "A")),
        (3, make_words(0, 104, "b")),
        (4, make_words(0, 78, "b")),
        (5, "Two  WORDS"),
        (6, "two\nwords"),
        (7, "É"),
        (8, "é"),
        *[(20 + n, make_words(10 * n, 10 * n + 100, "c")) for n in range(12)],
        *[
            (100 + n, replace_random_words(generate_text(1, 150), n % 7, n))
            for n in range(150)
        ],
        (800, replace_random_words(generate_text(906, 25_000), 300, 1)),
        *EDGE_CASE_ROWS,
    ]
    records = collect_records(
        near_duplicate_groups(corpora.add_conflicting_columns(documents(spark, rows)))
    )
    assert len(records) == len(rows)
    assert_matches_brute_force(records)
    corpora.assert_other_columns_preserved(records, "is_first")
    component_ids = {row["doc_id"]: row["component_id"] for row in records}
    assert [component_ids[n] for n in (2, 4, 6, 8, 31, 901, 906)] == [
        1,
        4,
        5,
        8,
        20,
        901,
        800,
    ]


@pytest.mark.parametrize("percent", [60, 75])
def test_finds_pairs_missed_by_leader_comparison(spark, monkeypatch, percent):
    monkeypatch.setattr(set_similarity, "POSTINGS_PER_TILE", 16)
    monkeypatch.setattr(jaccard_join, "CHUNK_BYTES", 4000)
    rng = random.Random(percent)
    words = [f"w{n}" for n in range(85 - percent + 8)]
    rows = [(n, " ".join(rng.sample(words, rng.randint(1, 11)))) for n in range(400)]
    records = collect_records(near_duplicate_groups(documents(spark, rows), 1, percent))
    assert_matches_brute_force(records, 1, percent)
    assert 50 < sum(row["is_first"] for row in records) < 380


def test_prefix_extends_only_over_rare_tokens():
    rare = np.full(100, 2.0)
    partly_common = np.where(np.arange(100) < 28, 2.0, 1e6)
    sizes = np.array([100, 100])
    assert choose_min_prefix_matches(
        np.append(rare, partly_common), sizes, sizes, 75
    ).tolist() == [8, 3]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir, sample_sql):
    expected = sample_sql(queries.SHINGLE_COMPONENTS_SQL)
    assert_same_rows(queries.shingle_components(spark, sample_dir), expected)
