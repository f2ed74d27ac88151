from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import line_dedup, minhash
from offerlens.llm.line_dedup import dedupe_lines
from offerlens.llm.union_find import unite
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


@pytest.mark.parametrize("n_shingles", [9, 45, 450])
def test_lsh_banding_has_high_recall_at_threshold_and_few_false_positives(n_shingles):
    rng = random.Random(0)
    banding = minhash.Banding.for_recall(0.8, line_dedup.RECALL)
    texts = [
        "".join(rng.choices(string.ascii_letters, k=2 * n_shingles + 4))
        for _ in range(3000)
    ]

    def compute_collision_rate(shift: int) -> float:
        left, right = (
            pa.array([t[start:][: n_shingles + 4] for t in texts])
            for start in (0, shift)
        )
        return (banding.keys(left) == banding.keys(right)).any(axis=1).mean()

    assert compute_collision_rate(n_shingles // 9) > 0.98
    assert compute_collision_rate(2 * n_shingles // 3) < 0.01


def test_pair_verification_matches_exact_jaccard():
    rng = random.Random(0)
    left, right = (
        ["".join(rng.choices("é🙂", k=70)) for _ in range(500)] for _ in range(2)
    )
    expected = [
        5 * len(a & b) >= 4 * len(a | b)
        for a, b in zip(map(shingles, left), map(shingles, right))
    ]
    assert 50 < sum(expected) < 450
    assert (
        minhash.similar_pairs(pa.array(left), pa.array(right), 80).tolist() == expected
    )


def test_union_find_merges_forests_across_tasks(spark):
    nodes = np.random.default_rng(0).permutation(60).tolist()
    chains = [nodes[:40], nodes[40:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    labels = unite(
        spark.createDataFrame(edges, "node long, other long"), links_per_forest=25
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert dict(labels.collect()) == expected


def test_near_duplicate_line_removal_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BYTES_PER_TILE", 1500)
    lines = [
        replace_random_words(generate_text(n % 5 % 3, 30), n % 6, n) for n in range(360)
    ]
    lines += [generate_text(n, 20) for n in range(100, 340)]
    random.Random(0).shuffle(lines)
    labels = corpora.brute_force_components([shingles(line) for line in lines], 80)
    assert 260 < len(set(labels)) < 500
    starts = range(0, len(lines), 4)
    docs = documents(
        spark, [(start, "\n".join(lines[start : start + 4])) for start in starts]
    )
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_records(dedupe_lines(docs, recall=0.99999))
    }
    for start in starts:
        assert actual[start] == "\n".join(
            lines[n] for n in range(start, start + 4) if labels[n] == n
        )


def test_keeps_first_occurrence_and_blank_lines_and_handles_edge_cases(spark):
    line = generate_text(1, 40)
    rows = [
        (2, f"{line}\nown line\n\n \nab\nown line\n"),
        (1, f"ab\n{line}!\n\nabc"),
        (None, f"{line}\nlast"),
        (950, generate_text(906, 25_000) + " and one more"),
        *EDGE_CASE_ROWS,
    ]
    records = collect_records(
        dedupe_lines(corpora.add_conflicting_columns(documents(spark, rows)))
    )
    corpora.assert_other_columns_preserved(records, "n_lines")
    expected = [
        (2, "own line\n\n \n", 4, 3),
        (1, f"ab\n{line}!\n\nabc", 3, 0),
        (None, "last", 2, 1),
        (950, "", 1, 1),
        *[(n, text, int(bool((text or "").strip())), 0) for n, text in EDGE_CASE_ROWS],
    ]
    actual = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_lines_removed"])
        for row in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert collect_records(dedupe_lines(documents(spark, []))) == []
