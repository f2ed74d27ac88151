from __future__ import annotations

import pytest
import regex

from offerlens.llm.spot_signatures import (
    fingerprint,
    jaccard_similarity,
    group_matching_documents,
    spot_signatures,
)
from offerlens.llm.stop_words import STOP_WORDS
from tests.compare import get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
)


def get_spot_signatures(
    text: str | None, chain_length: int = 3, distance: int = 1
) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(STOP_WORDS) & set(words)
    signatures = set()
    for i, word in enumerate(words):
        if word in anchors or not anchors:
            content_words = [
                token for token in words[i + 1 : i + 60] if token not in anchors
            ]
            signatures.add(
                (word, *content_words[distance - 1 :: distance][:chain_length])
            )
    return signatures or ({text} if text else set())


@pytest.mark.parametrize(("chain", "distance"), [(3, 1), (2, 2)])
def test_similarity_matches_jaccard_of_reference_signatures(spark, chain, distance):
    rows = [
        (n, text, text and replace_random_words(text, text.count(" ") // 20, 0))
        for n, text in EDGE_CASE_ROWS
    ]
    rows += [
        (1, generate_text(1, 50), generate_text(2, 50)),
        (2, None, "x"),
        (3, "!!", "??"),
        (4, "of the", "of"),
    ]
    left, right = (
        spot_signatures(name, STOP_WORDS, chain, distance) for name in ("text", "other")
    )
    result = documents(spark, rows, "other").withColumn(
        "likeness", jaccard_similarity(left, right)
    )
    for row in collect_records(result):
        a, b = (
            get_spot_signatures(row[name], chain, distance)
            for name in ("text", "other")
        )
        assert row["likeness"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert "Python" not in get_physical_plan(result)


def test_fingerprint_ignores_case_punctuation_and_navigation_boilerplate(spark):
    article = "The old mill is grinding coarse barley flour"
    with_boilerplate = f"Home | News | Login\n{article.upper()}!\nContact"
    rows = [(1, article), (2, with_boilerplate), (3, "A mill"), (4, None)]
    result = documents(spark, rows).select(
        "doc_id", fingerprint(spot_signatures("text"))
    )
    fingerprints = dict(result.collect())
    assert (
        fingerprints[1] == fingerprints[2] != fingerprints[3]
        and len(fingerprints[1].split()) == 2
        and fingerprints[4] == ""
    )


def test_groups_match_brute_force_across_length_partitions(spark):
    words = generate_text(1, 400).split()
    rows = [
        (n, " ".join(words[:n])) for n in (30, 36, 60, 100, 125, 150, 185, 300, 400)
    ]
    rows += [
        (500 + n, replace_random_words(generate_text(2 + n % 2, 120), n % 12, n))
        for n in range(100)
    ] + EDGE_CASE_ROWS
    records = collect_records(
        group_matching_documents(
            corpora.add_conflicting_columns(documents(spark, rows))
        )
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    signature_sets = [get_spot_signatures(text) for _, text in rows]
    labels = corpora.brute_force_components(signature_sets, 75)
    expected = [
        (row[0], len(signatures), rows[label][0], labels.count(label))
        for row, signatures, label in zip(rows, signature_sets, labels)
    ]
    assert sorted((tuple(row.values()) for row in records), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_records(group_matching_documents(documents(spark, []))) == []
