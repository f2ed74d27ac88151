from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from offerlens.llm import queries
from offerlens.llm.boosted_trees import fit_forest
from offerlens.llm.quality import (
    REPORTED_STATISTICS,
    assess_quality,
    train_quality_model,
)
from offerlens.llm.text_statistics import count_statistics
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_records

TEXT_FRAGMENTS = [*"ab é#\n\r\xa0", "a a a a ", "a b a b a b\n"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


def brute_force(text: str | None) -> list[int]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in data
    )
    return [
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@given(TEXTS_STRATEGY)
def test_statistics_match_brute_force(texts):
    counts = count_statistics(pa.array(texts, pa.string()))
    actual = np.column_stack([counts[name] for name in REPORTED_STATISTICS])
    assert actual.tolist() == list(map(brute_force, texts))


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (abs(features[:, 0] - 0.6) < 0.25) & (abs(features[:, 1] - 0.4) < 0.3)
    unconstrained = fit_forest(features[:2000], labels[:2000], np.zeros(3))
    assert (
        (unconstrained.probability(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95

    constrained = fit_forest(features, labels, np.array([1, -1, 0]))
    for shift in ([0.07, 0, 0], [0, -0.07, 0]):
        assert (
            unconstrained.log_odds(features + shift) < unconstrained.log_odds(features)
        ).any()
        delta = constrained.log_odds(features + shift) - constrained.log_odds(features)
        assert delta.min() > -1e-9 and delta.max() > 1


def test_base_rules_handle_threshold_boundaries_and_edge_cases(spark):
    def make_words(count: int, prefix: str) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    rows = [(n, make_words(n, "a")) for n in (19, 20)] + EDGE_CASE_ROWS
    rows += [
        (n, f"{make_words(15, 'r')} {make_words(n, 'a')} {make_words(15, 'r')}")
        for n in (69, 70)
    ]
    records = collect_records(
        assess_quality(corpora.add_conflicting_columns(documents(spark, rows)), None)
    )
    corpora.assert_other_columns_preserved(records, "kept")
    assert len(records) == len(rows)
    for row in records:
        assert [row[name] for name in REPORTED_STATISTICS] == brute_force(row["text"])
        assert row["kept"] != row["base_failed"]
    kept_by_id = {row["doc_id"]: row["kept"] for row in records}
    assert [kept_by_id[n] for n in (19, 20, 69, 70, 900, 906)] == [
        False,
        True,
        False,
        True,
        False,
        True,
    ]


def test_training_returns_none_without_both_classes(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_docs = documents(spark, [])
    labels = spark.createDataFrame(
        [(908, 1), (None, 0), (903, None)], "doc_id long, quality int"
    )
    assert train_quality_model(docs, labels) is None
    assert train_quality_model(empty_docs, labels) is None
    assert collect_records(assess_quality(empty_docs, None)) == []


def test_held_out_accuracy_on_sample(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    labels = queries.read_labels(spark, sample_dir)
    model = train_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    records = collect_records(
        assess_quality(docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model)
    )
    classified_rows = [row for row in records if not row["base_failed"]]
    assert sum(not row["kept"] for row in classified_rows) >= 3
    assert np.mean([row["kept"] == row["quality"] for row in classified_rows]) > 0.95


def test_query_matches_reference_sql(spark, sample_dir, sample_sql):
    expected = sample_sql(queries.BASE_QUALITY_RULES_SQL)
    result = queries.quality_verdicts(spark, sample_dir)
    assert result.columns[:8] == [*expected.column_names, "kept"]
    assert_same_rows(result.select(expected.column_names), expected)
