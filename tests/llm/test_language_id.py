from __future__ import annotations

import zlib

import numpy as np
import pytest

from offerlens.llm import queries
from offerlens.llm.byte_cnn import MAX_FILTER_WIDTH, WINDOW, ByteCnn
from offerlens.llm.language_id import identify_language, train_language_model
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, collect_records

# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "soft": "la le li ma me mi".split(),
    "hard": "krz tsk prk grt".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["hard"] * 3 + ["soft"] * 200
    rows = [
        (n, generate_text(n, 80, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(1, None, "unseen"), (2, "123", "unseen"), (3, "words", None)]
    return train_language_model(documents(spark, rows, "lang"), max_docs=20)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(weight.astype(float) for weight in ByteCnn.random(3, rng).weights())
    )
    windows = rng.integers(0, 257, (6, WINDOW + MAX_FILTER_WIDTH - 1))
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(network.weights(), network.gradients(windows, labels)):
        loss_before = compute_loss()
        step = 1e-7 * np.sign(gradient)
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_small_training_sample_includes_rare_language(model):
    assert model.languages == ["hard", "soft"]


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    mostly_hard = f"{generate_text(1, 2000, SYLLABLES_BY_LANGUAGE['soft'])} {generate_text(2, 6000, SYLLABLES_BY_LANGUAGE['hard'])}"
    docs = corpora.add_conflicting_columns(
        documents(spark, [(1, mostly_hard), *EDGE_CASE_ROWS])
    )
    records = collect_records(identify_language(docs, model))
    corpora.assert_other_columns_preserved(records, "score")
    assert len(records) == 1 + len(EDGE_CASE_ROWS)
    for row in records:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["lang_pred"] in SYLLABLES_BY_LANGUAGE and 0.5 <= row["score"] <= 1
            )
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        if row["doc_id"] == 1:
            assert row["lang_pred"] == "hard" and row["score"] < 0.9


def test_language_is_undetermined_without_training_data(spark, model):
    empty_docs = documents(spark, [], "lang")
    records = collect_records(
        identify_language(
            documents(spark, [(1, "la")]), train_language_model(empty_docs)
        )
    )
    assert records == [{"doc_id": 1, "text": "la", "lang_pred": "und", "score": 0}]
    assert collect_records(identify_language(empty_docs, model)) == []


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_sql):
    labels = dict(
        zip(*sample_sql("SELECT doc_id, lang FROM documents").to_pydict().values())
    )
    records = collect_records(queries.predicted_languages(spark, sample_dir))
    held_out = {row["doc_id"]: row["lang_pred"] for row in records if row["held_out"]}
    assert held_out.keys() == {
        n for n in labels if zlib.crc32(str(n).encode()) % 5 == 0
    }
    assert len(records) == len(labels)
    assert np.mean([labels[n] == lang for n, lang in held_out.items()]) > 0.97
