from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
)

FOOTER = "Follow the example gazette on the usual networks."
PASSAGE = generate_text(500, 55)


def add_symbol_noise(text: str) -> str:
    return text.replace(" ", "### ")


ROWS = [
    *[(n, generate_text(n, 60 + 5 * n)) for n in range(40)],
    *[(n, add_symbol_noise(generate_text(n, 5 * n - 140))) for n in range(40, 80)],
    (101, add_symbol_noise(generate_text(101, 100))),
    (102, f"{generate_text(102, 100)}\n{FOOTER}"),
    (103, f"{generate_text(103, 100)}\n{FOOTER}"),
    (104, generate_text(20, 160)),
    (
        105,
        replace_random_words(generate_text(21, 165), 1, 0).replace(
            " the ", " the\n", 3
        ),
    ),
    (106, f"{generate_text(106, 150)} ({PASSAGE})"),
    (107, f"[{PASSAGE}] {generate_text(107, 150)}"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = spark.range(80).selectExpr("id AS doc_id", "int(id < 40) AS quality")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    documents(spark, [], "source").write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path, library_ids):
    docs = documents(spark, ROWS, "lang", "source").withColumn(
        "n_chars", length("text")
    )
    docs = corpora.add_conflicting_columns(docs)
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = collect_records(docs)

    def get_texts(stage: str, doc_id: int) -> list[str]:
        return [row["text"] for row in stage_outputs[stage] if row["doc_id"] == doc_id]

    assert not any(get_texts("quality_rules", n) for n in (101, 900, 901, 902))
    assert get_texts("line_dedup", 102) == [f"{generate_text(102, 100)}\n{FOOTER}"]
    assert get_texts("line_dedup", 103) == [generate_text(103, 100)]
    assert get_texts("quality_rules", 104) and not get_texts("line_dedup", 104)
    assert get_texts("line_dedup", 105) and not get_texts("near_duplicates", 105)
    assert sorted(get_texts("suffix_array_dedup", 908)) == sorted(
        [generate_text(908, 90), generate_text(909, 90)]
    )
    assert get_texts("suffix_array_dedup", 106) == [f"{generate_text(106, 150)} ()"]
    assert all(get_texts("suffix_array_dedup", n) == [text] for n, text in ROWS[:40])

    deduped_rows = stage_outputs["suffix_array_dedup"]
    corpora.assert_other_columns_preserved(deduped_rows)
    assert all(row["n_chars"] == len(row["text"]) for row in deduped_rows)
    n_tokens = sum(len(library_ids(row["text"])) + 1 for row in deduped_rows)
    assert sum(piece["length"] for piece in stage_outputs["packing"]) == n_tokens


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert "sequence_id" in result.columns and collect_records(result) == []
