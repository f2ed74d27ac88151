"""Score document quality with two heuristic rules and boosted trees trained on text statistics."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from offerlens.llm.arrays import from_lists, to_lists
from offerlens.llm.boosted_trees import BoostingParams, Forest, fit_forest
from offerlens.llm.frames import make_text_udf, with_struct_fields
from offerlens.llm.text_statistics import count_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_SCORE = 0.5
MAX_TRAINING_DOCS = 20_000

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

LOWERS, FREE, RAISES = -1, 0, 1
# Maps each ratio feature (numerator, denominator) to its monotonic constraint on the score.
FEATURES = {
    ("n_words", "n_lines"): FREE,
    ("word_chars", "n_words"): FREE,
    ("n_distinct_words", "n_words"): FREE,
    ("n_stop_words", "n_words"): RAISES,
    ("top_word_count", "n_words"): LOWERS,
    ("n_repeat_words", "n_words"): LOWERS,
    ("n_exclamations", "n_words"): LOWERS,
    ("n_symbols", "word_chars"): LOWERS,
    ("n_capitals", "word_chars"): LOWERS,
    ("n_digits", "word_chars"): LOWERS,
    ("n_dup_lines", "n_lines"): LOWERS,
}


def feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the ``FEATURES`` matrix from ``count_statistics`` output, with one row per text."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in FEATURES
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    params: BoostingParams = BoostingParams(),
) -> Forest | None:
    """Train boosted trees on ``quality`` labels (1 good, 0 bad), joined to ``docs`` on ``doc_id``.

    Samples at most ``max_docs`` labelled documents by a hash of their id. Labels with a null id or
    quality are dropped, and multiple labels for the same id are averaged. Returns None if the
    sample has fewer than two distinct label values.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = feature_matrix(count_statistics(texts))
        return to_lists(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    sampled_labels = (
        labels.select("doc_id", col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn(
            "features", make_text_udf(extract_features, "array<double>")("text")
        )
        .drop("text")
        .orderBy(xxhash64("doc_id", "features"))
        .limit(max_docs)
        .toArrow()
    )
    targets = sample["quality"].to_numpy()
    if len(np.unique(targets)) < 2:
        return None
    features = from_lists(sample["features"])[0].to_numpy().reshape(-1, len(FEATURES))
    return fit_forest(features, targets, np.array(list(FEATURES.values())), params)


def assess_quality(
    docs: DataFrame, model: Forest | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the following quality columns, computed from the full ``text``:

    - ``n_words`` and ``word_chars``: the number of words and their total character count;
    - ``n_symbols``: the number of characters from the set ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 8-grams that repeat within the text;
    - ``base_failed``: true if the text has fewer than 20 words or more than 30% repeated words;
    - ``quality_score``: the predicted probability that the text is good, or 1 without a model;
    - ``kept``: true if the base rules pass and the score is at least ``min_score``.

    Null or empty text has no words and fails the base rules. Rows are scored independently, so
    duplicate rows get the same result. No shuffle is required.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        counts = count_statistics(texts)
        score = (
            model.probability(feature_matrix(counts)) if model else np.ones(len(texts))
        )
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        flags = {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= min_score),
        }
        columns = (
            {name: counts[name] for name in REPORTED_STATISTICS}
            | flags
            | {"quality_score": score}
        )
        return pa.record_batch(columns).to_struct_array()

    count_fields = ", ".join(f"{name}: long" for name in REPORTED_STATISTICS)
    result_schema = f"struct<{count_fields}, base_failed: boolean, kept: boolean, quality_score: double>"
    return with_struct_fields(docs, make_text_udf(score_texts, result_schema)("text"))
