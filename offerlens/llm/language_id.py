"""Identify the language of documents with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    greatest,
    lit,
    octet_length,
    substring,
)

from offerlens.llm.arrays import unpack_binary
from offerlens.llm.byte_cnn import WINDOW, ByteCnn, split_into_windows
from offerlens.llm.frames import make_text_udf, with_struct_fields

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

MAX_TRAINING_DOCS = 8000
MAX_LANGUAGES = 1000
TRAINING_WINDOWS_PER_DOC = 8
WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Both are absent if there was no training data."""

    languages: list[str]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language from the byte-weighted mean of its window probabilities."""
        data, offsets = unpack_binary(texts)
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network and len(data):
            windows, text_idx, n_bytes = split_into_windows(data, offsets)
            batches = np.split(
                windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
            )
            probabilities = np.concatenate(
                [self.network.probabilities(b) for b in batches]
            )
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(
                False
            )
            weights = (
                n_bytes / np.diff(offsets)[text_idx] * np.asarray(has_letter)[text_idx]
            )
            for class_idx, class_probs in enumerate(probabilities.T, 1):
                scores[:, class_idx] = np.bincount(
                    text_idx, weights * class_probs, len(texts)
                )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        top_scores = pa.array(scores.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays(
            [predictions, top_scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The network is fitted on an excerpt of up to eight windows from each of at most ``max_docs``
    rows. Rows are sampled by text hash and roughly balanced across languages, so the model does
    not depend on row order or partitioning.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    ).selectExpr(
        "string(lang) AS lang", "text", "shiftrightunsigned(xxhash64(text), 1) AS draw"
    )
    lang_stats = (
        valid_docs.groupBy("lang")
        .agg(count("*"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    if not lang_stats:
        return LanguageModel([], None)

    def lookup_lang_stat(field_idx: int) -> Column:
        entries = (
            lit(value) for row in lang_stats for value in (row[0], row[field_idx])
        )
        return create_map(*entries)[col("lang")]

    # Approximate each row's rank within its language; the lowest hash always ranks exactly zero.
    rank = (col("draw") - lookup_lang_stat(2)) / 2.0**63 * lookup_lang_stat(1)
    excerpt_bytes = TRAINING_WINDOWS_PER_DOC * WINDOW
    start = 1 + col("draw") % greatest(octet_length("text") - excerpt_bytes + 1, lit(1))
    excerpt = substring(col("text").cast("binary"), start.cast("int"), excerpt_bytes)
    sample = (
        valid_docs.select(rank.alias("rank"), "lang", excerpt.alias("stretch"))
        .filter(col("rank") < max_docs)
        .distinct()
        .orderBy("rank", "lang", "stretch")
        .limit(max_docs)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, row_idx, _ = split_into_windows(*unpack_binary(sample["stretch"]))
    return LanguageModel(list(languages), ByteCnn.fit(windows, labels[row_idx]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    had no training data. Ties go to the language that sorts first. Rows are scored independently,
    so duplicate rows get the same result. No shuffle is required.
    """
    predict_udf = make_text_udf(
        model.predict, "struct<lang_pred: string, score: double>"
    )
    return with_struct_fields(docs, predict_udf("text"))
