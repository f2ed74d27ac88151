"""Corpus preprocessing pipeline: quality filtering, three deduplication passes, sequence packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns and update ``n_chars``, if present, to match the new text.

The first stage rejects null and empty texts, and later stages drop documents they leave blank.
Nulls in other columns pass through, extra columns may have any name, and empty input gives empty
output. Deduplication keeps the lowest ``doc_id`` and a single copy of identical rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, struct

from offerlens.llm.frames import materialize
from offerlens.llm.jaccard_join import near_duplicate_groups
from offerlens.llm.line_dedup import NOT_BLANK, dedupe_lines
from offerlens.llm.packing import pack_mixture
from offerlens.llm.quality import assess_quality, train_quality_model
from offerlens.llm.queries import PACKING_END_ID, WORD_TOKENIZER, read_labels
from offerlens.llm.substring_dedup import remove_repeats
from offerlens.llm.tokenizing import load_encoder, tokenizer_file

# Low enough to match a 50-word passage, even if the words are short.
MIN_REPEAT_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and a tree model trained on ``sf_dir``'s labels."""
    model = train_quality_model(docs, read_labels(spark, sf_dir))
    return _apply_text_transform(
        docs, lambda df: assess_quality(df, model).filter("kept")
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence."""
    return _drop_blank_documents(_apply_text_transform(docs, dedupe_lines))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group."""
    return _apply_text_transform(
        docs, lambda df: near_duplicate_groups(df).filter("is_first")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long repeated substrings, including the first."""

    def remove_passages(df: DataFrame) -> DataFrame:
        df = remove_repeats(df, MIN_REPEAT_BYTES, whole_characters=True)
        return df.withColumn("text", col("kept_bytes").cast("string"))

    return _drop_blank_documents(_apply_text_transform(docs, remove_passages))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each match the source mixture; return their segments with token IDs."""
    return pack_mixture(
        docs, load_encoder(tokenizer_file(WORD_TOKENIZER)), PACKING_END_ID
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_duplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_transform(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func``, which may filter rows and modify ``text``, preserving all other columns."""

    def quoted_col(name: str) -> Column:
        return col("`" + name.replace("`", "``") + "`")

    other_cols = struct(*[quoted_col(name) for name in docs.columns if name != "text"])
    result = func(docs.select("doc_id", "text", other_cols.alias("others")))
    return result.select(
        *[
            "text" if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def _drop_blank_documents(docs: DataFrame) -> DataFrame:
    # Use explode because a row filter would make Spark evaluate the text expression twice.
    non_blank_texts = F.filter(array("text"), lambda text: text.rlike(NOT_BLANK))
    docs = docs.withColumn("text", explode(non_blank_texts))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
