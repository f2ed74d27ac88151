"""Queries that run the corpus operators on the ``documents`` table in a data directory.

Texts and token ids are reported as digests to keep results compact. Vocabularies are loaded from
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
)

from offerlens.llm import byte_bpe, token_files
from offerlens.llm.frames import text_or_empty
from offerlens.llm.jaccard_join import near_duplicate_groups
from offerlens.llm.language_id import identify_language, train_language_model
from offerlens.llm.licenses import scan_licenses
from offerlens.llm.line_dedup import dedupe_lines
from offerlens.llm.packing import pack_mixture
from offerlens.llm.quality import assess_quality, train_quality_model
from offerlens.llm.substring_dedup import MIN_PASSAGE_WORDS, remove_repeats
from offerlens.llm.tokenizing import load_encoder, tokenizer_file
from offerlens.session import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 1
N_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any extra columns from the documents table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *extra_cols
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once and report the remaining text.

    The digest covers the raw bytes. In ``kept_text``, partial UTF-8 characters become U+FFFD.

    Duplicate passages of over 50 words but under 400 bytes remain in both the digest and
    ``kept_text``. ``clean_text`` also drops all duplicate passages of over 50 words, and
    ``n_passage_bytes`` counts their bytes.
    """
    return remove_repeats(
        read_documents(spark, data_dir), min_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept_bytes").cast("string")).alias("kept_text"),
        "n_passage_bytes",
        "clean_text",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedupe_lines(read_documents(spark, data_dir))


SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), shingles AS (
    SELECT DISTINCT row, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered QUALIFY place = 1 OR place + 4 <= n
), sizes AS (
    SELECT row, count(*) AS n FROM shingles GROUP BY row
), common AS (
    SELECT a.row AS one, b.row AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.row = one JOIN sizes b ON b.row = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reachable(row, other) AS (
    SELECT row, row FROM texts
    UNION SELECT row, links.other FROM reachable JOIN links ON reachable.other = links.one
), lowest AS (
    SELECT reachable.row, min(doc_id) AS component_id
    FROM reachable JOIN texts ON texts.row = other GROUP BY ALL
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM texts JOIN lowest USING (row) LEFT JOIN sizes USING (row)
"""


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and report token counts and digests."""
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))
    encoded = byte_bpe.round_trip(read_documents(spark, data_dir), vocabulary)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and report each document's offset, length and checksum."""
    path = new_scratch_path(spark, "corpus")
    encoder = load_encoder(tokenizer_file(WORD_TOKENIZER))
    token_files.write_corpus(
        read_documents(spark, data_dir), path, encoder, FILE_END_ID
    )
    corpus = token_files.read_corpus(spark, path)
    return corpus.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences with the corpus source mixture and report piece positions."""
    encoder = load_encoder(tokenizer_file(WORD_TOKENIZER))
    pieces = pack_mixture(
        read_documents(spark, data_dir, "source"), encoder, PACKING_END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (20%) from training."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    docs = read_documents(spark, data_dir, "lang")
    model = train_language_model(docs.filter(fold != 0))
    held_out = fold.eqNullSafe(0).alias("held_out")
    return identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the sentences that matched."""
    return scan_licenses(read_documents(spark, data_dir)).drop("text")


BASE_QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), windows AS (
    SELECT row, place, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM numbered QUALIFY place + 7 <= n
), repeated AS (
    SELECT row, place FROM windows QUALIFY count(*) OVER (PARTITION BY row, words) > 1
), covered AS (
    SELECT row, count(DISTINCT word) AS n
    FROM (SELECT row, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY row
), lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS n
    FROM (SELECT row, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN lines USING (row) LEFT JOIN covered USING (row)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on ``labels`` and report each document's statistics and filter result."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, read_labels(spark, data_dir))
    return assess_quality(docs, model).drop("text")
