"""Detect the licences declared in documents using only column expressions.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). Sentences are normalised and mapped to the ids of known licence
sentences, and the resulting id sequence is matched against ordered rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from offerlens.functions.binding import let
from offerlens.llm.frames import with_struct_fields
from offerlens.llm.license_rules import (
    NEGATION_PATTERN,
    KEYWORDS,
    LICENSE_MENTION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

UNKNOWN = "Unknown"
DENIED = "Denied"

# Do not split on a single newline (notices are often line-wrapped) or on the dot in "v. 2".
SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r#*/]*+\n"
# Licence tags end at the line break rather than at a full stop.
TAG_LINE = r"(?im)^[ \t#*/<!-]*+((?:spdx-license-identifier|licen[cs]e):.*)"
NOT_WORD_OR_VERSION = r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)"


def normalised_sentences(text: Column) -> Column:
    """Split into sentences, normalise case and spelling, and strip punctuation and comment markers."""

    def normalise(sentence: Column) -> Column:
        normalised = replace(lower(sentence), lit("licenc"), lit("licens"))
        normalised = replace(normalised, lit("©"), lit(" copyright "))
        words = regexp_replace(normalised, NOT_WORD_OR_VERSION, " ")
        return trim(regexp_replace(words, "  +", " "))

    return transform(
        split(regexp_replace(text, TAG_LINE, ". $1. "), SENTENCE_END), normalise
    )


def sentence_ids(
    text: Column, patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the ids of the licence sentences in a text, in order of appearance."""

    def classify_sentence(sentence: Column) -> Column:
        def matches(pattern: str) -> Column:
            return sentence.rlike(rf"(?:^| ){pattern}(?![\p{{L}}\p{{N}}])")

        def fall_back_to_unknown(matched_ids: Column) -> Column:
            is_unknown = (size(matched_ids) == 0) & matches(LICENSE_MENTION_PATTERN)
            return when(is_unknown, array(lit(UNKNOWN))).otherwise(matched_ids)

        matched_ids = array(
            *[when(matches(pattern), name) for name, pattern in patterns.items()]
        )
        matched_ids = F.filter(matched_ids, lambda name: name.isNotNull())
        return when(matches(NEGATION_PATTERN), array(lit(DENIED))).otherwise(
            let(matched_ids, fall_back_to_unknown)
        )

    return flatten(transform(normalised_sentences(text), classify_sentence))


def matched_licenses(ids: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the distinct licences whose rules match a sequence of sentence ids, in rule order."""
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    for rule_idx, rule in enumerate(rules):
        rule_sequence = "".join(f"<{sentence_id}>" for sentence_id in rule.sentences)
        sequence = replace(sequence, lit(rule_sequence), lit(f"[{rule_idx}]"))
    rule_indices = regexp_extract_all(sequence, lit(r"\[(\d+)\]")).cast("array<int>")
    license_ids = lit([rule.license for rule in rules])
    return array_distinct(
        transform(sort_array(rule_indices), lambda idx: license_ids[idx])
    )


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    keywords: str = KEYWORDS,
) -> DataFrame:
    """Scan the full ``text`` for licence notices and add or replace these columns:

    - ``license_sentences``: the ids of its licence sentences, in order of appearance.
    - ``licenses``: the distinct licences found, in rule order.
    - ``license``: the first entry of ``licenses``. If there is none, ``Unknown`` when a sentence
      mentions an unrecognised licence, otherwise null.

    Only texts with a word starting with one of the ``keywords`` are split into sentences. Null or
    empty texts produce empty arrays. Rows are processed independently, so duplicate rows get the
    same result. No shuffle is required.
    """

    def build_scan_result(ids: Column) -> Column:
        def build_struct(licenses: Column) -> Column:
            fallback = when(array_contains(ids, UNKNOWN), UNKNOWN)
            return struct(
                coalesce(get(licenses, 0), fallback).alias("license"),
                licenses.alias("licenses"),
                ids.alias("license_sentences"),
            )

        return let(matched_licenses(ids, rules), build_struct)

    text = col("text")
    # Allow any non-word separator, since multi-word keywords may wrap across lines.
    has_keyword = lower(text).rlike(f"(?<![a-z])(?:{keywords})".replace(" ", r"\W+"))
    ids = when(has_keyword, sentence_ids(text, patterns)).otherwise(array())
    return with_struct_fields(docs, let(ids, build_scan_result))
