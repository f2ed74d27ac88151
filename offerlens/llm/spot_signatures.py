"""Document fingerprinting with spot signatures, using only column expressions.

See Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Stop words are frequent in body text and
rare in menus and advertisements. A signature combines a stop word (the anchor) with a short chain
of the content words after it, so a page's signatures capture its prose rather than its boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from offerlens.functions.binding import let
from offerlens.llm.frames import materialize, workspace
from offerlens.llm.set_similarity import group_similar_sets
from offerlens.llm.stop_words import STOP_WORDS
from offerlens.primitives.components import connected_components

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
CHAIN_LENGTH = 3
SPOT_DISTANCE = 1
SIGNATURE_BITS = 48
SIMILARITY_PERCENT = 75


def spot_signatures(
    text: Column | str,
    anchors: Sequence[str] = STOP_WORDS,
    chain_length: int = CHAIN_LENGTH,
    distance: int = SPOT_DISTANCE,
) -> Column:
    """Return the distinct signature hashes of the full text, in ascending order.

    A chain takes every ``distance``-th non-anchor word and may be truncated at the end of the
    text. Case and punctuation are ignored. If the text has no anchors, every word starts a chain;
    if it has no words, it is hashed as a single signature. Null or empty text has no signatures.
    """

    def hash_signature(*parts: Column) -> Column:
        return shiftrightunsigned(xxhash64(*parts), 64 - SIGNATURE_BITS)

    def build_chain(content_words: Column, start: Column) -> list[Column]:
        return [
            get(content_words, start + (i + 1) * distance - 1)
            for i in range(chain_length)
        ]

    def build_signatures(words: Column) -> Column:
        def hash_chains(content_words: Column) -> Column:
            positions = transform(
                words, lambda word, pos: when(word.isin(*anchors), pos)
            )
            anchor_positions = F.filter(positions, lambda pos: pos.isNotNull())
            # Anchor i, at word position pos, is preceded by pos - i content words.
            anchored_signatures = transform(
                anchor_positions,
                lambda pos, i: hash_signature(
                    get(words, pos), *build_chain(content_words, pos - i)
                ),
            )
            fallback_signatures = transform(
                words, lambda word, i: hash_signature(word, *build_chain(words, i + 1))
            )
            return (
                when(F.size(content_words) < F.size(words), anchored_signatures)
                .when(F.size(words) > 0, fallback_signatures)
                .otherwise(array(hash_signature(text)))
            )

        return let(F.filter(words, lambda word: ~word.isin(*anchors)), hash_chains)

    signatures = let(
        regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), build_signatures
    )
    distinct_signatures = sort_array(array_distinct(signatures))
    return when(octet_length(text) > 0, distinct_signatures).otherwise(
        array().cast("array<long>")
    )


def fingerprint(signatures: Column | str) -> Column:
    """Join signatures into a string of hex values. Identical texts have identical fingerprints."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1.0 if both are empty."""
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(array_intersect(left, right))
    return let(
        intersection_size, lambda n: coalesce(try_divide(n, total_size - n), lit(1.0))
    )


def length_partitions(size: Column, threshold_percent: int) -> Column:
    """Return a set's length partition and the next, so similar sets always share a partition.

    Each partition is slightly wider than the maximum size ratio that ``threshold_percent`` allows.
    """
    partition_id = floor(log(size) / math.log(101 / threshold_percent))
    return array(partition_id, partition_id + 1)


def group_matching_documents(
    docs: DataFrame,
    signatures: Column | None = None,
    threshold_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Group near-duplicate documents by signature similarity.

    Returns one row per document: ``doc_id``, ``n_signatures``, ``group_id`` and ``group_size``.

    Documents match if the Jaccard similarity of their ``signatures`` (computed from ``text`` by
    default) is at least ``threshold_percent``. ``group_id`` is the lowest id in the connected
    component, with nulls ordered last. Sets are compared only within length partitions, rarest
    signatures first, and a pair is pruned as soon as its remaining signatures cannot reach the
    threshold. There are no false negatives.

    Null or empty text matches nothing. Duplicate rows are treated like any other duplicate
    documents, and other columns are ignored.
    """
    signatures = spot_signatures("text") if signatures is None else signatures
    with workspace(docs.sparkSession) as store:
        fingerprints = store(
            docs.select(
                col("doc_id").cast("long"), signatures.alias("signatures")
            ).select(
                "*",
                monotonically_increasing_id().alias("node"),
                F.size("signatures").cast("long").alias("size"),
                array(xxhash64("signatures"), F.hash("signatures")).alias("identity"),
            )
        )
        node_tokens = fingerprints.select("node", explode("signatures").alias("token"))
        shared_tokens = store(node_tokens.groupBy("token").count().filter("count > 1"))
        rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
        token_lists = (
            node_tokens.join(shared_tokens, "token")
            .groupBy("node")
            .agg(rarest_first.alias("tokens"))
        )
        token_sets = (
            fingerprints.drop("signatures")
            .join(token_lists, "node", "left")
            .withColumn("matches", lit(1))
        )
        groups = group_similar_sets(
            store(token_sets),
            threshold_percent,
            store,
            lambda edges: connected_components(edges, "node", "other"),
            length_partitions(col("size"), threshold_percent),
        )
        groups = groups.select("doc_id", "size", "component_id", "component_size")
        return materialize(
            groups.toDF("doc_id", "n_signatures", "group_id", "group_size"), "matches"
        )
