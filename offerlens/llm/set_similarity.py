"""Exact set similarity clustering with prefix filtering, using only column expressions.

All sets are sorted by the same global token order. If two sets of sizes ``a`` and ``b`` share at
least ``k`` tokens, their first ``m`` common tokens fall within prefixes of length ``a - k + m`` and
``b - k + m`` respectively (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

Candidate pairs are generated from the prefixes for ``m = 1``, then filtered by the required number
of matches in their extended prefixes. Only the remaining pairs are verified against the full sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from offerlens.llm.frames import Store
from offerlens.llm.linking import (
    Linker,
    bucket_components,
    assign_tiles,
    with_components,
)
from offerlens.primitives.joins import join_aggregates

POSTINGS_PER_TILE = 1000


def group_similar_sets(
    sets: DataFrame,
    threshold_pct: int,
    store: Store,
    connect: Callable[[DataFrame], DataFrame],
    partitions: Column | None = None,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least ``threshold_pct``.

    ``sets`` has one row per document, with:

    - ``doc_id`` and a unique ``node``;
    - the set's ``size``, and an ``identity`` key shared only by identical sets;
    - ``tokens``, the ordered token list without the tokens unique to this set, which sort first;
    - ``matches``, the number of common tokens that its extended prefix is sized for.

    ``partitions`` is an array of partition ids derived from ``size``. If given, sets are compared
    only when they share a partition. Returns ``node``, ``doc_id``, ``size``, ``component_id`` (the
    component's minimum id), ``component_size`` and ``is_first``, which is true for one row per
    component. Empty sets form singleton components.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    representatives = (
        sets.filter("size > 0").groupBy("identity").agg(F.min("node").alias("original"))
    )
    has_enough_shared_tokens = F.size("tokens") >= ceil(
        col("size") * threshold_pct / 100
    )
    candidates = store(
        sets.filter(has_enough_shared_tokens)
        .select("node", "size", "matches", "tokens")
        .join(
            representatives.select(col("original").alias("node")), "node", "left_semi"
        )
    )
    use_extended_prefix = not candidates.filter("matches > 1").isEmpty()

    def link_pairs(pairs: DataFrame) -> DataFrame:
        pairs = _apply_positional_filter(pairs, threshold_pct)
        if use_extended_prefix:
            pairs = _apply_extended_prefix_filter(pairs, candidates, threshold_pct)
        return _verify_pairs(pairs, candidates, threshold_pct)

    def link_unresolved(unresolved: DataFrame) -> DataFrame:
        probe_postings, members = assign_tiles(unresolved, lit(1), POSTINGS_PER_TILE)
        members = members.withColumnsRenamed(
            {name: f"other_{name}" for name in unresolved.columns}
        )
        pair_filter = "component != other_component AND (NOT other_is_outside OR node < other_node)"
        return link_pairs(probe_postings.join(members, "tile").filter(pair_filter))

    linker = Linker(link_pairs, link_unresolved, connect, col("position"))
    labels = bucket_components(
        store(_build_postings(candidates, threshold_pct, partitions)), linker, store
    )
    members = join_aggregates(
        sets.drop("tokens", "matches"), representatives, "identity", "left"
    )
    members = members.withColumn("original", coalesce("original", "node"))
    return _assign_component_ids(store(with_components(members, labels, "original")))


def _required_overlap(size: str, other_size: str, threshold_pct: int) -> Column:
    return expr(
        f"(({size} + {other_size}) * {threshold_pct} + {99 + threshold_pct}) div {100 + threshold_pct}"
    )


def _prefix(
    tokens: str, n_shared: Column, min_overlap: Column, matches: Column | int
) -> Column:
    return F.slice(
        tokens, 1, greatest(n_shared - min_overlap + matches, lit(0)).cast("int")
    )


def _build_postings(
    sets: DataFrame, threshold_pct: int, partitions: Column | None
) -> DataFrame:
    """Build a posting for each token that could be a set's first match with another in its bucket."""
    n_shared = F.size("tokens")
    prefix = _prefix("tokens", n_shared, ceil(col("size") * threshold_pct / 100), 1)
    postings = sets.select(
        "node",
        "size",
        n_shared.alias("n_shared"),
        posexplode(prefix).alias("index", "bucket"),
    )
    if partitions is not None:
        postings = postings.withColumn("partition", explode(partitions))
        postings = postings.withColumn("bucket", xxhash64("bucket", "partition"))
    postings = postings.selectExpr(
        "bucket", "node", "size", "size - n_shared + index AS position"
    )
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("size").alias("least"), count("*").alias("n")
    )
    return (
        join_aggregates(postings, bucket_stats.filter("n > 1"), "bucket")
        .filter(
            expr("size - position") >= _required_overlap("size", "least", threshold_pct)
        )
        .select(postings.columns)
    )


def _apply_positional_filter(pairs: DataFrame, threshold_pct: int) -> DataFrame:
    """Return distinct pairs that can still reach the required overlap from a matching token."""
    max_overlap = expr("least(size - position, other_size - other_position)")
    return (
        pairs.filter(
            max_overlap >= _required_overlap("size", "other_size", threshold_pct)
        )
        .selectExpr(
            "greatest(node, other_node) AS node",
            "least(node, other_node) AS other_node",
        )
        .distinct()
    )


def _apply_extended_prefix_filter(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep pairs whose extended prefixes share at least ``min(matches, other_matches)`` tokens."""
    n_shared = F.size("tokens")
    longest_prefix = _prefix(
        "tokens", n_shared, ceil(col("size") * threshold_pct / 100), col("matches")
    )
    prefixes = sets.withColumns({"n_shared": n_shared, "prefix": longest_prefix}).drop(
        "tokens"
    )
    min_overlap = _required_overlap("size", "other_size", threshold_pct)
    matches = least("matches", "other_matches")
    prefix, other_prefix = (
        _prefix(f"{side}prefix", col(f"{side}n_shared"), min_overlap, matches)
        for side in ("", "other_")
    )
    return _filter_pairs(
        pairs, prefixes, F.size(array_intersect(prefix, other_prefix)) >= matches
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    edges = _filter_pairs(
        pairs, sets, overlap >= _required_overlap("size", "other_size", threshold_pct)
    )
    return edges.toDF("node", "other")


def _filter_pairs(pairs: DataFrame, sets: DataFrame, condition: Column) -> DataFrame:
    other_sets = sets.toDF(*[f"other_{name}" for name in sets.columns])
    joined = pairs.join(sets, "node").join(other_sets, "other_node")
    return joined.filter(condition).select("node", "other_node")


def _assign_component_ids(members: DataFrame) -> DataFrame:
    sort_key = struct(isnull("doc_id"), "doc_id", "identity", "node")
    component_stats = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("component_size")
    )
    return join_aggregates(members, component_stats, "component").selectExpr(
        "node",
        "doc_id",
        "size",
        "first.doc_id AS component_id",
        "component_size",
        "node = first.node AS is_first",
    )
