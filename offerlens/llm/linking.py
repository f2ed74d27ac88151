"""Find connected components of a similarity graph that only links nodes sharing a bucket.

A skewed bucket may hold a third of all nodes, so its pairs are never enumerated. Finding the
components takes far fewer comparisons:

1. Compare members with one representative per bucket, which merges duplicates in linear time.
2. Drop buckets that now lie within one component. In the others, only members outside the largest
   component can still add a link, so compare them with the rest of the bucket in bounded tiles.

The second step is exhaustive, so the result matches an all-pairs comparison within each bucket.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlens.llm.frames import Store
from offerlens.primitives.joins import join_aggregates

# Above this many remaining comparisons per posting, try more representatives before tiling.
COMPARISONS_PER_POSTING = 200


@dataclass(frozen=True)
class Linker:
    """Comparison strategy for one node type. Links are rows of node ids, ``node`` and ``other``."""

    # Takes postings with their representative's columns as ``other_*`` and returns verified links.
    link_pairs: Callable[[DataFrame], DataFrame]
    # Takes unresolved postings and returns enough links to connect all matches among them.
    link_rest: Callable[[DataFrame], DataFrame]
    # Takes links and returns ``node`` and ``component``, omitting each component's lowest node.
    connect: Callable[[DataFrame], DataFrame]
    # A posting with the lowest value in its bucket becomes the first representative.
    leader_rank: Column


def bucket_components(postings: DataFrame, linker: Linker, store: Store) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to one with a lower id.

    ``postings`` must have ``bucket``, ``node`` and any numeric columns the linker needs.
    """
    columns = postings.columns
    unresolved = postings.withColumns(
        {"component": col("node"), "is_outside": lit(True)}
    )
    labels, prev_comparisons = None, math.inf
    for iteration in itertools.count():
        node_hash = shiftrightunsigned(xxhash64("node", lit(iteration)), 24)
        rank = (
            node_hash
            if iteration
            else shiftleft(linker.leader_rank.cast("long"), 40) + node_hash
        )
        pairs = _with_bucket_representatives(unresolved, rank)
        links = linker.link_pairs(pairs.filter("component != other_component"))
        labels = _relabel(labels, store(links), linker)
        unresolved = store(
            _get_unresolved_postings(
                pairs.filter("node != other_node").select(columns), labels
            )
        )

        bucket_sizes = unresolved.groupBy("bucket").agg(
            count("*").alias("n"), count_if("is_outside").alias("n_outside")
        )
        n_postings, n_comparisons = bucket_sizes.agg(
            F.sum("n"), F.sum(expr("1.0D * n * n_outside"))
        ).first()
        if not n_postings:
            return labels
        if (
            n_comparisons <= COMPARISONS_PER_POSTING * n_postings
            or n_comparisons > 0.9 * prev_comparisons
        ):
            return _relabel(labels, store(linker.link_rest(unresolved)), linker)
        prev_comparisons = n_comparisons


def with_components(
    df: DataFrame, labels: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add each node's ``component``, defaulting to the node's own id if it has no label."""
    labelled = df.join(labels.withColumnRenamed("node", node_col), node_col, "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def assign_tiles(
    unresolved: DataFrame, weight: Column, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each bucket's ``is_outside`` postings to grid rows and all its postings to columns.

    Returns both sides with a ``tile`` column, replicated across their grid row or column. Each
    ``is_outside`` posting shares exactly one tile with every posting in its bucket, and each side
    of a tile has a total weight of about ``capacity``.
    """

    def count_blocks(posting_weight: Column) -> Column:
        return ceil(F.sum(posting_weight) / capacity).cast("int")

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col)).cast("int")

    def explode_tiles(count_col: str, tile_fn: Callable[[Column], Column]) -> Column:
        return explode(transform(sequence(lit(0), col(count_col) - 1), tile_fn))

    def make_tile(row: Column, column: Column) -> Column:
        return struct("bucket", row.alias("row"), column.alias("column"))

    weight = least(weight, lit(capacity))
    grid_sizes = unresolved.groupBy("bucket").agg(
        count_blocks(when(col("is_outside"), weight)).alias("n_rows"),
        count_blocks(weight).alias("n_columns"),
    )
    joined = join_aggregates(unresolved, grid_sizes, "bucket")
    row_tiles = explode_tiles(
        "n_columns", lambda column: make_tile(hash_to_block("n_rows"), column)
    ).alias("tile")
    column_tiles = explode_tiles(
        "n_rows", lambda row: make_tile(row, hash_to_block("n_columns"))
    ).alias("tile")
    return (
        joined.filter("is_outside").select(*unresolved.columns, row_tiles),
        joined.select(*unresolved.columns, column_tiles),
    )


def _with_bucket_representatives(postings: DataFrame, rank: Column) -> DataFrame:
    value_cols = [
        name for name in postings.columns if name not in ("bucket", "is_outside")
    ]
    representatives = (
        postings.filter("is_outside")
        .withColumn("rank", rank)
        .groupBy("bucket")
        .agg(*[min_by(name, "rank").alias(f"other_{name}") for name in value_cols])
    )
    return join_aggregates(postings, representatives, "bucket")


def _relabel(labels: DataFrame | None, links: DataFrame, linker: Linker) -> DataFrame:
    if labels is None:
        return linker.connect(links)
    return labels if links.isEmpty() else linker.connect(links.union(labels))


def _get_unresolved_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return postings in multi-component buckets, flagging those outside the largest component."""
    labelled = with_components(postings, labels)
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
        )
        .filter("n > 1")
    )
    is_outside = (col("component") != col("largest.component")).alias("is_outside")
    return join_aggregates(labelled, unresolved_buckets, "bucket").select(
        *labelled.columns, is_outside
    )
