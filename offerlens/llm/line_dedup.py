"""Remove exact and near-duplicate lines across the corpus.

Exact duplicates are removed first. The distinct lines are then bucketed by MinHash LSH over their
character shingles, and candidate pairs are verified by exact Jaccard similarity. Only the earliest
line of each resulting connected component is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from offerlens.functions.binding import let
from offerlens.llm import arrays, frames, minhash
from offerlens.llm.linking import (
    Linker,
    bucket_components,
    assign_tiles,
    with_components,
)
from offerlens.llm.union_find import unite

SIMILARITY_PERCENT = 80
RECALL = 0.99
NOT_BLANK = r"[^\x20\x09-\x0D]"

SIGNING_SLICE_BYTES = 1024 * 1024
KEYS_PER_GROUP = 1 << 20
BYTES_PER_TILE = 128 * 1024
PACKED_KEYS = "part long, keys binary, nodes binary"
LINKS = "node long, other long"


def dedupe_lines(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, recall: float = RECALL
) -> DataFrame:
    """Drop duplicate lines from ``text``, and add or replace ``n_lines`` and ``n_lines_removed``.

    Text is split on line feeds. Two lines are duplicates if they are equal or their 5-character
    shingle sets have a Jaccard similarity of at least ``percent``. Pairs exactly at the threshold
    are found with probability ``recall`` and more similar pairs with higher probability; pairs
    below it are never linked. Each connected component keeps only its first line in the document
    with the lowest id.

    Blank lines are always kept and are not counted, so empty text is unchanged; null text stays
    null. Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text
    are treated as one document and all get the same result.
    """
    banding = minhash.Banding.for_recall(percent / 100, recall)
    with frames.workspace(docs.sparkSession) as store:
        lines = store(_distinct_lines(docs))
        postings = store(_find_candidate_buckets(lines, banding))
        texts = store(
            lines.select("node", "line").join(
                postings.select("node").distinct(), "node"
            )
        )
        linker = Linker(
            link_pairs=lambda pairs: _link_pairs(pairs, texts, percent),
            link_rest=lambda unresolved: _link_tiles(
                unresolved.join(texts, "node"), percent
            ),
            connect=unite,
            leader_rank=lit(0),
        )
        labels = bucket_components(postings, linker, store)
        retained_lines = (
            with_components(lines.drop("line"), labels)
            .groupBy("component")
            .agg(F.min("first").alias("first"))
            .groupBy("first.key")
            .agg(collect_list("first.number").alias("numbers"))
        )
        return frames.join_document_results(
            docs, frames.materialize(retained_lines, "lines"), _rebuild_text
        )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with a unique ``node`` and its ``first`` occurrence."""
    position = struct(isnull("doc_id").alias("is_last"), "doc_id", "key", "number")
    return (
        docs.select("doc_id", frames.document_key().alias("key"), "text")
        .select(
            "doc_id", "key", posexplode(split("text", "\n")).alias("number", "line")
        )
        .filter(col("line").rlike(NOT_BLANK))
        .groupBy("line")
        .agg(F.min(position).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_buckets(lines: DataFrame, banding: minhash.Banding) -> DataFrame:
    """Return ``bucket`` and ``node`` for band keys shared by multiple lines.

    Nearly all keys are unique, so they are shuffled as packed arrays instead of individual rows.
    """
    n_groups = frames.group_count(
        lines.sparkSession, lines.count() * banding.bands, KEYS_PER_GROUP
    )

    def emit_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                np.asarray(pc.utf8_length(batch["line"])) >= minhash.SHINGLE_CHARS
            )
            row_slices = arrays.text_slices(batch["line"], SIGNING_SLICE_BYTES)
            if keys := [
                banding.keys(batch["line"][row_slice]) for row_slice in row_slices
            ]:
                yield _partition_band_keys(
                    np.concatenate(keys), batch["node"].to_numpy(), n_groups
                )

    def filter_shared_keys(group: pa.Table) -> pa.Table:
        keys, nodes = (
            arrays.unpack_binary(group[name], np.int64)[0] for name in ("keys", "nodes")
        )
        sorted_keys = np.sort(keys)
        is_shared = pc.is_in(
            pa.array(keys), pa.array(sorted_keys[~arrays.run_start_mask(sorted_keys)])
        )
        return pa.table({"bucket": keys, "node": nodes}).filter(is_shared)

    packed_keys = lines.select("node", "line").mapInArrow(emit_band_keys, PACKED_KEYS)
    return packed_keys.groupBy("part").applyInArrow(
        filter_shared_keys, "bucket long, node long"
    )


def _partition_band_keys(
    keys: np.ndarray, nodes: np.ndarray, n_groups: int
) -> pa.RecordBatch:
    """Partition and pack a batch's band keys so that equal keys shuffle to the same group.

    To avoid skew from large buckets, only one line per key goes to that key's group. Lines that
    share a key within the batch are also sent together to a group salted per batch.
    """
    order = np.argsort(keys, axis=None)
    keys, nodes = keys.ravel()[order], nodes[order // keys.shape[1]]
    is_first = arrays.run_start_mask(keys)
    is_shared = ~is_first | ~np.roll(is_first, -1)
    key_groups = ((keys[is_first] >> 32) * n_groups >> 32).view(np.int64)
    starts, lengths = arrays.runs(key_groups)
    salted_group = int(keys.sum()) % n_groups
    offsets = arrays.lengths_to_offsets(np.append(lengths, is_shared.sum()))
    return pa.record_batch(
        {
            "part": np.append(key_groups[starts], salted_group),
            "keys": arrays.pack_binary(
                np.concatenate([keys[is_first], keys[is_shared]]), offsets
            ),
            "nodes": arrays.pack_binary(
                np.concatenate([nodes[is_first], nodes[is_shared]]), offsets
            ),
        }
    )


def _link_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = pc.add(
                pc.binary_length(batch["line"]), pc.binary_length(batch["other_line"])
            )
            for row_slice in arrays.slice_by_size(
                pair_bytes.to_numpy(), arrays.SLICE_BYTES
            ):
                candidates = batch[row_slice]
                is_match = minhash.similar_pairs(
                    candidates["line"], candidates["other_line"], percent
                )
                yield candidates.select(["node", "other"]).filter(is_match)

    return (
        pairs.selectExpr("node", "other_node AS other")
        .distinct()
        .join(texts, "node")
        .join(texts.toDF("other", "other_line"), "other")
        .mapInArrow(verify_pairs, LINKS)
    )


def _link_tiles(unresolved: DataFrame, percent: int) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                batch["size"].to_numpy(), arrays.SLICE_BYTES
            ):
                yield _spanning_links(
                    *arrays.from_lists(batch["members"][row_slice]), percent
                )

    probes, targets = assign_tiles(unresolved, octet_length("line"), BYTES_PER_TILE)
    member = struct("is_probe", "component", "line")
    return (
        probes.withColumn("is_probe", lit(True))
        .union(targets.withColumn("is_probe", lit(False)))
        .groupBy("tile")
        .agg(
            sort_array(collect_list(member)).alias("members"),
            F.sum(octet_length("line")).alias("size"),
        )
        .drop("tile")
        .mapInArrow(verify_tiles, LINKS)
    )


def _spanning_links(
    members: pa.StructArray, tile_offsets: np.ndarray, percent: int
) -> pa.RecordBatch:
    """Compare each probe with all targets in its tile and keep only links that merge components."""
    shingles, offsets = minhash.shingle_sets(members.field("line"))
    sizes = np.diff(offsets)
    in_probe = np.zeros(shingles.max() + 1, np.int32)
    components = members.field("component").to_numpy().copy()
    n_probes = arrays.row_counts(np.asarray(members.field("is_probe")), tile_offsets)
    links = []
    for start, probe_start, stop in zip(
        tile_offsets, tile_offsets[1:] - n_probes, tile_offsets[1:]
    ):
        target_shingles = shingles[offsets[start] : offsets[probe_start]]
        labels = components[start:stop]
        for probe in range(probe_start, stop):
            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = 1
            overlap = np.add.reduceat(
                in_probe[target_shingles], offsets[start:probe_start] - offsets[start]
            )
            in_probe[probe_shingles] = 0
            is_match = minhash.is_similar(
                overlap, sizes[start:probe_start] + sizes[probe], percent
            )
            for other in set(components[start:probe_start][is_match]) - {
                components[probe]
            }:
                links.append((components[probe], other))
                labels[labels == other] = components[probe]
    node, other = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": node, "other": other})


def _rebuild_text(surviving: Column) -> Column:
    def rebuild_from_lines(lines: Column) -> Column:
        def build_result(blank_indices: Column) -> Column:
            retained_indices = sort_array(
                concat(blank_indices, coalesce(surviving, array()))
            )
            return struct(
                array_join(
                    transform(retained_indices, lambda idx: lines[idx]), "\n"
                ).alias("text"),
                count_lines_excluding(lines, blank_indices).alias("n_lines"),
                count_lines_excluding(lines, retained_indices).alias("n_lines_removed"),
            )

        indices = transform(lines, lambda line, idx: when(~line.rlike(NOT_BLANK), idx))
        return let(F.filter(indices, lambda idx: idx.isNotNull()), build_result)

    def count_lines_excluding(lines: Column, excluded: Column) -> Column:
        return coalesce(array_size(lines) - array_size(excluded), lit(0)).cast("long")

    return let(split("text", "\n"), rebuild_from_lines)
