"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

The space is partitioned into cells of a few hundred points each. A point's neighbours within its
own cell give an upper bound on the distance to its true neighbours, so only the cells within that
radius need to be searched.

The top levels of the k-d tree are built from a sample and broadcast. Oversized cells are split
further on the executors, with each level of splits stored as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from offerlens.primitives.ranking import top_per_group
from offerlens.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

CELL_POINTS = 512
# A cell is split again once it exceeds this multiple of its target size.
CELL_SLACK = 4
# Capping the sample size limits the broadcast tree to a few tens of megabytes.
SAMPLE_PER_CELL = 32
MAX_SAMPLE = 2_000_000
# Number of pairwise distances computed per batch within a task.
BLOCK = 1_000_000

# A k-d tree as three arrays: the lower and upper bounds of each node's bounding box, and the
# index of its first child (0 for a leaf).
KDTree = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_neighbours(
    points: DataFrame, k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find the ``k`` nearest other rows for each row with a unique ``id`` and a ``point`` array.

    Returns ``id``, ``rank``, ``peer_id`` and the Euclidean ``distance``. Ties go to the lower id.
    """
    # Search for k + 1 because a point is its own nearest neighbour. Likewise, at most k + 1
    # duplicates of a point can appear in any result, and all duplicates can share one query.
    num_neighbours = k + 1
    points = points.select("id", "point")
    candidates = checkpoint(
        top_per_group(points, ["point"], [col("id")], num_neighbours)
    )
    num_candidates = max(candidates.count(), 1)
    fraction = min(1.0, SAMPLE_PER_CELL / cell_points, MAX_SAMPLE / num_candidates)
    sample = (
        candidates.sample(fraction, seed=0)
        .select("point")
        .toArrow()["point"]
        .to_numpy()
    )
    tree = points.sparkSession.sparkContext.broadcast(
        _build_kd_tree(np.array([*sample]), num_neighbours)
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, cell = _find_cells_within_radius(
                tree.value, np.stack(batch["point"]), np.zeros(len(batch))
            )
            yield batch.iloc[row].assign(cell=cell)

    def build_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_pdf = cell_pdf[cell_pdf["rank"] == 1]
        origins = np.stack(query_pdf["point"])
        _, distances = _closest(origins, np.stack(cell_pdf["point"]), num_neighbours)
        radii = (
            distances[:, -1]
            if len(cell_pdf) >= num_neighbours
            else np.full(len(query_pdf), np.inf)
        )
        row, cell = _find_cells_within_radius(tree.value, origins, radii * (1 + 1e-12))
        return query_pdf.iloc[row][["id", "point"]].assign(radius=radii[row], cell=cell)

    def search_cell(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        cell_pdf = cell_pdf.sort_values("id")
        origins = np.stack(query_pdf["point"])
        targets = np.stack(cell_pdf["point"])
        nearest, distances = _closest(origins, targets, num_neighbours)
        row, column = np.nonzero(distances <= query_pdf["radius"].to_numpy()[:, None])
        return query_pdf.iloc[row][["point"]].assign(
            peer_id=cell_pdf["id"].to_numpy()[nearest[row, column]],
            distance=distances[row, column],
        )

    assigned = candidates.mapInPandas(
        assign_cells, "id bigint, point array<double>, rank int, cell bigint"
    )
    max_points = max(CELL_SLACK * cell_points, num_neighbours)
    assigned, split_levels = _split_large_cells(assigned, max_points)
    queries = assigned.groupBy("cell").applyInPandas(
        build_queries, "id bigint, point array<double>, radius double, cell bigint"
    )
    for splits in split_levels:
        queries = _assign_to_child_cells(queries, splits, col("radius"))
    # Salt cells that receive many queries to avoid skew.
    queries = checkpoint(queries)
    salt_counts = queries.groupBy("cell").agg(
        ceil(count("*") / max_points).alias("n_parties")
    )
    query_salt = pmod(xxhash64("id"), col("n_parties")).alias("party")
    all_salts = explode(sequence(lit(0), col("n_parties") - 1)).alias("party")
    query_cell = col("cell").alias("visited")
    salted_queries = queries.join(salt_counts, "cell").select(
        query_cell, query_salt, "point", "radius"
    )
    salted_candidates = assigned.join(salt_counts, "cell").select(
        "cell", all_salts, "id", "point"
    )
    matches = (
        salted_queries.groupBy("visited", "party")
        .cogroup(salted_candidates.groupBy("cell", "party"))
        .applyInPandas(
            search_cell, "point array<double>, peer_id bigint, distance double"
        )
    )

    def keep_nearest(pairs: DataFrame, key: str, limit: int) -> DataFrame:
        rank = row_number().over(Window.partitionBy(key).orderBy("distance", "peer_id"))
        return pairs.withColumn("rank", rank).where(col("rank") <= limit)

    neighbours = points.join(keep_nearest(matches, "point", num_neighbours), "point")
    without_self = neighbours.where(col("id") != col("peer_id"))
    return keep_nearest(without_self, "id", k).select(
        "id", "rank", "peer_id", "distance"
    )


def _split_large_cells(
    assigned: DataFrame, max_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split cells at the median of their widest axis until none exceeds ``max_points``.

    Returns the reassigned points and the splits made at each level.
    """
    split_levels = []
    while True:
        assigned = checkpoint(assigned)
        oversized = assigned.groupBy("cell").count().where(col("count") > max_points)
        if oversized.isEmpty():
            return assigned, split_levels
        median = percentile_approx("x", 0.5, 100)
        # Points on the boundary go to the lower child, unless that would leave the upper one empty.
        split = struct(
            "axis", median.alias("edge"), (median < F.max("x")).alias("edge_is_low")
        )
        splits = (
            assigned.join(oversized, "cell", "left_semi")
            .select("cell", posexplode("point").alias("axis", "x"))
            .groupBy("cell", "axis")
            .agg(split.alias("cut"), (F.max("x") - F.min("x")).alias("width"))
            .groupBy("cell")
            .agg(max_by("cut", "width").alias("cut"))
        )
        split_levels.append(checkpoint(splits))
        assigned = _assign_to_child_cells(assigned, split_levels[-1], lit(0))


def _assign_to_child_cells(
    df: DataFrame, splits: DataFrame, radius: Column
) -> DataFrame:
    """Reassign each row of a split cell to every child cell within its ``radius``."""
    offset = col("point")[col("cut.axis")] - col("cut.edge")
    is_low = (offset < 0) | ((offset == 0) & col("cut.edge_is_low"))
    child = xxhash64("cell", is_low)
    sibling = xxhash64("cell", ~is_low)
    child_cells = (
        when(col("cut").isNull(), array("cell"))
        .when(
            (radius > 0) & (F.abs(offset) <= radius * (1 + 1e-12)),
            array(child, sibling),
        )
        .otherwise(array(child))
    )
    return (
        df.join(splits, "cell", "left")
        .withColumn("cell", explode(child_cells))
        .drop("cut")
    )


def _build_kd_tree(sample: np.ndarray, min_points: int) -> KDTree:
    """Build a k-d tree, splitting each node on its widest axis until it is small or unsplittable."""
    unbounded = np.full(sample.shape[1] if len(sample) else 1, np.inf)
    parts = [sample]
    low = [-unbounded]
    high = [unbounded]
    child = []
    for node, part in enumerate(parts):
        split = _find_split(part, min_points) if len(part) > SAMPLE_PER_CELL else None
        child.append(len(parts) if split else 0)
        if split:
            axis, threshold = split
            on_axis = np.arange(len(unbounded)) == axis
            parts += [part[part[:, axis] <= threshold], part[part[:, axis] > threshold]]
            low += [
                low[node],
                np.where(on_axis, np.nextafter(threshold, np.inf), low[node]),
            ]
            high += [np.where(on_axis, threshold, high[node]), high[node]]
        parts[node] = None
    return np.array(low), np.array(high), np.array(child)


def _find_split(part: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Find the most balanced split on the widest axis that leaves ``min_points`` on both sides."""
    for axis in np.argsort(-part.var(axis=0)):
        values, counts = np.unique(part[:, axis], return_counts=True)
        smaller_side = np.minimum(counts.cumsum(), len(part) - counts.cumsum())
        best = smaller_side.argmax()
        if smaller_side[best] >= min_points:
            midpoint = (values[best] + values[best + 1]) / 2
            return axis, min(midpoint, np.nextafter(values[best + 1], -np.inf))
    return None


def _find_cells_within_radius(
    tree: KDTree, origins: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired origin and leaf indices for every leaf within each origin's radius."""
    low, high, child = tree
    row = np.arange(len(origins))
    node = np.zeros(len(origins), dtype=np.int64)
    while (is_internal := child[node] > 0).any():
        first_child = child[node[is_internal]]
        row = np.concatenate([row[~is_internal], row[is_internal], row[is_internal]])
        node = np.concatenate([node[~is_internal], first_child, first_child + 1])
        axis_distances = np.maximum(
            low[node] - origins[row], origins[row] - high[node]
        ).clip(0)
        in_radius = np.hypot.reduce(axis_distances, axis=1) <= radii[row]
        row, node = row[in_radius], node[in_radius]
    return row, node


def _closest(
    origins: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each origin's ``k`` nearest targets, nearest first."""
    indices, distances = [], []
    for batch in np.array_split(origins, 1 + len(origins) * len(targets) // BLOCK):
        squared_distances = sum(
            (a[:, None] - b) ** 2 for a, b in zip(batch.T, targets.T)
        )
        nearest = np.argsort(squared_distances, axis=1, kind="stable")[:, :k].copy()
        indices.append(nearest)
        distances.append(
            np.sqrt(np.take_along_axis(squared_distances, nearest, axis=1))
        )
    return np.concatenate(indices), np.concatenate(distances)
