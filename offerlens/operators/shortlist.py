"""Pareto-optimal offers by price, reliability and download speed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from offerlens.primitives.joins import null_safe_join
from offerlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

PARETO_COLUMNS = ("ts", "dph_total", "reliability2", "inet_down")
NUM_SALT_BUCKETS = 64


def best_value_offers(
    single_gpu_asks: DataFrame, slices: int = NUM_SALT_BUCKETS
) -> DataFrame:
    """Return each snapshot's Pareto front, keeping offers that tie on all three criteria.

    Each snapshot is first salted into ``slices`` buckets, so only the deduplicated local fronts
    are shuffled to a single task.
    """
    candidates = single_gpu_asks.filter(
        "dph_total > 0 AND reliability2 IS NOT NULL AND inet_down IS NOT NULL"
    ).select("machine_id", *PARETO_COLUMNS)
    local_fronts = _compute_pareto_front(
        candidates, "ts", pmod(xxhash64("machine_id"), lit(slices))
    )
    pareto_offers = null_safe_join(
        candidates,
        _compute_pareto_front(local_fronts, "ts"),
        PARETO_COLUMNS,
        "left_semi",
    )
    return pareto_offers.select("ts", "machine_id", *PARETO_COLUMNS[1:])


def _compute_pareto_front(
    offers: DataFrame, *partition_keys: Column | str
) -> DataFrame:
    sorted_offers = (
        offers.repartition(*partition_keys)
        .select(*PARETO_COLUMNS)
        .sortWithinPartitions(
            "ts", "dph_total", desc("reliability2"), desc("inet_down")
        )
    )
    return sorted_offers.mapInArrow(_drop_dominated, sorted_offers.schema)


def _drop_dominated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop dominated and duplicate rows from batches sorted by snapshot and price.

    A snapshot can span batches, so the last snapshot's front is carried over to the next batch.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        ts, reliability, speed = (
            rows[name].to_numpy() for name in ("ts", "reliability2", "inet_down")
        )
        keep_mask = ~_is_dominated_by_earlier(ts, reliability, speed)
        carryover = [rows.filter(keep_mask & (ts == ts[-1]))]
        yield batch.filter(keep_mask[-len(batch) :])


def _is_dominated_by_earlier(
    ts: np.ndarray, reliability: np.ndarray, speed: np.ndarray
) -> np.ndarray:
    """Flag rows for which an earlier row in the same snapshot is at least as reliable and as fast.

    Any two rows fall in opposite halves of exactly one aligned power-of-two block. For each block
    size, one running maximum in descending reliability order compares every block's first half
    with its second half.
    """
    n_rows = len(ts)
    # Sort snapshots newest first so that rows cannot dominate those of a later snapshot.
    by_reliability = np.lexsort((-reliability, -ts.view(np.int64)))
    speed_rank = 1 + np.unique(speed, return_inverse=True)[1]
    is_dominated = np.zeros(n_rows, bool)
    for level in range(n_rows.bit_length()):
        indices = by_reliability[np.argsort(by_reliability >> level + 1, kind="stable")]
        block_offset = (indices >> level + 1) * (n_rows + 1)
        is_second_half = (indices >> level & 1).astype(bool)
        max_rank = (
            np.maximum.accumulate(block_offset + speed_rank[indices] * ~is_second_half)
            - block_offset
        )
        is_dominated[indices] |= is_second_half & (max_rank >= speed_rank[indices])
    return is_dominated
